"""Language identification: the family first, then the language within it.

Texts become vectors of hashed letter n-grams.  One linear support vector
machine per family tells it from the rest; within a family there is one for
every two languages, and the language that wins most of its duels is chosen.
The machines are trained in Spark tasks on a bounded sample; the texts to
identify are read whole.
"""

from __future__ import annotations

import itertools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opstally.llm.hashing import byte_slices, mix

#: Languages by family (ISO 639-1); a language named in none is its own family.
FAMILIES = {
    "germanic": ["en", "de", "nl", "af", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bg", "mk"],
    "baltic": ["lt", "lv"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indo-iranian": ["hi", "mr", "ne", "bn", "gu", "pa", "fa", "ku", "ur"],
    "semitic": ["ar", "he", "mt", "am"],
}
UNDETERMINED = "und"
SIZE = 8192
ROWS = 500
TRAINING_ROWS = 100


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for anything else."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for point in range(sys.maxunicode + 1):
        character = chr(point)
        if character.isalpha():
            table[point] = ord(character.lower()[0])
        elif unicodedata.category(character).startswith("M"):
            table[point] = point  # vowel signs belong to the word
    return table


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of n-gram frequencies (n = 1, 2, 3) and letters per text."""
    # a gap before each text keeps n-grams from spanning two of them
    points = np.frombuffer("".join(" " + (t or "") for t in texts).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter((len(t or "") + 1 for t in texts), np.int64, len(texts))
    text = np.repeat(np.arange(len(texts)), lengths)
    symbols = _letters()[points].astype(np.uint64)
    counts = np.zeros(len(texts) * SIZE)
    gram = np.zeros(len(symbols), np.uint64)
    for n in range(3):
        previous = np.concatenate((np.zeros(n, np.uint64), symbols))[:len(symbols)]
        gram = mix(gram + previous * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n))
        use = symbols > 0 if n == 0 else (symbols > 0) | (np.roll(symbols, 1) > 0)
        slot = text[use] * SIZE + (gram[use] % np.uint64(SIZE)).astype(np.int64)
        counts += np.bincount(slot, minlength=len(counts))
    counts = counts.reshape(len(texts), SIZE)
    letters = np.bincount(text[symbols > 0], minlength=len(texts))
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts / total).astype(np.float32), letters


def train_svm(x: np.ndarray, y: np.ndarray, steps: int = 200, cost: float = 20.0) -> np.ndarray:
    """Weights and bias (last) of a linear machine with squared hinge loss.

    Accelerated gradient descent in single precision; both classes weigh the same.
    """
    y = y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    rate = np.float32(1 / (1 + 4 * cost))
    for step in range(steps):
        short = share * y * np.maximum(1 - y * (x @ ahead[:-1] + ahead[-1]), 0)
        slope = np.append(short @ x, short.sum())
        new = ahead - rate * (ahead - np.float32(2 * cost) * slope)
        ahead = new + np.float32(step / (step + 3)) * (new - w)
        w = new
    return w


def _train(table: pa.Table) -> pa.Table:
    """One machine from its sample; features are made in slices, so memory is one matrix."""
    x, done = np.empty((table.num_rows, SIZE), np.float32), 0
    for batch in table.to_batches():
        for part in byte_slices(batch, "text", rows=TRAINING_ROWS):
            x[done:done + part.num_rows] = features(part.column("text").to_pylist())[0]
            done += part.num_rows
    y = np.where(table.column("positive").to_numpy(), 1.0, -1.0)
    lettered = x.any(axis=1)
    if not lettered.all():
        x, y = x[lettered], y[lettered]
    return pa.table({"machine": [table.column("machine")[0].as_py()],
                     "weights": [train_svm(x, y).astype(np.float64)]})


@dataclass(frozen=True)
class LanguageModel:
    """Trained machines; ``families`` lists the languages of each family."""
    families: dict[str, list[str]]
    weights: dict[str, np.ndarray]

    def _margins(self, x: np.ndarray, name: str) -> np.ndarray:
        w = self.weights[name]
        return x @ w[:-1] + w[-1]

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) of each text."""
        x, letters = features(texts)
        names = sorted(self.families)
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if not names:
            return language, score
        family, sure = np.zeros(len(texts), int), np.ones(len(texts))
        if len(names) > 1:
            margins = np.stack([self._margins(x, f) for f in names], axis=1)
            family = margins.argmax(axis=1)
            sure = 1 / (1 + np.exp(-3 * margins.max(axis=1)))
        for i, name in enumerate(names):
            rows = np.flatnonzero((family == i) & (letters > 0))
            members = self.families[name]
            wins, strength = np.zeros((len(rows), len(members))), np.ones((len(rows), len(members)))
            for a, b in itertools.combinations(range(len(members)), 2):
                chance = 1 / (1 + np.exp(-3 * self._margins(x[rows], f"{members[a]} {members[b]}")))
                wins[:, a] += chance >= 0.5
                wins[:, b] += chance < 0.5
                strength[:, a] = np.minimum(strength[:, a], chance)
                strength[:, b] = np.minimum(strength[:, b], 1 - chance)
            best = (wins + strength / 2).argmax(axis=1)  # ties go to the clearer winner
            language[rows] = np.array(members, object)[best]
            score[rows] = sure[rows] * strength[np.arange(len(rows)), best]
        return language, score


def train_language_model(docs: DataFrame, usable: Column, per_language: int = 400,
                         families: dict[str, list[str]] | None = None) -> LanguageModel:
    """Learn from the ``usable`` rows of ``docs`` (doc_id, text, lang).

    About ``per_language`` documents of each language are drawn by a hash of
    doc_id and text; rows without text or lang are not used.  No row gives a
    model that answers "und" for everything.
    """
    family_of = {code: name for name, codes in (families or FAMILIES).items() for code in codes}
    rows = docs.where(usable).where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    members: dict[str, list[str]] = {}
    for language in sorted(counts):
        members.setdefault(family_of.get(language, language), []).append(language)
    duels = [(name, [name], [f for f in members if f != name]) for name in members if len(members) > 1]
    machines = [(name, [c for f in yes for c in members[f]], [c for f in no for c in members[f]])
                for name, yes, no in duels]
    machines += [(f"{a} {b}", [a], [b]) for codes in members.values()
                 for a, b in itertools.combinations(codes, 2)]
    if not machines:
        return LanguageModel(members, {})
    spark = docs.sparkSession
    share = spark.createDataFrame([(c, min(1.0, per_language / n)) for c, n in counts.items()],
                                  "lang string, share double")
    roles = spark.createDataFrame([(name, code, positive) for name, yes, no in machines
                                   for codes, positive in ((yes, True), (no, False)) for code in codes],
                                  "machine string, lang string, positive boolean")
    sample = (rows.join(F.broadcast(share), "lang")
              .where("pmod(xxhash64(doc_id, text), 1000000) < share * 1000000"))
    trained = (sample.join(F.broadcast(roles), "lang").groupBy("machine")
               .applyInArrow(_train, "machine string, weights array<double>").collect())
    return LanguageModel(members, {r["machine"]: np.array(r["weights"]) for r in trained})


def _predict(shared, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in byte_slices(batch, "text", rows=ROWS):
                language, score = model.predict(part.column("text").to_pylist())
                found = {"lang_pred": pa.array(language, pa.string()), "score": pa.array(score)}
                yield pa.RecordBatch.from_arrays(
                    [found[c] if c in found else part.column(c) for c in columns], columns)
    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), from ``text`` alone.

    Columns of these names are replaced.  A text that is null or has no letter
    gets "und" and 0.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType(docs.schema.fields + [T.StructField("lang_pred", T.StringType()),
                                                T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_predict(shared, schema.fieldNames()), schema)
