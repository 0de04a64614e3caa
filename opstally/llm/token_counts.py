"""Token counts of texts by heap-based byte-pair merging.

Counts what a ``tokenizers`` file of kind BPE (byte-level, with an end-of-word
suffix) would give, without producing identifiers: the symbols of each word
start as a linked list, a heap yields the adjacent pair of lowest rank, and the
number of tokens is the number of symbols minus the merges made.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opstally.llm.hashing import byte_slices

CACHED_WORDS = 1_000_000


def merged_symbols(symbols: list, rank: Callable[[tuple], int | None]) -> int:
    """Merge adjacent symbols in place until no pair has a rank any more.

    The pair of lowest rank goes first, the leftmost on ties.  A symbol that
    was merged into the one before it becomes None; returns how many are left.
    """
    n = left = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i) for i, r in enumerate(map(rank, zip(symbols, symbols[1:]))) if r is not None]
    heapq.heapify(heap)
    while heap:
        lowest, i = heapq.heappop(heap)
        j = after[i]
        # an entry whose pair has changed since it was pushed is stale
        if symbols[i] is None or j >= n or rank((symbols[i], symbols[j])) != lowest:
            continue
        symbols[i] += symbols[j]
        symbols[j] = None
        left -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (new := rank((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (new, i))
        if (h := before[i]) >= 0 and (new := rank((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (new, h))
    return left


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level BPE."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """The parts of a tokenizer file that decide how many tokens a text has."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        model = spec["model"]
        if steps != ["NFC", "Replace", "Lowercase"] or not split["invert"] or model["type"] != "BPE":
            raise ValueError("expected a lower-casing byte-level BPE tokenizer with a word pattern")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(pair): i for i, pair in enumerate(pairs)}
        self.suffix = model["end_of_word_suffix"] or ""
        self.words = regex.compile(split["pattern"]["Regex"])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.symbols = byte_symbols()
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        symbols = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.suffix
        return merged_symbols(symbols, self.ranks.get)

    def count(self, text: str) -> int:
        """Tokens of a text; special strings in it are one token each."""
        total = last = 0
        known = self.known
        for match in [*self.special.finditer(text), None]:
            piece = text[last:match.start()] if match else text[last:]
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            for word in self.words.findall(piece):
                n = known.get(word)
                if n is None:
                    n = self.word(word)
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    if len(word) < 100:
                        known[word] = n
                total += n
            if match:
                total += 1
                last = match.end()
        return total


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordBpe:
    """Python workers live on between tasks, and so does the tokenizer."""
    return WordBpe(definition)


def _counts(definition, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bpe = _tokenizer(definition.value)
    for batch in batches:
        for part in byte_slices(batch, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([bpe.count(t) for t in texts], pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every text of ``docs`` (doc_id, text).

    ``definition`` is the content of the tokenizer file.  Returns doc_id,
    n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit), a row per row
    of ``docs``, also for null and repeated ids.  Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(partial(_counts, shared), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
