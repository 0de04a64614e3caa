"""Document operators against plain Python on small invented texts."""

from __future__ import annotations

import random
import re

import pytest

from corpus_pipeline import keep_known_languages
from opstally.llm.components import connected_components
from opstally.llm.jobs import packed_sequences
from opstally.llm.language_id import identify_languages, train_language_model
from opstally.llm.near_duplicates import near_duplicates
from opstally.llm.packing import pack, pack_documents
from opstally.llm.repeated_passages import remove_repeated_passages
from opstally.llm.winnowing import Fingerprints, fingerprint, likeness
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, n_words string, bucket int"


def texts() -> list[tuple]:
    """Random word sequences with copies, edits, shared passages and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"W{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 30, 90])))) for i in range(40)]
    base = rows[1][1].split() + rng.choices(vocabulary, k=80)
    for i in range(40, 70):
        words = list(base)
        for at in rng.sample(range(len(words)), rng.choice([0, 1, 2, 4, 8])):
            words[at] = f"new{rng.random()}"
        rows.append((i, " ".join(words)))
    passage = " ".join(rng.choices(vocabulary, k=25))
    rows += [(70 + i, f"{i} start {passage}\n{passage} end {i}") for i in range(4)]
    return rows + [(80, None), (81, ""), (82, " \n"), (83, "a B"), (84, "A b"), (85, "same " * 60), (86, "same " * 60)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "old", 7) for i, t in texts()], SCHEMA).repartition(3)


def test_near_duplicates_equal_all_pairs(docs):
    sets, parent = {}, {}
    for i, t in texts():
        w = words((t or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
        parent[i] = i

    def find(x):
        return x if parent[x] == x else find(parent[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_near_duplicates_of_odd_tables(spark, docs):
    assert near_duplicates(docs.limit(0)).count() == 0
    rows = [(None, "x y z w v"), (None, "x y z w v"), (1, "x y z w v"), (1, "x y z w v")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [(1, 1, True)] * 2
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)] * 2


def test_components_do_not_depend_on_the_number_of_tasks(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    df = spark.createDataFrame(links, "a long, b long")
    one = {tuple(r) for r in connected_components(df).collect()}
    many = {tuple(r) for r in connected_components(df, links_per_task=40).select("node", "component").collect()}
    assert one == many
    assert (460, 400) in one


def test_repeated_passages_equal_a_scan_in_order(docs):
    seen, expected = set(), {}
    for i, t in texts():
        w = words(t)
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = remove_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "bucket", "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()} == expected


def test_untouched_layout_and_repeated_rows(spark):
    text = "  " + " ".join(map(str, range(30))) + "\n"
    rows = [(1, text), (1, text), (None, text), (2, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), keep_layout=True)
    assert sorted(map(str, ((r.doc_id, r.text, r.n_removed) for r in got.collect()))) == sorted(
        map(str, ((i, t, 0) for i, t in rows)))


def test_different_texts_of_one_id_are_documents_of_their_own(spark):
    shared, other = (" ".join(f"{c}{i}" for i in range(25)) for c in "ab")
    rows = [(1, shared + " x"), (1, other), (1, "y " + shared), (2, other + " " + other)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.n_removed for r in got if r.doc_id == 1) == [0, 0, 25]
    assert [(r.n_words, r.n_removed) for r in got if r.doc_id == 2] == [(50, 50)]


def test_winnowing_selects_the_rightmost_least_hash():
    found = Fingerprints(["abcabcabcabc", "", "ab"], gram=3, window=4)
    assert found.bounds.tolist()[-1] - found.bounds.tolist()[-2] == 1  # shorter than a gram
    assert found.bounds[1] == found.bounds[2]  # empty
    hashes = {}
    for h, p in zip(found.hashes[:found.bounds[1]], found.positions[:found.bounds[1]]):
        hashes.setdefault("abcabcabcabc"[p:p + 3], set()).add(int(h))
    least = min(hashes, key=lambda g: min(hashes[g]))
    expected = sorted({max(p for p in range(w, w + 4) if "abcabcabcabc"[p:p + 3] == least) for w in range(7)})
    assert found.positions[:found.bounds[1]].tolist() == expected


def test_shared_passages_share_a_fingerprint(spark):
    rng = random.Random(5)
    letters = "abcdefghij é"
    shared = "".join(rng.choices(letters, k=16 + 100 - 1))
    a, b = ("".join(rng.choices(letters, k=500)) for _ in range(2))
    df = fingerprint(spark.createDataFrame([(a + shared + b, b[:99] + shared), ("", None)], "a string, b string"), "a", "b")
    rows = df.select(F.size(F.array_intersect("a_hashes", "b_hashes")), likeness("a_hashes", "b_hashes")).collect()
    assert rows[0][0] >= 1 and 0 < rows[0][1] < 1
    assert tuple(rows[1]) == (0, 1.0)


def test_short_texts_with_a_common_half_share_a_fingerprint():
    rng = random.Random(6)
    for _ in range(100):
        common, a, b = ("".join(rng.choices("abcdefghij é", k=27)) for _ in range(3))
        found = Fingerprints([a + common, common + b])
        assert set(found.hashes[:found.bounds[1]]) & set(found.hashes[found.bounds[1]:])


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"en": ["the", "ing", "with", "and"], "de": ["ung", "sch", "der", "über"],
             "fr": ["eau", "ç", "est", "les"], "es": ["ción", "ñ", "los", "que"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(12)), lang)
            for i in range(200) for lang in [list(parts)[i % 4]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(df, usable=F.col("doc_id") < 120)
    tested = df.where("doc_id >= 120").unionByName(
        spark.createDataFrame([(None, None, "x"), (1, "12 ***", "x")], df.schema))
    got = identify_languages(tested, model).collect()
    real = [r for r in got if r.lang != "x"]
    assert sum(r.lang_pred == r.lang for r in real) >= 0.95 * len(real)
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in got if r.lang == "x")
    empty = train_language_model(df, usable=F.lit(False))
    assert identify_languages(df, empty).select("lang_pred").distinct().first()[0] == "und"


def test_language_stage_decides_with_and_without_labels(spark):
    texts = {"en": "the thing with the king and", "de": "der schaum und die übung"}
    rows = [(i, texts[lang], lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    rows += [(100, texts["en"], "de"), (101, None, "en"), (102, "12 ***", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in keep_known_languages(spark, docs, "").collect()}
    assert got == {i: ("en", "de")[i % 2] for i in range(60)} | {100: "en"}
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in keep_known_languages(spark, bare, "").collect()} == set(got)


def test_packing_keeps_every_token_and_conflicts_apart(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([5, 40, 99, 100, 101, 350]), f"s{i}", f"c{i // 2}") for i in range(200)]
    rows += [(900, None, "a", "b"), (901, 0, None, None), (902, 30, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster string")
    packed = pack_documents(df, F.col("size"), F.col("source"), F.col("cluster"), capacity=100).collect()
    tokens = {}
    for row in packed:
        assert row.used == sum(p.length for p in row.pieces) <= 100
        clusters = [i // 2 for i in row.doc_ids]
        assert len(set(clusters)) == len(clusters)
        for piece in row.pieces:
            for at in range(piece.start, piece.start + piece.length):
                assert (piece.doc_id, at) not in tokens
                tokens[piece.doc_id, at] = 1
    assert len(tokens) == sum(r[1] or 0 for r in rows)


def test_packing_is_a_plain_best_fit_among_sequences_without_conflict():
    rng = random.Random(8)
    lengths = [rng.choice([3, 9, 20, 33, 50, 77, 100]) for _ in range(700)]
    sources = [rng.choice(["hot"] * 3 + [None] * 5 + [f"s{i}" for i in range(20)]) for _ in lengths]
    clusters = [rng.choice([None, *range(200)]) for _ in lengths]
    plain: list[list[int]] = []
    for i in sorted(range(700), key=lambda i: -lengths[i]):
        best = None
        for n, sequence in enumerate(plain):
            free = 100 - sum(lengths[j] for j in sequence) - lengths[i]
            meets = any(labels[i] is not None and labels[i] == labels[j]
                        for j in sequence for labels in (sources, clusters))
            if free >= 0 and not meets and (best is None or free < best[0]):
                best = free, n
        if best is None:
            plain.append([i])
        else:
            plain[best[1]].append(i)
    assert pack(lengths, sources, clusters, capacity=100) == plain


def test_packed_sequences_have_ids_of_their_own(spark):
    rows = [(1, 250)] * 3 + [(None, 250)] * 3 + [(2, 7)] * 3
    df = spark.createDataFrame(rows, "doc_id long, size long").repartition(4)
    packed = pack_documents(df, F.col("size"), F.lit(None), F.lit(None), capacity=100).collect()
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert sum(row.used for row in packed) == sum(n for _, n in rows)


def test_packing_opens_a_sequence_for_each_piece_of_a_frequent_label():
    lengths, same, other = [10] * 60 + [90] * 5, ["x"] * 60 + [None] * 5, [f"y{i}" for i in range(65)]
    for labels in ((same, other), (other, same)):
        packed = pack(lengths, *labels, capacity=100)
        assert sorted(i for sequence in packed for i in sequence) == list(range(65))
        assert all(sum(i < 60 for i in sequence) <= 1 for sequence in packed)
        assert len(packed) == 60


def test_packed_sequences_keep_near_copies_apart(spark, tmp_path):
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[:50] + [f"new{i}"] + base[51:]), f"s{i}") for i in range(6)]
    rows += [(None, " ".join(base).upper(), "s6"), (None, " ".join(base), "s7"), (8, "some other text", "s8")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    packed = packed_sequences(spark, str(tmp_path)).collect()
    assert sum(row.used for row in packed) == 803
    assert len(packed) == 8
    assert all(sum(p.length == 100 for p in row.pieces) == 1 for row in packed)
