"""Searches and exact duplicates against plain Python on small invented rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from opstally.llm import exact_duplicates as ed
from opstally.llm import hard_negatives as hn
from opstally.llm import lexical_search as ls
from pyspark.sql import functions as F


def searched_texts() -> tuple[list[tuple], list[tuple]]:
    """Documents and items with a skewed vocabulary, odd characters and empty rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Straße", "naïve", "ÉCOLE", "日本", "a b"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return rng.choice([" ", ", ", "\x00-\n"]).join(rng.choices(vocabulary, weights, k=n)).replace("w", rng.choice("wW"))

    docs = [(i, text(rng.choice([1, 5, 40, 200])), "x") for i in range(300)]
    docs += [(300 + i, "same words here", "x") for i in range(30)] + [(400, None, "x"), (401, "", "x"), (402, "..!", "x")]
    items = [(i, text(rng.choice([1, 3, 12, 30])), 1) for i in range(25)]
    items += [(30, None, 1), (31, "?", 1), (32, "unseen", 1), (33, "words words same", 1)]
    return docs, items


def expected_ranking(docs, items, k):
    def terms(text):
        folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)

    held = {i: Counter(terms(t)) for i, t, _ in docs}
    length = {i: sum(c.values()) for i, c in held.items()}
    n, total = sum(1 for v in length.values() if v), sum(length.values())
    df = Counter(t for c in held.values() for t in c)
    rows = []
    for item, text, _ in items:
        scores = {}
        for i, c in held.items():
            m = 75 + 25 * length[i] * n // total
            scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                            * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
        best = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i))[:k]
        rows += [(item, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    return rows


@pytest.mark.parametrize("k, characters", [(20, 4_000_000), (3, 500)])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, k, characters):
    monkeypatch.setattr(ls, "ITEM_CHARACTERS", characters)
    docs, items = searched_texts()
    got = ls.ranked_search(spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3),
                           spark.createDataFrame(items, "item_id long, text string, rank int"), k)
    assert sorted(map(tuple, got.collect())) == expected_ranking(docs, items, k)


def test_ranked_search_opens_no_more_accumulators_than_needed():
    batch = ls.pa.RecordBatch.from_pydict(
        {"doc_id": list(range(100)), "n_terms": [10] * 100,
         "terms": [[0, 1]] * 3 + [[1]] * 97, "times": [[1, 1]] * 3 + [[1]] * 97},
        ls.pa.schema([("doc_id", ls.pa.int64()), ("n_terms", ls.pa.int64()),
                      ("terms", ls.pa.list_(ls.pa.int32())), ("times", ls.pa.list_(ls.pa.int32()))]))
    items = ls.Items(np.array([1]), [], [], np.array([4000, 5]), 100, 1000)
    scores = np.zeros(100, np.int64)
    found = ls._Postings(batch, items).score(np.array([0, 1]), np.array([1, 1]), 2, 0, scores)
    assert found.tolist() == [0, 1, 2] and np.count_nonzero(scores) == 3
    assert len(set(scores[:3].tolist())) == 1 and scores[0] > 4005 * 400_000


def test_ranked_search_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ls.ranked_search(docs, items).count() == 0
    assert ls.ranked_search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def copied_texts() -> list[tuple]:
    rng = random.Random(2)
    rows = [(i, rng.choice(["", None, "a", "A", "a ", "é", "é", f"own {i}"]), "k") for i in range(200)]
    return rows + [(None, "only without id", "k"), (None, "a", "k"), (7000, "repeated", "k"), (7000, "repeated", "k")]


@pytest.mark.parametrize("seen, per_part", [("doc_id < 100", 100_000), ("doc_id % 2 = 0", 5), ("false", 100), ("true", 7)])
def test_exact_duplicates_equal_grouping_by_text(spark, monkeypatch, seen, per_part):
    monkeypatch.setattr(ed, "DIGESTS_PER_PART", per_part)
    rows, groups = copied_texts(), {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    want = []
    for i, text, _ in rows:
        ids = groups[text or ""]
        keep = max((x for x in ids if x is not None), default=None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(4)
    got = [tuple(r) for r in ed.exact_duplicates(docs, F.expr(seen)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_history_is_kept_between_runs_and_dealt_anew_when_it_grows(spark, monkeypatch, scratch):
    monkeypatch.setattr(ed, "DIGESTS_PER_PART", 10)
    rows = spark.range(300).select(F.col("id").alias("doc_id"), F.unhex(F.sha2((F.col("id") % 120).cast("string"), 256)).alias("digest"))
    ed.build_history(ed.text_groups(rows.where("doc_id < 20")), 1).write.parquet(f"{scratch}/history")
    merged = ed.merge_history(spark.read.parquet(f"{scratch}/history"), ed.text_groups(rows.where("doc_id >= 20")))
    assert sorted(map(tuple, merged.select("keep_id", "group_size").collect())) == sorted(
        (max(x for x in range(300) if x % 120 == i), 3 if i < 60 else 2) for i in range(120))


def test_perfect_hash_gives_every_digest_its_own_slot():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(5000)), np.uint8)
    assert sorted(ed.slots(ed.perfect_hash(digests), digests).tolist()) == list(range(5000))


def vectors() -> list[tuple]:
    """Clustered and random vectors with few distinct values, so that scores tie, and odd rows."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 21))
    x = np.where(np.arange(500)[:, None] % 2, centres[np.arange(500) % 6] + rng.normal(size=(500, 21)) / 8,
                 rng.integers(-1, 2, size=(500, 21)))
    rows = [(i, [float(v) for v in x[i]], int(rng.integers(3))) for i in range(500)]
    odd = [None, [], [1.0], [None] * 21, [float("nan")] * 21, [float("inf")] * 21, [1e30] * 21]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, [1.0] * 21, None), (None, [1.0] * 21, 1),
                                                                   (2100, [0.0] * 21, 2)]


@pytest.mark.parametrize("per_pass", [10_000, 9])
def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch, per_pass):
    monkeypatch.setattr(hn, "ANCHORS_PER_PASS", per_pass)
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in vectors()
             if i is not None and (i < 1000 or i == 2100)}
    want = []
    for anchor in (i for i in whole if i % 20 == 0):
        vector, label = whole[anchor]
        score = {i: sum(a * b for a, b in zip(vector, v)) for i, (v, _) in whole.items() if i != anchor}
        best = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in best if whole[i][1] == label][:5]:
            p = score[positive]
            hard = [i for i in best if whole[i][1] != label and 30 * p <= 100 * score[i] <= 90 * p][:10]
            want += [(anchor, positive, r + 1, i, p, score[i]) for r, i in enumerate(hard)]
    df = spark.createDataFrame(vectors(), "vec_id long, embedding array<double>, label int").repartition(3)
    got = hn.hard_negatives(df.withColumn("row", F.lit(1)), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_hard_negatives_without_usable_rows(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert hn.hard_negatives(none, F.lit(True)).count() == 0


def test_summaries_leave_out_rows_without_multiplying_them():
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(200, 16)), 4, axis=1) * 200 + rng.normal(size=(200, 64))
    x = np.floor(x).astype(np.int64)
    means, deviations = hn.summaries(x)
    block = hn.Block(hn.pa.record_batch({
        "vec_id": np.arange(200), "label": np.zeros(200, np.int64), "vector": hn._lists(x),
        "means": hn._lists(means), "deviations": hn._lists(deviations)}))
    scores = x @ x[0]
    left = block.within(np.arange(200), block, 0, int(scores[0] // 2), 2**63 - 1)
    true = np.flatnonzero(scores >= scores[0] // 2)
    assert set(true) <= set(left) and len(left) <= len(true) + 2
