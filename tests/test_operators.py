"""Operator laws: global rank with a hot tie and many buckets, repeatable
capped samples, grouped exact quantiles, histogram edges and approximate
bounds."""

from __future__ import annotations

import math
import random

import pytest

from opstally.operators.quantiles import approx_percentiles, grouped_exact_quantiles
from opstally.operators.ranking import global_rank
from opstally.operators.shaping import capped_sample, equal_width_bins, slice_rows


def test_global_rank_splits_a_hot_score_across_buckets(spark):
    rng = random.Random(5)
    # a third of the rows share one score; the rest are spread out
    rows = [(f"s{i:05d}", 0.0 if i % 3 == 0 else round(rng.random() * 100, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "sku string, score double")
    ranked = global_rank(df, [("score", "desc"), "sku"], partitions=15).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["priority_rank"])
    assert [r["priority_rank"] for r in got] == list(range(1, 3001))
    assert [(r["sku"], r["score"]) for r in got] == expected


def test_global_rank_of_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "k string")
    assert global_rank(empty, ["k"]).count() == 0
    one = spark.createDataFrame([("a",)], "k string")
    assert global_rank(one, ["k"], rank_col="r").first()["r"] == 1


def test_capped_sample_is_repeatable_and_never_repeats_rows(spark):
    rows = [(i % 50, f"v{i % 7}") for i in range(500)]  # many identical rows
    df = spark.createDataFrame(rows, "a int, b string")
    s1 = sorted(tuple(r) for r in capped_sample(df, 100, 42).collect())
    s2 = sorted(tuple(r) for r in capped_sample(df.repartition(5), 100, 42).collect())
    assert s1 == s2 and len(s1) == 100
    from collections import Counter
    have, picked = Counter(rows), Counter(s1)
    assert all(picked[k] <= have[k] for k in picked)
    assert capped_sample(df, 1000, 42).count() == 500


def test_grouped_quantiles_match_linear_interpolation(spark):
    rng = random.Random(3)
    rows = [(g, None if g == "c" and i % 2 else float(rng.randint(0, 100)))
            for g in "abc" for i in range(37 if g != "b" else 1)]
    rows.append((None, 5.0))
    df = spark.createDataFrame(rows, "g string, y double")
    got = {r["g"]: r for r in grouped_exact_quantiles(df, ["g"], "y", [0.25, 0.5, 0.75],
                                                       ["q1", "q2", "q3"]).collect()}

    def lin(vals, p):
        vals = sorted(vals)
        pos = (len(vals) - 1) * p
        lo, hi = math.floor(pos), math.ceil(pos)
        return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)

    for g in ["a", "b", "c", None]:
        vals = [y for k, y in rows if k == g and y is not None]
        assert got[g]["n"] == len(vals)
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert got[g][name] == pytest.approx(lin(vals, p))


@pytest.mark.parametrize("n", [1, 2, 3, 10, 11, 500, 60_000])
def test_exact_quantiles_of_many_and_few_rows(spark, n):
    rng = random.Random(n)
    # a third of the values is the same, as in a column with many zeros
    values = [0.0 if rng.random() < 0.34 else rng.gauss(0, 1e6) for _ in range(n)]
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    got = grouped_exact_quantiles(df, [], "x", probs).first()
    values.sort()
    for i, p in enumerate(probs):
        place = (n - 1) * p
        low, high = values[math.floor(place)], values[math.ceil(place)]
        assert got[f"q{i}"] == pytest.approx(low + (high - low) * (place - math.floor(place)))


def test_approx_percentile_stays_within_rank_bound(spark):
    vals = [float(v) for v in range(10000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    t = approx_percentiles(df, ["x"], 0.75).first()["p_x"]
    n = len(vals)
    p = (n - 1) * 0.75
    assert vals[max(0, math.floor(p - 0.01 * n))] <= t <= vals[min(n - 1, math.ceil(p + 0.01 * n))]


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,)], "x double")
    bins = {r["bin"]: r for r in equal_width_bins(df, "x", 3, fill_empty=True).collect()}
    assert [bins[i]["entries"] for i in (1, 2, 3)] == [1, 1, 2]
    assert bins[3]["bin_high"] == 3.0
    flat = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    one = equal_width_bins(flat, "x", 30, fill_empty=True).collect()
    assert len(one) == 1 and one[0]["bin"] == 1 and one[0]["entries"] == 2


@pytest.mark.parametrize("value,expected", [([], 4), ("All", 4), ("ALL", 4), (None, 4),
                                            ("a", 2), (["a", "b"], 3)])
def test_slice_rows_filter_forms(spark, value, expected):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "k string")
    assert slice_rows(df, {"k": value}).count() == expected


def test_global_rank_splits_identical_keys_between_buckets(spark):
    # one value repeated by a third of the rows, as a hot group would be
    rows = [("g", 1.0) if i % 3 == 0 else ("g", float(i)) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, y double").repartition(4)
    ranked = global_rank(df, ["g", "y"], rank_col="r", partitions=15)
    got = ranked.orderBy("r").collect()
    assert [r["r"] for r in got] == list(range(1, 1501))
    assert [r["y"] for r in got] == sorted(y for _, y in rows)
    q = grouped_exact_quantiles(df, ["g"], "y", [0.5], ["m"]).first()
    ys = sorted(y for _, y in rows)
    assert q["m"] == pytest.approx((ys[749] + ys[750]) / 2)


def test_empty_rows_and_columns_are_dropped(spark):
    from opstally.operators.shaping import drop_empty_columns, drop_empty_rows
    df = spark.createDataFrame([("a", None, 1), (None, None, None), ("b", None, None)],
                               "x string, y string, z int")
    cleaned = drop_empty_columns(drop_empty_rows(df))
    assert cleaned.columns == ["x", "z"] and cleaned.count() == 2
