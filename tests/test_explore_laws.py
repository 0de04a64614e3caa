"""Exploration and profiling jobs checked against brute-force Python over
the same tables, or against the laws their results must satisfy."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from opstally.plans import explore, explore_jobs, inventory_jobs, modelling_jobs

DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
WHOLE = re.compile(r"^[+-]?[0-9]+$")


def _narrow(lo, hi):
    for name, bits in (("tinyint", 8), ("smallint", 16), ("int", 32)):
        if -(2 ** (bits - 1)) <= lo and hi < 2 ** (bits - 1):
            return name
    return "bigint"


def brute_promotion(table):
    rows = table.num_rows
    out = {}
    for field in table.schema:
        vals = table.column(field.name).to_pylist()
        if str(field.type) == "string":
            present = [v for v in vals if v not in (None, "", "NA")]
            ok = [v for v in present if DECIMAL.match(v.strip())]
            if present and len(ok) == len(present):
                if len(present) == rows and all(WHOLE.match(v.strip()) for v in present):
                    ints = [int(v) for v in present]
                    out[field.name] = (True, _narrow(min(ints), max(ints)))
                else:
                    out[field.name] = (True, "double")
            elif len(ok) >= int(0.9 * max(rows, 1)):
                out[field.name] = (True, "double")
            else:
                out[field.name] = (False, "string")
        elif str(field.type) in ("int32", "int64"):
            nums = [v for v in vals if v is not None]
            out[field.name] = (False, _narrow(min(nums), max(nums)))
        else:
            out[field.name] = (False, None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_athlete_promotion_matches_brute_force(spark, folder):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = brute_promotion(pq.read_table(os.path.join(base, "athlete_entries.parquet")))
    got = {r["column_name"]: (r["promoted"], r["result_type"])
           for r in explore_jobs.athlete_load_promote_job(spark, base).collect()}
    assert got == want


def test_column_roles_laws(spark, sf001):
    rows = explore_jobs.column_roles_job(spark, sf001).orderBy("position").collect()
    assert "ID" not in [r["column_name"] for r in rows]
    numeric = [r["column_name"] for r in rows if r["role"] == "numeric"]
    assert [r["column_name"] for r in rows if r["is_default_x"]] == numeric[:1]
    assert [r["column_name"] for r in rows if r["is_default_y"]] == numeric[1:2]
    assert all(r["split_ok"] == (r["distinct_values"] <= 12) for r in rows)


def test_approximate_profile_within_five_percent(spark, sf001):
    exact = {r["column_name"]: r for r in modelling_jobs.column_profile_job(spark, sf001).collect()}
    approx = modelling_jobs.column_profile_approx_job(spark, sf001).collect()
    for r in approx:
        e = exact[r["column_name"]]
        assert r["null_count"] == e["null_count"]
        assert abs(r["distinct_count_approx"] - e["distinct_count"]) <= 0.05 * e["distinct_count"]


def test_approximate_thresholds_within_rank_bound(spark, sf001):
    pos = inventory_jobs.sku_position_job(spark, sf001).collect()
    n = len(pos)
    for r in inventory_jobs.materiality_thresholds_approx_job(spark, sf001).collect():
        vals = sorted(p[r["measure"]] for p in pos)
        p = (n - 1) * 0.75
        lo = vals[max(0, math.floor(p - 0.01 * n))]
        hi = vals[min(n - 1, math.ceil(p + 0.01 * n))]
        assert r["n"] == n and lo <= r["threshold"] <= hi


@pytest.mark.parametrize("job,cap", [("height_weight_sample", 8000), ("explorer_scatter_sample", 3000)])
def test_samples_return_only_eligible_rows_once(spark, sf001, job, cap):
    import os
    df = getattr(explore_jobs, f"{job}_job")(spark, sf001)
    got = Counter(tuple(r) for r in df.collect())
    table = pq.read_table(os.path.join(sf001, "athlete_entries.parquet")).to_pylist()

    def num(v):
        v = None if v is None else str(v).strip()
        return float(v) if v and DECIMAL.match(v) else None

    if job == "height_weight_sample":
        eligible = Counter((num(r["Height"]), num(r["Weight"]), r["Sex"]) for r in table
                           if num(r["Height"]) is not None and num(r["Weight"]) is not None)
    else:
        eligible = Counter((str(r["Year"]), num(r["Age"]), r["Sex"]) for r in table
                           if r["Year"] is not None and num(r["Age"]) is not None
                           and r["Age"] not in ("", "NA"))
    assert sum(got.values()) == min(cap, sum(eligible.values()))
    assert all(got[k] <= eligible[k] for k in got)
    again = Counter(tuple(r) for r in getattr(explore_jobs, f"{job}_job")(spark, sf001).collect())
    assert again == got


def test_facet_values_under_parent_filter(spark, sf001):
    cars = spark.read.parquet(f"{sf001}/car_models.parquet")
    maker = cars.first()["Manufacturer"]
    got = explore.facet_values(cars, "Model", {"Manufacturer": [maker]}).orderBy("position").collect()
    want = sorted({r["Model"] for r in cars.where(cars.Manufacturer == maker).collect()
                   if r["Model"] is not None})
    assert [r["value"] for r in got] == want
    assert [r["position"] for r in got] == list(range(1, len(want) + 1))
