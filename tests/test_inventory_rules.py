"""Hand-built cases for the inventory rules: tiers, thresholds, latest rows,
zero-demand handling, accuracy and count history."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

D0 = dt.date(2026, 1, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


def master_row(sku, cost="10.00", lead=10, reorder=50, safety=20, name=None):
    return (sku, name or f"Item {sku}", "Cat", "Supp", Decimal(cost), lead, reorder, safety, 100, "Y")


def snap_row(d, sku, loc, system, physical, cost="10.00", zone="Z1"):
    return (day(d), sku, loc, zone, system, physical, Decimal(cost) if cost is not None else None)


def order_row(oid, sku, qty, shipped=None, d=0, promised=10, shipped_on=5):
    return (oid, day(d), sku, qty, qty if shipped is None else shipped, day(promised),
            day(shipped_on) if shipped_on is not None else None, "Retail")


def by_sku(df, key="sku"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_percentile_example_and_all_equal(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    from opstally.operators.quantiles import exact_percentiles
    assert exact_percentiles(df, ["x"], 0.75).first()["p_x"] == pytest.approx(4.75)
    same = spark.createDataFrame([(5.0,)] * 7, "x double")
    assert exact_percentiles(same, ["x"], 0.75).first()["p_x"] == 5.0
