"""Hand-built cases for the stock ledger, adjustment drivers, tier changes and forecasts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from opstally.plans import stock_flow as flow
from opstally.plans.demand import sku_demand_forecast
from opstally.plans.inventory_jobs import sku_demand_forecast_job, stock_ledger_reconciliation_job
from opstally.plans.tier_changes import replenishment_tier_changes
from opstally.sources.tables import (
    INVENTORY_SNAPSHOT, PRODUCT_MASTER, SKU_ORDERS, STOCK_MOVEMENTS, read_table)
from pyspark.sql import functions as F
from tests.test_inventory_rules import day, master_row, order_row, snap_row


def move(number, on, kind, quantity, sku="A", location="L1", posted=0, shift="Day"):
    posted_at = dt.datetime.combine(day(on), dt.time()) + dt.timedelta(days=posted)
    return (f"T{number}", day(on), sku, location, "Z1", kind, quantity, shift, None, posted_at)


def test_ledger_counts_movements_of_the_period_once(spark):
    snapshots = spark.createDataFrame(
        [snap_row(1, "A", "L1", 10, 10), snap_row(1, "A", "L1", 12, 9), snap_row(5, "A", "L1", 40, 40),
         snap_row(3, "A", "L1", 99, None), snap_row(2, "B", "L1", 5, 5)], INVENTORY_SNAPSHOT)
    rows = [move(1, 1, "RECEIPT", 1000), move(2, 2, " receipt ", 30), move(3, 5, "PICK", 7),
            move(4, 6, "PICK", 500), move(5, 3, "ADJUSTMENT", -2), move(6, 3, "CYCLE_ADJ", 50),
            move(7, 3, "PICK", None), move(8, 4, "RETURN", 900), move(8, 4, "RETURN", 3, posted=1)]
    for sent in (rows, rows[::-1] + rows):
        transactions = flow.latest_transactions(spark.createDataFrame(sent, STOCK_MOVEMENTS))
        got = flow.stock_ledger_reconciliation(snapshots, transactions).collect()
        assert [tuple(r) for r in got] == [("A", "L1", day(1), day(5), 12, 40, 24, 4)]
        rejected = flow.rejected_transactions(transactions)
        assert {(r.transaction_id, r.reject_reason) for r in rejected.collect()} == {
            ("T6", "unknown movement type"), ("T7", "no quantity")}


def test_ledger_job_keeps_rejected_movements_in_a_table(spark, sf0001, scratch):
    stock_ledger_reconciliation_job(spark, sf0001, f"{scratch}/rejected")
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.count() > 0
    assert rejected.count() == rejected.select("transaction_id").distinct().count()


def test_every_driver_dimension_adds_up_to_the_same_total(spark):
    master = spark.createDataFrame([master_row("A", "2.00"), master_row("A", "1.00"), master_row("B", "10.00")],
                                   PRODUCT_MASTER)
    rows = [move(1, 1, "ADJUSTMENT", -5), move(2, 1, "adjustment", 5, shift=None), move(3, 1, "ADJUSTMENT", 3, "B"),
            move(4, 1, "ADJUSTMENT", 3, "unknown"), move(5, 1, "PICK", 3), move(6, 1, "ADJUSTMENT", None)]
    transactions = flow.latest_transactions(spark.createDataFrame(rows, STOCK_MOVEMENTS))
    got = {(r.dimension, r.dimension_value): tuple(r)[2:]
           for r in flow.adjustment_value_drivers(transactions, master).collect()}
    assert got["sku", "A"] == (2, 20.0, 40.0) and got["shift", None] == (1, 10.0, 20.0)
    for dimension in flow.DRIVER_DIMENSIONS:
        parts = [v for (d, _), v in got.items() if d == dimension]
        assert [sum(x) for x in zip(*parts)] == pytest.approx([3, 50.0, 100.0])


def test_tier_changes_between_two_days(spark):
    master = spark.createDataFrame([master_row(s) for s in "ABCD"], PRODUCT_MASTER)
    snapshots = spark.createDataFrame(
        [snap_row(d, s, "L1", q, q) for d in range(20) for s, q in
         (("A", 500 if d < 15 else 0), ("B", 0 if d < 15 else 500), ("C", 500))]
        + [snap_row(19, "D", "L1", 500, 500)], INVENTORY_SNAPSHOT)
    orders = spark.createDataFrame([order_row(f"o{s}{d}", s, 1, d=d) for s in "ABCD" for d in range(20)], SKU_ORDERS)
    got = {r.sku: tuple(r)[1:] for r in replenishment_tier_changes(master, snapshots, orders).collect()}
    assert got["A"] == ("Routine", "Critical", "escalated")
    assert got["B"] == ("Critical", "Routine", "eased")
    assert got["D"] == (None, "Routine", "new") and "C" not in got
    assert replenishment_tier_changes(master, snapshots, orders, days_back=0).count() == 0
    assert {r.tier_change for r in replenishment_tier_changes(master, snapshots, orders, 99).collect()} == {"new"}
    assert replenishment_tier_changes(master, snapshots.limit(0), orders).count() == 0


def test_forecast_follows_steady_demand_and_forgets_what_is_no_longer_ordered(spark):
    rows = [order_row(f"a{d}", "steady", 10, d=d) for d in range(0, 280, 7)]
    rows += [order_row(f"b{d}", "ended", 10, d=d) for d in range(0, 70, 7)] + [order_row("c", "fresh", 5, d=279)]
    got = {r.sku: r for r in sku_demand_forecast(spark.createDataFrame(rows, SKU_ORDERS)).collect()}
    assert got["steady"].forecast_units == pytest.approx(40, rel=0.05)
    assert got["steady"].backtest_units == pytest.approx(40, rel=0.05) and got["steady"].actual_units == 40
    assert 0 < got["ended"].backtest_units < got["ended"].baseline_units
    assert (got["fresh"].baseline_units, got["fresh"].backtest_units) == (0, 0) and got["fresh"].forecast_units > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001", "odd"])
def test_forecast_error_stays_near_that_of_the_mean(spark, sf001, scale):
    folder = sf001.replace("sf0.01", scale)
    forecast = sku_demand_forecast_job(spark, folder)
    error = forecast.agg(*[F.sum(F.abs(F.col(c) - F.col("actual_units"))) for c in ("backtest_units", "baseline_units")])
    model, baseline = error.first()
    assert model <= 1.1 * baseline
    orders = read_table(spark, folder, "sku_orders")
    held_out = F.datediff(F.lit(orders.agg(F.max("order_date")).first()[0]), "order_date") < 28
    changed = orders.withColumn("ordered_qty", F.when(held_out, 7777).otherwise(F.col("ordered_qty")))
    assert (sorted(tuple(r) for r in sku_demand_forecast(changed).select("sku", "backtest_units").collect())
            == sorted(tuple(r) for r in forecast.select("sku", "backtest_units").collect()))


def test_turnover_counts_each_snapshot_and_order_once(spark):
    snapshots = spark.createDataFrame(
        [snap_row(0, "A", "L1", 10, 10), snap_row(0, "A", "L1", 10, 10), snap_row(3, "A", "L2", 30, 30),
         snap_row(1, "B", "L1", 0, 0)], INVENTORY_SNAPSHOT)
    master = spark.createDataFrame([master_row("A", "2.00"), master_row("B")], PRODUCT_MASTER)
    orders = spark.createDataFrame([order_row("o1", "A", 5, d=0), order_row("o1", "A", 5, d=0),
                                    order_row("o2", "A", 7, d=9)], SKU_ORDERS)
    got = {r.sku: tuple(r)[1:] for r in flow.inventory_turnover(snapshots, master, orders).collect()}
    assert got == {"A": (20.0, 10.0, 0.5, day(9)), "B": (0.0, 0.0, None, None)}
