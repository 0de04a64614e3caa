"""Hand-built cases for shortages, missed shipments, reorder points, count dates and clean sources."""

from __future__ import annotations

from collections import Counter

from opstally.plans import stock_service as service
from opstally.plans.correlations import measure_correlations
from opstally.plans.count_schedule import cycle_count_schedule
from opstally.plans.source_cleaning import clean_sources
from opstally.sources.tables import (
    CYCLE_COUNTS, INVENTORY_SNAPSHOT, PRODUCT_MASTER, SKU_ORDERS, STOCK_MOVEMENTS)
from tests.test_inventory_rules import day, master_row, order_row, snap_row
from tests.test_stock_flow import move


def test_missed_orders_look_up_the_last_stock_before_the_promise(spark):
    snapshots = spark.createDataFrame(
        [snap_row(1, "A", "L1", 5, 5), snap_row(1, "A", "L2", 4, 4), snap_row(8, "A", "L1", 99, 99)], INVENTORY_SNAPSHOT)
    rows = [order_row("late", "A", 9, promised=7, shipped_on=10), order_row("short", "A", 10, shipped=3, promised=7),
            order_row("none", "B", 1, shipped=0, promised=7, shipped_on=None), order_row("fine", "A", 1, promised=7)]
    got = service.missed_shipments(spark.createDataFrame(rows + rows[:1], SKU_ORDERS), snapshots).collect()
    assert {(r.order_id, r.miss, r.days_late, r.stock_qty, r.cause) for r in got} == {
        ("late", "late", 3, 9, "handling"), ("short", "partial", 0, 9, "stock"), ("none", "unshipped", None, None, "unknown")}
    assert len(got) == 3


def test_an_uncounted_day_ends_a_shortage(spark):
    stock = {1: 20, 2: 5, 3: 21, 4: 10, 6: 11}
    snapshots = spark.createDataFrame([snap_row(d, "A", "L1", q, q) for d, q in stock.items()], INVENTORY_SNAPSHOT)
    orders = spark.createDataFrame([order_row("1", "A", 7, d=2), order_row("2", "A", 3, d=3)], SKU_ORDERS)
    got = service.stock_shortage_episodes(snapshots, spark.createDataFrame([master_row("A")], PRODUCT_MASTER), orders)
    assert sorted(tuple(r) for r in got.select(
        "first_day", "last_day", "days_short", "lowest_qty", "ordered_qty", "still_short").collect()) == [
        (day(1), day(2), 2, 5, 7, False), (day(4), day(4), 1, 10, 0, False), (day(6), day(6), 1, 11, 0, True)]


def test_reorder_points_cover_the_stated_share_of_lead_times(spark):
    master = spark.createDataFrame([master_row("A", lead=2, reorder=5), master_row("B", lead=900)], PRODUCT_MASTER)
    orders = spark.createDataFrame([order_row(str(d), "A", q, d=d) for d, q in enumerate([1, 4, 2, 0, 8])], SKU_ORDERS)
    need = sorted([5, 6, 2, 8])  # demand of each two days
    last = -1
    for pct in (0, 25, 50, 75, 95, 100):
        got = {r.sku: r for r in service.reorder_point_review(master, orders, pct).collect()}
        assert got["A"].covered_pct == 50.0 and got["B"].recommended_reorder_point == 0
        expected = next(n for i, n in enumerate(need, 1) if i * 100 >= pct * len(need))
        assert got["A"].recommended_reorder_point == expected >= last
        last = expected
    none = service.reorder_point_review(master, orders.limit(0)).collect()
    assert [(r.covered_pct, r.recommended_reorder_point) for r in none] == [(100.0, 0)] * 2


def test_reorder_review_grows_with_orders_and_not_with_days(spark):
    master = spark.createDataFrame([master_row("A", lead=3, reorder=4), master_row("B", lead=2)], PRODUCT_MASTER)
    orders = spark.createDataFrame([order_row("1", "A", 4, d=0), order_row("2", "A", 5, d=2), order_row("3", "A", 1, d=9999)],
                                   SKU_ORDERS)
    review = service.reorder_point_review(master, orders, 99.98)
    got = {r.sku: r for r in review.collect()}
    # 9998 windows of three days: one needs 9 units, two need 5, one needs 1
    assert abs(got["A"].covered_pct - 100 * 9995 / 9998) < 1e-9 and got["A"].recommended_reorder_point == 5
    assert (got["B"].covered_pct, got["B"].recommended_reorder_point) == (100.0, 0)
    assert "sequence(" not in review._jdf.queryExecution().optimizedPlan().toString()


def test_counts_are_spread_evenly_and_return_at_their_interval(spark):
    queue = spark.createDataFrame(
        [(f"S{i}", "L", i, "Weekly" if i % 3 else "Monthly") for i in range(1, 60)],
        "sku string, location string, priority_rank int, recommended_count_frequency string")
    rows = cycle_count_schedule(queue, spark.createDataFrame([(day(0),)], "start_date date")).collect()
    dates = {}
    for r in rows:
        dates.setdefault((r.recommended_count_frequency, r.priority_rank), []).append((r.count_date - day(0)).days)
    for name, every in (("Weekly", 7), ("Monthly", 28)):
        mine = [sorted(dates[key]) for key in sorted(dates) if key[0] == name]
        assert all(d == list(range(d[0], 84, every)) for d in mine)
        first = [d[0] for d in mine]
        per_day = [Counter(first)[d] for d in range(every)]
        assert first == sorted(first) and per_day == sorted(per_day, reverse=True) and per_day[0] - per_day[-1] <= 1


def test_clean_sources_stay_as_they_are_when_cleaned_again(spark, scratch):
    sources = {
        "product_master": spark.createDataFrame([master_row("A", "1.00"), master_row("A", "2.00")], PRODUCT_MASTER),
        "inventory_snapshot": spark.createDataFrame(
            [snap_row(1, "A", "L1", 9, None), snap_row(1, "A", "L1", 1, 1), snap_row(2, "A", "L1", -1, None),
             snap_row(1, "X", "L1", 1, 1)], INVENTORY_SNAPSHOT),
        "stock_movements": spark.createDataFrame([move(1, 1, " pick ", 2), move(2, 1, "lost", None)], STOCK_MOVEMENTS),
        "sku_orders": spark.createDataFrame([order_row("1", "A", 2, shipped=3, d=9, shipped_on=5)], SKU_ORDERS),
        "cycle_counts": spark.createDataFrame([], CYCLE_COUNTS),
    }
    first = {r.source_table: tuple(r)[1:] for r in clean_sources(sources, f"{scratch}/one").collect()}
    assert first == {"product_master": (2, 1, 0, 1), "inventory_snapshot": (4, 1, 2, 1), "stock_movements": (2, 0, 1, 1),
                     "sku_orders": (1, 0, 1, 0), "cycle_counts": (0, 0, 0, 0)}
    rejected = {name: spark.read.parquet(f"{scratch}/one/rejected/{name}.parquet") for name in sources}
    assert {frozenset(r.reject_reasons) for r in rejected["inventory_snapshot"].collect()} == {
        frozenset({"negative quantity", "no count"}), frozenset({"unknown sku"})}
    assert rejected["sku_orders"].first().reject_reasons == ["shipped more than ordered", "shipped before ordered"]
    clean = {name: spark.read.parquet(f"{scratch}/one/clean/{name}.parquet") for name in sources}
    assert clean["stock_movements"].first().transaction_type == "PICK"
    assert all(clean[name].columns == df.columns for name, df in sources.items())
    for r in clean_sources(clean, f"{scratch}/two").collect():
        assert (r.read_rows, r.repeated_rows, r.rejected_rows) == (first[r.source_table][3], 0, 0)


def test_correlations_need_two_rows_and_a_change(spark):
    rows = [("1", " 2 ", 5.0, None), ("2", "4", 5.0, 1.0), ("3", "6", 5.0, None), ("x", "0", 5.0, None)]
    df = spark.createDataFrame(rows, "a string, b string, c double, d double")
    got = {(r.column_a, r.column_b): (r.row_count, r.correlation) for r in measure_correlations(df, df.columns).collect()}
    assert got[("a", "b")][0] == 3 and abs(got[("a", "b")][1] - 1) < 1e-12
    assert got[("a", "c")] == (3, None) and got[("a", "d")] == (1, None) and len(got) == 6
