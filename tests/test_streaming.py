"""Streaming jobs: counts survive a restart without loss or double counting,
and the position upsert is order-independent and idempotent."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from opstally.sources.tables import INVENTORY_SNAPSHOT, STOCK_MOVEMENTS
from opstally.streaming.movements import current_movement_counts, run_movement_counts


def _moves(spark, n, start):
    ts = dt.datetime(2026, 1, 1)
    rows = [(f"t{start + i}", dt.date(2026, 1, 1), f"S{i % 3}", f"L{i % 2}", "Z", "PICK", 1,
             "Day", None, ts) for i in range(n)]
    rows.append((f"t{start}-late", dt.date(2025, 12, 1), "S0", "L0", "Z", "RETURN", 1, None, None, ts))
    return spark.createDataFrame(rows, STOCK_MOVEMENTS)


def test_movement_counts_resume_after_restart(spark, scratch):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    first, second = _moves(spark, 30, 0), _moves(spark, 12, 100)
    first.coalesce(1).write.mode("append").parquet(src)
    run_movement_counts(spark, src, ckpt, out)
    second.coalesce(1).write.mode("append").parquet(src)
    run_movement_counts(spark, src, ckpt, out)  # a new query on the same checkpoint
    run_movement_counts(spark, src, ckpt, out)  # nothing new: nothing recounted
    got = {(r["sku"], r["location"]): r["transaction_volume"]
           for r in current_movement_counts(spark, out).collect()}
    both = first.unionByName(second)
    want = {(r["sku"], r["location"]): r["n"] for r in
            both.groupBy("sku", "location").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def _snaps(spark):
    rows = []
    for d in range(4):
        for sku in ("A", "B"):
            rows.append((dt.date(2026, 1, 1 + d), sku, "L1", "Z", 10 + d, 9 + d, Decimal("1.00")))
    rows.append((dt.date(2026, 1, 4), "A", "L1", "Z", 13, 13, Decimal("1.00")))  # same-day repeat
    rows.append((dt.date(2026, 1, 2), "C", "L9", None, 1, None, None))  # not a valid row
    return spark.createDataFrame(rows, INVENTORY_SNAPSHOT)
