"""SKUs whose replenishment tier changed since an earlier day.

The snapshot and order facts are folded once, with one set of aggregates for
what is known now and one for what was known on the earlier day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opstally.plans.inventory import (
    DEFAULT_POLICY, TIERS, InventoryPolicy, replenishment_frame, sku_position, valid_snapshots)
from opstally.session import ensure_checkpoint_dir


def _pair_states(snapshots: DataFrame, day: dt.date) -> DataFrame:
    """Latest position and exposure of each pair, now and as known on ``day``."""
    exposure = (F.abs(F.col("system_qty") - F.col("physical_qty"))
                * F.coalesce(F.col("unit_cost"), F.lit(0).cast("decimal(18,2)")))
    position = F.struct("snapshot_date", "system_qty", "physical_qty")
    known = F.col("snapshot_date") <= F.lit(day)
    return valid_snapshots(snapshots).groupBy("sku", "location").agg(
        F.max(position).alias("now"), F.sum(exposure).alias("now_exposure"),
        F.max(F.when(known, position)).alias("then"), F.sum(F.when(known, exposure)).alias("then_exposure"))


def _tiers(states: DataFrame, run: str, master: DataFrame, ordered: DataFrame, period_days: int,
           policy: InventoryPolicy) -> DataFrame:
    system, physical = F.col(f"{run}.system_qty"), F.col(f"{run}.physical_qty")
    pairs = states.where(F.col(run).isNotNull()).select(
        "sku", "location", system.alias("latest_system_qty"), physical.alias("latest_physical_qty"),
        (system - physical).alias("quantity_variance"),
        F.abs(system - physical).alias("absolute_quantity_variance"),
        F.col(f"{run}_exposure").alias("exposure_dec"))
    demand = ordered.select("sku", (F.col(run).cast("double") / F.lit(float(period_days)))
                            .alias("average_daily_demand"))
    position = sku_position(pairs, master, demand, policy).checkpoint(eager=True)
    return replenishment_frame(position, pairs, policy).select("sku", "replenishment_tier")


def replenishment_tier_changes(master: DataFrame, snapshots: DataFrame, orders: DataFrame,
                               days_back: int = 7, policy: InventoryPolicy = DEFAULT_POLICY) -> DataFrame:
    """Compare the tiers of the replenishment queue with those ``days_back`` days earlier.

    The earlier run applies the same rules to the snapshots and orders dated up
    to that day; its thresholds come from those rows too.  Returns the SKUs
    whose tier differs (``escalated`` or ``eased``) and those that only the
    current run holds (``new``).
    """
    columns = "sku string, previous_tier string, current_tier string, tier_change string"
    # one row per calendar day
    dates = sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect() if r[0])
    if not dates:
        return master.sparkSession.createDataFrame([], columns)
    day = dates[-1] - dt.timedelta(days=days_back)
    known = [d for d in dates if d <= day]
    ensure_checkpoint_dir(master.sparkSession)
    states = _pair_states(snapshots, day).checkpoint(eager=True)
    ordered = orders.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.coalesce(F.sum("ordered_qty"), F.lit(0)).alias("now"),
        F.coalesce(F.sum(F.when(F.col("order_date") <= F.lit(day), F.col("ordered_qty"))), F.lit(0))
        .alias("then")).checkpoint(eager=True)
    current = _tiers(states, "now", master, ordered, (dates[-1] - dates[0]).days + 1, policy)
    current = current.withColumnRenamed("replenishment_tier", "current_tier")
    if known:
        previous = _tiers(states, "then", master, ordered, (known[-1] - known[0]).days + 1, policy)
        both = current.join(previous.withColumnRenamed("replenishment_tier", "previous_tier"), "sku", "left")
    else:
        both = current.withColumn("previous_tier", F.lit(None).cast("string"))
    order = F.array(*[F.lit(t) for t in TIERS])
    change = (F.when(F.col("previous_tier").isNull(), "new")
              .when(F.array_position(order, F.col("current_tier"))
                    < F.array_position(order, F.col("previous_tier")), "escalated").otherwise("eased"))
    return (both.where(~F.col("current_tier").eqNullSafe(F.col("previous_tier")))
            .select("sku", "previous_tier", "current_tier", change.alias("tier_change")))
