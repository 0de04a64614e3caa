"""Inventory queues under the alternative SQL rules.

The SQL rules differ from the default ones on purpose: inner joins (a SKU
without orders, or a pair without counts or movements, drops out), per-SKU
location counts, snapshot cost instead of master cost, cumulative absolute
variance, case-sensitive flags, a P75 exposure threshold for High count
tiers, and no score or rank.  They share the pair table of
``opstally.plans.inventory``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opstally.functions.exprs import first_match, is_exactly_yes
from opstally.operators.quantiles import exact_percentiles
from opstally.operators.ranking import global_rank
from opstally.plans.inventory import (
    DEFAULT_POLICY, TIERS, InventoryPolicy, location_recurrence, master_rows)


def _false_if_null(c):
    return F.coalesce(c, F.lit(False))


def replenishment_queue_sql(pairs: DataFrame, master: DataFrame, demand: DataFrame,
                            policy: InventoryPolicy = DEFAULT_POLICY) -> DataFrame:
    sums = pairs.groupBy("sku").agg(
        F.count(F.lit(1)).alias("location_count"),
        F.sum("latest_system_qty").alias("total_system_qty"),
        F.sum("latest_physical_qty").alias("total_physical_qty"),
        F.sum("quantity_variance").alias("total_quantity_variance"),
        F.sum("abs_variance_sum").alias("total_absolute_quantity_variance"),
        F.sum(F.col("latest_physical_qty") * F.col("latest_unit_cost")).alias("__value"),
        F.max("latest_unit_cost").alias("__cost"),
        F.sum("exposure_dec").alias("__exp"))
    m = master_rows(master).select("sku", "product_name", "category", "supplier",
                                   "reorder_point", "safety_stock", "lead_time_days")
    d = demand.select("sku", "average_daily_demand")
    j = sums.join(m, "sku").join(d, "sku")
    base = j.select(
        "sku", "product_name", "category", "supplier", "location_count", "total_system_qty",
        "total_physical_qty", "total_quantity_variance", "total_absolute_quantity_variance",
        F.col("__value").cast("double").alias("inventory_value"),
        F.col("__cost").cast("double").alias("unit_cost"),
        F.col("__exp").cast("double").alias("adjustment_exposure"),
        "average_daily_demand",
        F.try_divide(F.col("total_physical_qty").cast("double"), F.col("average_daily_demand"))
        .alias("days_of_supply"),
        "reorder_point", "safety_stock", "lead_time_days")
    t = exact_percentiles(base, ["inventory_value", "adjustment_exposure", "unit_cost"],
                          policy.materiality_percentile)
    p = F.col("total_physical_qty")
    dos = F.col("days_of_supply")
    lead = F.col("lead_time_days")
    q = base.crossJoin(F.broadcast(t)).select(
        *base.columns,
        _false_if_null((F.col("inventory_value") >= F.col("p_inventory_value"))
                       | (F.col("adjustment_exposure") >= F.col("p_adjustment_exposure"))
                       | (F.col("unit_cost") >= F.col("p_unit_cost"))).alias("materiality"),
        _false_if_null(p <= F.col("reorder_point")).alias("reorder_trigger"),
        _false_if_null(p <= F.col("safety_stock")).alias("safety_trigger"),
        _false_if_null(dos <= lead).alias("lead_trigger"))
    mat, rt, st, lt = (F.col(c) for c in
                       ("materiality", "reorder_trigger", "safety_trigger", "lead_trigger"))
    tier = first_match([
        (_false_if_null((p == 0) | (dos <= F.lit(policy.critical_lead_share) * lead)), "Critical"),
        (st & lt & mat, "Critical"),
        (rt & lt, "High"),
        (rt | lt | (mat & (F.col("adjustment_exposure") > 0)), "Watch"),
    ], "Routine")
    return q.withColumn("replenishment_tier", tier)


def cycle_count_queue_sql(pairs: DataFrame, master: DataFrame, counts: DataFrame,
                          volume: DataFrame, policy: InventoryPolicy = DEFAULT_POLICY) -> DataFrame:
    done = is_exactly_yes("completed_flag")
    ch = (counts.where(F.col("sku").isNotNull() & F.col("location").isNotNull())
          .groupBy("sku", "location").agg(
              F.count(F.lit(1)).alias("count_records"),
              F.count_if(done).alias("__done"),
              F.count_if(done & is_exactly_yes("recount_flag")).alias("recount_count")))
    recur = location_recurrence(pairs, policy).select(
        "location", (F.col("location_recurrence_flag") == "Y").alias("location_recurrence_flag"))
    p75 = exact_percentiles(pairs.select(F.col("exposure_dec").cast("double").alias("e")),
                            ["e"], policy.materiality_percentile)
    m = master_rows(master).select("sku", "product_name", "category")
    j = (pairs.join(m, "sku").join(ch, ["sku", "location"]).join(volume, ["sku", "location"])
         .join(recur, "location", "left").crossJoin(F.broadcast(p75)))
    q = j.select(
        "sku", "product_name", "category", "location", F.col("latest_zone").alias("zone"),
        "latest_system_qty", "latest_physical_qty", "quantity_variance",
        "absolute_quantity_variance",
        F.col("latest_unit_cost").cast("double").alias("unit_cost"),
        (F.col("latest_physical_qty") * F.col("latest_unit_cost")).cast("double")
        .alias("inventory_value"),
        F.col("exposure_dec").cast("double").alias("location_adjustment_exposure"),
        "variance_event_count",
        (F.col("variance_event_count") >= policy.recurring_events).alias("recurring_variance"),
        "count_records", "recount_count",
        (F.lit(100.0) * F.try_divide(F.col("recount_count").cast("double"),
                                     F.col("__done").cast("double"))).alias("recount_rate"),
        "transaction_volume",
        _false_if_null(F.col("location_recurrence_flag")).alias("location_recurrence_flag"),
        "p_e")
    rec, rc, av = F.col("recurring_variance"), F.col("recount_count"), F.col("absolute_quantity_variance")
    tier = first_match([
        (rec & (av >= policy.critical_abs_variance) & (rc >= policy.critical_recounts)
         & F.col("location_recurrence_flag"), "Critical"),
        (rec & ((rc >= policy.high_recounts)
                | _false_if_null(F.col("location_adjustment_exposure") >= F.col("p_e"))), "High"),
        (rec | (rc > 0) | (av > 0), "Watch"),
    ], "Routine")
    return q.withColumn("control_tier", tier).drop("p_e")


SQL_STOCKOUT_COLUMNS = [
    "sku", "product_name", "category", "supplier", "total_physical_qty", "average_daily_demand",
    "days_of_supply", "reorder_point", "safety_stock", "lead_time_days", "replenishment_tier"]


def stockout_report_sql(repl_sql: DataFrame) -> DataFrame:
    """Critical then High SKUs, by days of supply (nulls last), then SKU."""
    rows = repl_sql.where(F.col("replenishment_tier").isin("Critical", "High")).select(
        *SQL_STOCKOUT_COLUMNS,
        F.when(F.col("replenishment_tier") == "Critical", 1).otherwise(2).alias("__t"),
        F.col("days_of_supply").isNull().cast("int").alias("__dos_null"))
    ranked = global_rank(rows, ["__t", "__dos_null", "days_of_supply", "sku"],
                         rank_col="report_order")
    return ranked.select("report_order", *SQL_STOCKOUT_COLUMNS)


def sql_tier_counts(repl_sql: DataFrame, count_sql: DataFrame) -> DataFrame:
    order = F.create_map(*[x for i, t in enumerate(TIERS) for x in (F.lit(t), F.lit(i + 1))])
    r = repl_sql.groupBy(F.lit("replenishment").alias("queue"),
                         F.col("replenishment_tier").alias("tier")).agg(
        F.count(F.lit(1)).alias("row_count"))
    c = count_sql.groupBy(F.lit("count").alias("queue"), F.col("control_tier").alias("tier")).agg(
        F.count(F.lit(1)).alias("row_count"))
    u = r.unionByName(c)
    return u.select("queue", "tier", order[F.col("tier")].cast("int").alias("sort_order"),
                    "row_count")
