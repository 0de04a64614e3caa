"""How well stock serves orders: shortages, missed shipments and reorder points.

Stock and orders are folded to one row per SKU and day before they meet, so
the windows below run over days and never over single orders or snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opstally.plans.inventory import master_rows, valid_snapshots


def daily_stock(snapshots: DataFrame) -> DataFrame:
    """Physical stock per SKU and day over all locations; a snapshot sent twice counts once."""
    return (valid_snapshots(snapshots).groupBy("sku", "location", "snapshot_date")
            .agg(F.max(F.struct("system_qty", "physical_qty")).alias("row"))
            .groupBy("sku", F.col("snapshot_date").alias("day")).agg(F.sum("row.physical_qty").alias("stock_qty")))


def daily_orders(orders: DataFrame) -> DataFrame:
    """Units ordered per SKU and day, each order once."""
    return (orders.dropDuplicates(["order_id"]).groupBy("sku", F.col("order_date").alias("day"))
            .agg(F.sum("ordered_qty").alias("ordered_qty")))


def missed_shipments(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Orders shipped late, short or not at all, and whether stock was lacking.

    ``stock_qty`` is the SKU's stock on its last counted day up to the promised
    date.  It is looked up once for each SKU and promised date, not per order.
    """
    shipped_late = F.col("ship_date").isNull() | (F.col("ship_date") > F.col("promised_date"))
    miss = (F.when(F.col("shipped_qty") <= 0, "unshipped")
            .when(F.col("shipped_qty") < F.col("ordered_qty"), "partial").when(shipped_late, "late"))
    missed = (orders.dropDuplicates(["order_id"]).where("ordered_qty > 0")
              .withColumn("miss", miss).where("miss IS NOT NULL"))
    asked = missed.select("sku", F.col("promised_date").alias("day")).distinct()
    so_far = Window.partitionBy("sku").orderBy("day")
    known = (daily_stock(snapshots).unionByName(asked, allowMissingColumns=True)
             .groupBy("sku", "day").agg(F.max("stock_qty").alias("stock_qty"))
             .select("sku", F.col("day").alias("promised_date"),
                     F.last("stock_qty", ignorenulls=True).over(so_far).alias("stock_qty")))
    days_late = F.when(F.col("ship_date").isNotNull(),
                       F.greatest(F.datediff("ship_date", "promised_date"), F.lit(0)))
    cause = (F.when(F.col("stock_qty").isNull(), "unknown")
             .when(F.col("stock_qty") < F.col("ordered_qty"), "stock").otherwise("handling"))
    return missed.join(known, ["sku", "promised_date"], "left").select(
        "order_id", "sku", "customer_segment", "promised_date", "miss", days_late.alias("days_late"),
        "stock_qty", cause.alias("cause"))


def stock_shortage_episodes(snapshots: DataFrame, master: DataFrame, orders: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a SKU's stock was at or below its safety stock.

    A day without a count of the SKU ends a run.  Orders join the short days
    one by one, so a run needs no range join to find the orders it met.
    """
    last_day = snapshots.agg(F.max("snapshot_date").alias("last_snapshot"))
    safety = master_rows(master, "safety_stock").select("sku", "safety_stock")
    short = daily_stock(snapshots).join(safety, "sku").where("stock_qty <= safety_stock")
    place = F.row_number().over(Window.partitionBy("sku").orderBy("day"))
    return (short.withColumn("run", F.date_sub("day", place))
            .join(daily_orders(orders), ["sku", "day"], "left")
            .groupBy("sku", "run").agg(
                F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                F.count("*").cast("int").alias("days_short"), F.min("stock_qty").alias("lowest_qty"),
                F.coalesce(F.sum("ordered_qty"), F.lit(0)).cast("long").alias("ordered_qty"))
            .crossJoin(F.broadcast(last_day))
            .withColumn("still_short", F.col("last_day") == F.col("last_snapshot"))
            .drop("run", "last_snapshot"))


def reorder_point_review(master: DataFrame, orders: DataFrame, service_pct: float = 95) -> DataFrame:
    """Each SKU's reorder point against the demand of every lead time in the past.

    A window is a run of as many days as the lead time takes (at least one, at
    most the whole history).  ``covered_pct`` of the windows needed no more
    than the reorder point; the recommended one covers ``service_pct``.

    The demand of a window changes only when an order day enters it or leaves
    it, so each order day gives two changes, and windows between two changes
    are counted together.  The work grows with the orders, not with the days.
    """
    period = orders.agg(F.min("order_date").alias("first_day"),
                        F.coalesce(F.datediff(F.max("order_date"), F.min("order_date")) + 1, F.lit(1)).alias("days"))
    skus = (master_rows(master, "lead_time_days", "reorder_point")
            .select("sku", "lead_time_days", "reorder_point", "unit_cost").crossJoin(F.broadcast(period))
            .withColumn("lead", F.least(F.greatest(F.coalesce("lead_time_days", F.lit(1)), F.lit(1)), "days")))
    number = F.datediff("day", "first_day") + 1
    units = F.coalesce("ordered_qty", F.lit(0))
    changes = F.array(F.struct(F.greatest(number, "lead").alias("last"), units.alias("units")),
                      F.struct((number + F.col("lead")).alias("last"), (-units).alias("units")))
    first = skus.select("sku", "days", F.col("lead").alias("last"), F.lit(0).cast("long").alias("units"))
    by_last = Window.partitionBy("sku").orderBy("last")
    windows = (daily_orders(orders).where("day IS NOT NULL").join(skus, "sku")
               .select("sku", "days", F.inline(changes)).where("last <= days").unionByName(first)
               .groupBy("sku", "days", "last").agg(F.sum("units").alias("change"))
               .select("sku", F.sum("change").over(by_last).alias("units"),
                       (F.coalesce(F.lead("last").over(by_last), F.col("days") + 1) - F.col("last")).alias("windows"))
               .groupBy("sku", "units").agg(F.sum("windows").alias("windows")))
    every = Window.partitionBy("sku")
    counted = windows.select(
        "sku", "units", "windows", F.sum("windows").over(every).alias("all_windows"),
        F.sum("windows").over(every.orderBy("units")).alias("covered"))
    enough = F.col("covered") * 100 >= F.col("all_windows") * F.lit(service_pct)
    review = counted.join(skus, "sku").groupBy("sku", "lead_time_days", "reorder_point", "unit_cost").agg(
        (F.lit(100.0) * F.coalesce(F.sum(F.when(F.col("units") <= F.col("reorder_point"), F.col("windows"))), F.lit(0))
         / F.max("all_windows")).alias("covered_pct"),
        F.greatest(F.min(F.when(enough, F.col("units"))), F.lit(0)).cast("long").alias("recommended_reorder_point"))
    change = (F.col("recommended_reorder_point") - F.col("reorder_point")) * F.col("unit_cost").cast("double")
    return review.select("sku", "lead_time_days", "reorder_point", "covered_pct", "recommended_reorder_point",
                         change.alias("stock_value_change"))
