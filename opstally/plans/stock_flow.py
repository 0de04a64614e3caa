"""Stock movements against stock levels: the ledger and what adjustments cost.

A movement may be sent again, sometimes with another quantity, so every
transaction first counts as the row posted last.  From then on the facts are
folded to the grain a report needs before they meet another table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opstally.functions.exprs import pct, strip_ws
from opstally.plans.inventory import master_rows, valid_snapshots
from opstally.session import ensure_checkpoint_dir

INBOUND = ["RECEIPT", "TRANSFER_IN", "RETURN"]
OUTBOUND = ["PICK", "TRANSFER_OUT"]
ADJUSTMENT = "ADJUSTMENT"


def latest_transactions(movements: DataFrame) -> DataFrame:
    """Each transaction_id once, as its row with the latest posted_at.

    ``movement_type`` is the type in upper case without surrounding white space.
    """
    kept = ["transaction_date", "sku", "location", "zone", "transaction_type", "quantity", "shift"]
    return (movements.groupBy("transaction_id")
            .agg(F.max(F.struct("posted_at", *kept)).alias("row"))
            .select("transaction_id", "row.*")
            .withColumn("movement_type", F.upper(strip_ws("transaction_type"))))


def signed_quantity() -> Column:
    """Units a transaction adds to its location; null when it cannot be counted."""
    kind, quantity = F.col("movement_type"), F.col("quantity")
    return (F.when(kind.isin(*INBOUND, ADJUSTMENT), quantity)
            .when(kind.isin(OUTBOUND), -quantity))


def rejected_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions that the ledger cannot count, with the reason."""
    reason = F.when(F.col("quantity").isNull(), "no quantity").otherwise("unknown movement type")
    return transactions.where(signed_quantity().isNull()).withColumn("reject_reason", reason)


def stock_ledger_reconciliation(snapshots: DataFrame, transactions: DataFrame) -> DataFrame:
    """Stock change of each pair over its snapshot period against its movements.

    A snapshot states the stock after that day's movements, so those dated
    after the first snapshot and up to the last one explain the difference;
    ``unexplained_qty`` is the rest.  Pairs seen on one day only are left out.
    Movements are summed per pair and day before they meet the periods.
    """
    periods = (valid_snapshots(snapshots).groupBy("sku", "location").agg(
        F.min(F.struct("snapshot_date", (-F.col("system_qty")).alias("negative_qty"))).alias("first"),
        F.max(F.struct("snapshot_date", "system_qty")).alias("last"))
        .where("first.snapshot_date < last.snapshot_date")
        .select("sku", "location", F.col("first.snapshot_date").alias("opening_date"),
                F.col("last.snapshot_date").alias("closing_date"),
                (-F.col("first.negative_qty")).alias("opening_qty"),
                F.col("last.system_qty").alias("closing_qty")))
    daily = (transactions.withColumn("units", signed_quantity()).where("units IS NOT NULL")
             .groupBy("sku", "location", "transaction_date").agg(F.sum("units").alias("units")))
    p, d = periods.alias("p"), daily.alias("d")
    moved = (p.join(d, (F.col("p.sku") == F.col("d.sku")) & (F.col("p.location") == F.col("d.location"))
                    & (F.col("d.transaction_date") > F.col("p.opening_date"))
                    & (F.col("d.transaction_date") <= F.col("p.closing_date")), "left")
             .groupBy(*[F.col(f"p.{c}").alias(c) for c in periods.columns])
             .agg(F.coalesce(F.sum("d.units"), F.lit(0)).cast("long").alias("net_movement_qty")))
    return moved.withColumn(
        "unexplained_qty", F.col("closing_qty") - F.col("opening_qty") - F.col("net_movement_qty"))


DRIVER_DIMENSIONS = ["sku", "category", "supplier", "location", "zone", "shift"]


def adjustment_value_drivers(transactions: DataFrame, master: DataFrame) -> DataFrame:
    """Count and value of stock adjustments by each of six dimensions.

    An adjustment is worth its absolute quantity at the master's unit cost.
    Those without a quantity, or of a SKU that the master lacks, are left out.
    Adjustments are folded to (sku, location, zone, shift) once; all dimensions
    are grouping sets over that table and so add up to the same total.
    """
    folded = (transactions.where((F.col("movement_type") == ADJUSTMENT) & F.col("quantity").isNotNull())
              .groupBy("sku", "location", "zone", "shift")
              .agg(F.count("*").alias("adjustments"), F.sum(F.abs("quantity")).alias("units")))
    costs = master_rows(master, "supplier", "category").select("sku", "category", "supplier", "unit_cost")
    ensure_checkpoint_dir(transactions.sparkSession)
    valued = (folded.join(costs, "sku").withColumn("value", F.col("units") * F.col("unit_cost"))
              .select(*DRIVER_DIMENSIONS, "adjustments", "value").checkpoint(eager=True))
    total = valued.agg(F.sum("value").alias("total"))
    # in grouping_id a set bit marks a dimension that is summed over, the first column highest
    every = 2 ** len(DRIVER_DIMENSIONS) - 1
    names = F.create_map(*[F.lit(x) for i, name in enumerate(reversed(DRIVER_DIMENSIONS))
                           for x in (every - 2 ** i, name)])
    sums = valued.groupingSets([[F.col(d)] for d in DRIVER_DIMENSIONS], *DRIVER_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("set"), F.sum("adjustments").alias("adjustment_count"),
        F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    return sums.crossJoin(F.broadcast(total)).select(
        names[F.col("set")].alias("dimension"), F.coalesce(*DRIVER_DIMENSIONS).alias("dimension_value"),
        "adjustment_count", F.col("value").cast("double").alias("adjustment_value"),
        pct("value", "total").alias("share_pct"))


def inventory_turnover(snapshots: DataFrame, master: DataFrame, orders: DataFrame) -> DataFrame:
    """How often each SKU's stock was shipped during the snapshot period.

    Goods shipped at cost are compared with the average stock at cost; neither
    is rounded or annualised.  A snapshot or order that was sent twice counts
    once.  The turnover is null for a SKU without stock.
    """
    period = snapshots.agg(F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"))
    stock = (valid_snapshots(snapshots).groupBy("sku", "location", "snapshot_date")
             .agg(F.max(F.struct("system_qty", "physical_qty")).alias("row"))
             .groupBy("sku").agg(F.sum("row.physical_qty").alias("stock_days")))
    inside = F.col("order_date").between(F.col("first_day"), F.col("last_day"))
    shipped = (orders.dropDuplicates(["order_id"]).crossJoin(F.broadcast(period)).groupBy("sku").agg(
        F.sum(F.when(inside, F.col("shipped_qty"))).alias("shipped"), F.max("order_date").alias("last_order_date")))
    cost = F.col("unit_cost").cast("double")
    days = F.datediff("last_day", "first_day") + 1
    valued = (stock.join(master_rows(master).select("sku", "unit_cost"), "sku").join(shipped, "sku", "left")
              .crossJoin(F.broadcast(period)).select(
                  "sku", (cost * F.col("stock_days") / days).alias("average_inventory_value"),
                  (cost * F.coalesce("shipped", F.lit(0))).alias("cost_of_goods_shipped"), "last_order_date"))
    turnover = F.when(F.col("average_inventory_value") > 0,
                      F.col("cost_of_goods_shipped") / F.col("average_inventory_value"))
    return valued.select("sku", "average_inventory_value", "cost_of_goods_shipped",
                         turnover.alias("inventory_turnover"), "last_order_date")
