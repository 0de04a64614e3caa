"""Clean inventory sources: each key once, faulty rows set aside with their reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opstally.functions.exprs import strip_ws
from opstally.plans.stock_flow import ADJUSTMENT, INBOUND, OUTBOUND
from opstally.session import ensure_checkpoint_dir
from opstally.sources.tables import INVENTORY_KEYS

# Of rows that share a key, the one with the greatest of these stays.
KEPT_BY = {
    "product_master": ["unit_cost", "product_name"],
    "inventory_snapshot": ["physical_qty IS NOT NULL", "system_qty", "physical_qty"],
    "stock_movements": ["posted_at"],
}
CODE_COLUMNS = {"transaction_type", "active_flag", "scheduled_flag", "completed_flag", "recount_flag"}


def _faults(columns: list[str]) -> dict[str, Column]:
    """Reject reasons that apply to a table with ``columns``, each with its condition."""
    kind = F.upper(strip_ws("transaction_type"))
    rules = [
        ("negative quantity", ["system_qty"], F.col("system_qty") < 0),
        ("negative count", ["physical_qty"], F.col("physical_qty") < 0),
        ("no count", ["physical_qty"], F.col("physical_qty").isNull()),
        ("no quantity", ["quantity"], F.col("quantity").isNull()),
        ("shipped more than ordered", ["shipped_qty", "ordered_qty"], F.col("shipped_qty") > F.col("ordered_qty")),
        ("shipped before ordered", ["ship_date", "order_date"], F.col("ship_date") < F.col("order_date")),
        ("unknown movement type", ["transaction_type"],
         kind.isNull() | ~kind.isin(*INBOUND, *OUTBOUND, ADJUSTMENT)),
    ]
    return {reason: rule for reason, needed, rule in rules if set(needed) <= set(columns)}


def judged_rows(df: DataFrame, source: str, master: DataFrame) -> DataFrame:
    """One row per key: its ``record``, how many ``copies`` it had, and all ``reasons`` against it."""
    keys = INVENTORY_KEYS[source]
    preferred = F.struct(*[F.expr(e).alias(f"p{i}") for i, e in enumerate(KEPT_BY.get(source, keys))])
    once = (df.groupBy(*[F.col(k).alias(f"key_{k}") for k in keys])
            .agg(F.count("*").alias("copies"), F.max(F.struct(preferred.alias("p"), F.struct(*df.columns).alias("r")))
                 .alias("best"))
            .select("copies", "best.r.*"))
    known = master.select("sku").distinct().withColumn("in_master", F.lit(True))
    faults = {"unknown sku": F.col("in_master").isNull()} | _faults(df.columns)
    reasons = F.array_compact(F.array(*[F.when(rule, F.lit(reason)) for reason, rule in faults.items()]))
    tidy = [F.upper(strip_ws(c)).alias(c) if c in CODE_COLUMNS else F.col(c) for c in df.columns]
    return once.join(known, "sku", "left").select(
        "copies", reasons.alias("reasons"), F.struct(*df.columns).alias("record"), F.struct(*tidy).alias("tidy"))


def clean_sources(sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write clean and rejected rows of every source; return the row counts.

    ``out_dir`` gets a table ``clean/<source>`` with the source's columns,
    codes and flags trimmed and in upper case, and a table
    ``rejected/<source>`` with the rows as they came, ``source_table`` and
    ``reject_reasons``.  Cleaning the clean tables again changes nothing.
    """
    counts = []
    for source, df in sources.items():
        ensure_checkpoint_dir(df.sparkSession)
        judged = judged_rows(df, source, sources["product_master"]).checkpoint(eager=True)
        fine = F.size("reasons") == 0
        judged.where(fine).select("tidy.*").write.parquet(f"{out_dir}/clean/{source}.parquet")
        judged.where(~fine).select(F.lit(source).alias("source_table"), F.col("reasons").alias("reject_reasons"),
                                   "record.*").write.parquet(f"{out_dir}/rejected/{source}.parquet")
        counts.append(judged.agg(
            F.lit(source).alias("source_table"), F.coalesce(F.sum("copies"), F.lit(0)).alias("read_rows"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_rows"),
            F.count_if(~fine).alias("rejected_rows"), F.count_if(fine).alias("clean_rows")))
    return reduce(DataFrame.unionByName, counts)
