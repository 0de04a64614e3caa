"""Modelling and edit jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opstally.plans import modelling as mdl
from opstally.plans.edits import VersionedTable, delete_keys
from opstally.sources.tables import Tables, table_path

MODEL_TABLES = ["product_master", "inventory_snapshot", "stock_movements", "sku_orders",
                "cycle_counts", "sales_orders", "cash_receipts", "operating_expenses"]


def _tables(spark, base_dir):
    t = Tables(spark, base_dir)
    return [(n, t.get(n)) for n in MODEL_TABLES]


def column_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mdl.column_profile(Tables(spark, base_dir).stock_movements)


def column_profile_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mdl.column_profile_approx(Tables(spark, base_dir).stock_movements)


def relationship_discovery_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mdl.discover_relationships(spark, _tables(spark, base_dir))


def relationship_join_views_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = _tables(spark, base_dir)
    return mdl.create_join_views(spark, tables, mdl.discover_relationships(spark, tables))


def bulk_delete_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete unshipped orders from a new version of ``sku_orders``."""
    from opstally.session import scratch_path

    table = VersionedTable.create(spark, scratch_path(spark, "sku_orders-versions"),
                                  table_path(base_dir, "sku_orders"))
    current = table.read()
    return delete_keys(table, "order_id", current.where(F.col("shipped_qty") == 0))


def table_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from opstally.operators.shaping import preview

    return preview(Tables(spark, base_dir).stock_movements, 10)
