"""Declared schemas of the source tables and a Parquet table loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, D, L, I = T.StringType(), T.DateType(), T.LongType(), T.IntegerType()

PRODUCT_MASTER = _schema(
    ("sku", S), ("product_name", S), ("category", S), ("supplier", S), ("unit_cost", MONEY),
    ("lead_time_days", I), ("reorder_point", I), ("safety_stock", I),
    ("annual_demand_estimate", I), ("active_flag", S))
INVENTORY_SNAPSHOT = _schema(
    ("snapshot_date", D), ("sku", S), ("location", S), ("zone", S), ("system_qty", L),
    ("physical_qty", L), ("unit_cost", MONEY))
STOCK_MOVEMENTS = _schema(
    ("transaction_id", S), ("transaction_date", D), ("sku", S), ("location", S), ("zone", S),
    ("transaction_type", S), ("quantity", L), ("shift", S), ("reference_id", S),
    ("posted_at", T.TimestampNTZType()))
SKU_ORDERS = _schema(
    ("order_id", S), ("order_date", D), ("sku", S), ("ordered_qty", L), ("shipped_qty", L),
    ("promised_date", D), ("ship_date", D), ("customer_segment", S))
CYCLE_COUNTS = _schema(
    ("count_id", S), ("count_date", D), ("sku", S), ("location", S), ("zone", S),
    ("scheduled_flag", S), ("completed_flag", S), ("recount_flag", S), ("variance_qty", L),
    ("counter_team", S))
SALES_ORDERS = _schema(
    ("order_id", S), ("order_date", D), ("region", S), ("channel", S), ("product", S),
    ("units", I), ("unit_price", MONEY), ("unit_cost", MONEY), ("payment_terms_days", I))
CASH_RECEIPTS = _schema(
    ("receipt_id", S), ("order_id", S), ("receipt_date", D), ("cash_received", MONEY))
OPERATING_EXPENSES = _schema(
    ("expense_id", S), ("expense_date", D), ("expense_category", S), ("region", S),
    ("amount", MONEY))

SCHEMAS = {
    "product_master": PRODUCT_MASTER,
    "inventory_snapshot": INVENTORY_SNAPSHOT,
    "stock_movements": STOCK_MOVEMENTS,
    "sku_orders": SKU_ORDERS,
    "cycle_counts": CYCLE_COUNTS,
    "sales_orders": SALES_ORDERS,
    "cash_receipts": CASH_RECEIPTS,
    "operating_expenses": OPERATING_EXPENSES,
}

# Business key of each inventory source, used by the duplicate checks.
INVENTORY_KEYS = {
    "inventory_snapshot": ["snapshot_date", "sku", "location"],
    "product_master": ["sku"],
    "stock_movements": ["transaction_id"],
    "sku_orders": ["order_id"],
    "cycle_counts": ["count_id"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).sku_orders``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
