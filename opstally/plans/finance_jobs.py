"""Finance jobs over a folder of Parquet tables: ``job(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opstally.plans import finance as fin
from opstally.sources.csv import write_report
from opstally.sources.tables import Tables

AS_OF = "2024-12-31"


def _t(spark, base_dir):
    t = Tables(spark, base_dir)
    return t.sales_orders, t.cash_receipts, t.operating_expenses


def order_economics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fin.order_economics(Tables(spark, base_dir).sales_orders)


def revenue_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fin.revenue_by_month(Tables(spark, base_dir).sales_orders)


def revenue_by_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fin.revenue_by_region(Tables(spark, base_dir).sales_orders)


def revenue_by_channel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fin.revenue_by_channel(Tables(spark, base_dir).sales_orders)


def product_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fin.product_performance(Tables(spark, base_dir).sales_orders)


def revenue_month_over_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fin.revenue_month_over_month(Tables(spark, base_dir).sales_orders)


def monthly_cash_flow_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fin.monthly_cash_flow(*_t(spark, base_dir))


def monthly_cash_flow_all_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fin.monthly_cash_flow(*_t(spark, base_dir), spine="all_months")


def receivables_aging_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s, r, _ = _t(spark, base_dir)
    return fin.receivables_aging(s, r, AS_OF)


def receivables_aging_point_in_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s, r, _ = _t(spark, base_dir)
    return fin.receivables_aging_point_in_time(s, r, AS_OF)


def uncollected_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s, r, _ = _t(spark, base_dir)
    return fin.uncollected_by_month(s, r)


def management_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fin.management_summary(*_t(spark, base_dir))


def finance_source_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fin.finance_source_totals(*_t(spark, base_dir))


def export_finance_reports(spark: SparkSession, sales: DataFrame, receipts: DataFrame,
                           expenses: DataFrame, out_dir: str, as_of=AS_OF) -> DataFrame:
    """Write the four finance reports as headered CSV; return their row counts."""
    reports = fin.finance_reports(sales, receipts, expenses, as_of)
    rows = []
    for name, df in reports.items():
        n = write_report(df, f"{out_dir}/{name}", fin.report_order(name), single_file=True)
        rows.append((name, int(n)))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def finance_report_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from opstally.session import scratch_path

    return export_finance_reports(spark, *_t(spark, base_dir), scratch_path(spark, "finance-reports"))


DEFAULT_AD_HOC_SQL = """
SELECT s.order_id, s.order_date, s.region, s.units * s.unit_price AS revenue,
       COALESCE(r.collected, 0) AS collected
FROM sales_orders s
LEFT JOIN (SELECT order_id, SUM(cash_received) AS collected
           FROM cash_receipts GROUP BY order_id) r
  ON s.order_id = r.order_id
"""


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run user SQL (Spark dialect) over the registered tables and views."""
    return spark.sql(sql, args) if args else spark.sql(sql)


def ad_hoc_sql_query_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    t.sales_orders.createOrReplaceTempView("sales_orders")
    t.cash_receipts.createOrReplaceTempView("cash_receipts")
    return run_sql(spark, DEFAULT_AD_HOC_SQL)


FINANCE_SOURCES = ["sales_orders", "cash_receipts", "operating_expenses"]


def load_finance_database(spark: SparkSession, paths: dict[str, str], as_of=AS_OF) -> DataFrame:
    """Load the three finance CSVs with strict types and register the views.

    Each source is cast to its declared schema (a bad value fails the load),
    the base tables are created or replaced first and the dependent analysis
    views after them.  Returns ``(table_name, row_count)`` per source.
    """
    from opstally.sources.csv import read_typed_csv
    from opstally.sources.tables import SCHEMAS

    loaded = {name: read_typed_csv(spark, paths[name], SCHEMAS[name]) for name in FINANCE_SOURCES}
    counts = None
    for name, df in loaded.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    # Evaluated now (three rows), so a value that does not cast fails the load
    # before any view is registered.
    counts = spark.createDataFrame(counts.collect(), counts.schema)
    fin.register_finance_views(spark, loaded["sales_orders"], loaded["cash_receipts"],
                               loaded["operating_expenses"], as_of)
    return counts


def receivables_by_payment_terms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s, r, _ = _t(spark, base_dir)
    return fin.receivables_by_payment_terms(s, r, AS_OF)


def cash_collection_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fin.cash_collection_curve(t.sales_orders, t.cash_receipts)


def monthly_expenses_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fin.monthly_expenses_by_category(Tables(spark, base_dir).operating_expenses)


def cash_flow_scenarios_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fin.cash_flow_scenarios(t.cash_receipts, t.operating_expenses)
