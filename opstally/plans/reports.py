"""The whole inventory run: contract checks, source checks, both queues, the
reports, the KPI and check tables, and the publication gate.

Order of work: every input's column names and order are checked first (a
schema check, no data read); the source checks are computed before any
queue; the report tables are written with fixed column order (the queues in
rank order) even when checks fail; the output checks read the written queues;
and the gate decides afterwards
whether the written set may be published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opstally.plans import inventory as inv
from opstally.plans import quality as q
from opstally.plans.inventory import InventoryRun
from opstally.sources.csv import CSV_FORMAT, ContractError, path_exists, write_report
from opstally.sources.tables import SCHEMAS, Tables

INVENTORY_SOURCES = ["product_master", "inventory_snapshot", "stock_movements", "sku_orders",
                     "cycle_counts"]

REPORT_COLUMNS = {
    "replenishment_queue": [
        "priority_rank", "sku", "product_name", "category", "supplier", "location_count",
        "total_system_qty", "total_physical_qty", "total_quantity_variance",
        "total_absolute_quantity_variance", "unit_cost", "inventory_value", "adjustment_exposure",
        "average_daily_demand", "days_of_supply", "reorder_point", "safety_stock",
        "lead_time_days", "reorder_point_trigger", "safety_stock_trigger", "lead_time_trigger",
        "materiality_flag", "replenishment_tier", "replenishment_reason", "action_flag",
        "priority_score"],
    "cycle_count_queue": [
        "priority_rank", "sku", "product_name", "category", "location", "zone",
        "latest_system_qty", "latest_physical_qty", "quantity_variance",
        "absolute_quantity_variance", "unit_cost", "inventory_value",
        "location_adjustment_exposure", "variance_event_count", "recurring_variance",
        "count_records", "recount_count", "recount_rate", "transaction_volume",
        "location_recurrence_flag", "control_tier", "control_reason", "count_action_flag",
        "priority_score", "recommended_count_frequency"],
    "stockout_risk_report": inv.STOCKOUT_COLUMNS + ["stockout_risk_reason", "recommended_action"],
    "location_variance_summary": [
        "zone", "location", "sku_location_records", "total_adjustment_value",
        "average_inventory_accuracy", "recurring_variance_pairs", "recount_count",
        "transaction_volume", "priority_rank"],
    "kpi_summary": ["metric_name", "metric_value", "metric_unit", "calculation_note"],
    "data_quality_checks": q.CHECK_COLUMNS,
}

# Statement rows a caller may append to the KPI table, for example:
# [("data_source_statement", "statement", "Source: nightly warehouse extract")].
DEFAULT_NOTES: list[tuple[str, str, str]] = []


def check_input_contracts(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Open the five inputs, failing when a column name or order differs."""
    t = Tables(spark, base_dir)
    frames = {}
    for name in INVENTORY_SOURCES:
        df = t.get(name)
        expected = [f.name for f in SCHEMAS[name].fields]
        if df.columns != expected:
            raise ContractError(f"{name} columns are {df.columns}, expected {expected}")
        frames[name] = df
    return frames


def run_inventory_analysis(spark: SparkSession, base_dir: str, out_dir: str,
                           caller_notes=None) -> DataFrame:
    """Write the six inventory reports under ``out_dir``; return the manifest."""
    f = check_input_contracts(spark, base_dir)
    run = InventoryRun(f["product_master"], f["inventory_snapshot"], f["stock_movements"],
                       f["sku_orders"], f["cycle_counts"])
    source_checks = (q.source_required_and_unique(run).select(*q.CHECK_COLUMNS)
                     .unionByName(q.source_reference_checks(run))
                     .unionByName(q.shipment_and_volume_checks(run)))
    source_rows = source_checks.collect()  # 17 rows, computed before any queue
    reports = {
        "replenishment_queue": (run.replenishment, [F.col("priority_rank")], False),
        "cycle_count_queue": (run.count_queue, [F.col("priority_rank")], False),
        "stockout_risk_report": (run.stockout, [F.col("priority_rank")], True),
        "location_variance_summary": (run.locations, [F.col("priority_rank")], False),
        "kpi_summary": (run.kpis(DEFAULT_NOTES if caller_notes is None else caller_notes),
                        None, True),
    }
    manifest = []

    def write(name: str, df: DataFrame, order, single: bool) -> None:
        cols = REPORT_COLUMNS[name]
        rows = write_report(df.select(*cols), f"{out_dir}/{name}", order, single_file=single)
        manifest.append((name, int(rows), len(cols)))

    for name, report in reports.items():
        write(name, *report)
    written = read_outputs(spark, out_dir)
    checks = spark.createDataFrame(source_rows, source_checks.schema).unionByName(
        q.queue_output_checks(run, replenishment=written["replenishment_queue"],
                              count_queue=written["cycle_count_queue"],
                              stockout=written["stockout_risk_report"]))
    write("data_quality_checks", checks, None, True)
    return spark.createDataFrame(manifest, "report_name string, row_count bigint, column_count int")


def read_outputs(spark: SparkSession, out_dir: str) -> dict[str, DataFrame | None]:
    found = {}
    for name in REPORT_COLUMNS:
        path = f"{out_dir}/{name}"
        found[name] = (spark.read.options(**CSV_FORMAT).csv(path)
                       if path_exists(spark, path) else None)
    return found


def expected_rows(spark: SparkSession, base_dir: str, notes: int = len(DEFAULT_NOTES)) -> dict:
    """Row counts each report must have, from independent aggregates."""
    run = InventoryRun.from_tables(spark, base_dir)
    pairs_m = run.pairs.join(inv.master_rows(run.master).select("sku"), "sku", "left_semi")
    one = (run.position.agg(F.count(F.lit(1)).alias("skus"))
           .crossJoin(pairs_m.agg(F.count(F.lit(1)).alias("pairs")))
           .crossJoin(run.pairs.agg(F.count_distinct("location").alias("locations")))
           .crossJoin(run.stockout.agg(F.count(F.lit(1)).alias("actions"))).first())
    return {"replenishment_queue": one["skus"], "cycle_count_queue": one["pairs"],
            "stockout_risk_report": one["actions"], "location_variance_summary": one["locations"],
            "kpi_summary": len(inv.KPI_ROWS) + notes, "data_quality_checks": 26}


def gate_and_publish(spark: SparkSession, base_dir: str, staging_dir: str,
                     publish_dir: str) -> DataFrame:
    """Run, check the written reports against their contract, and publish
    (copy to ``publish_dir``) only when the gate passes."""
    run_inventory_analysis(spark, base_dir, staging_dir)
    outputs = read_outputs(spark, staging_dir)
    expected = expected_rows(spark, base_dir)
    contract = {name: (REPORT_COLUMNS[name], expected[name]) for name in REPORT_COLUMNS}
    gate = q.publication_gate(spark, outputs, contract)
    if gate.where(~F.col("gate_passed")).isEmpty():
        for name, df in outputs.items():
            df.write.mode("errorifexists").options(**CSV_FORMAT).csv(f"{publish_dir}/{name}")
    return gate
