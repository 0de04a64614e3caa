"""Inventory jobs over a folder of Parquet tables: ``job(spark, base_dir)``.

Each job reads the source tables it needs from ``base_dir`` and returns the
result DataFrame (lazy unless the job must write or check something first).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opstally.plans import inventory as inv
from opstally.plans import quality as q
from opstally.plans import sql_rules as sr
from opstally.plans import stock_flow as flow
from opstally.plans import stock_service as service
from opstally.plans.count_schedule import cycle_count_schedule
from opstally.plans.demand import sku_demand_forecast
from opstally.plans.inventory import InventoryRun
from opstally.plans.source_cleaning import clean_sources
from opstally.plans.tier_changes import replenishment_tier_changes
from opstally.session import ensure_checkpoint_dir, scratch_path
from opstally.sources.tables import INVENTORY_KEYS, Tables


def _run(spark, base_dir, **policy) -> InventoryRun:
    run = InventoryRun.from_tables(spark, base_dir)
    if policy:
        run.policy = replace(run.policy, **policy)
    return run


def sku_daily_demand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).demand


def latest_pair_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.latest_pair_position(_run(spark, base_dir).pairs)


def pair_variance_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.pair_variance_history(_run(spark, base_dir).pairs)


def sku_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).position.select(*inv.SKU_POSITION_COLUMNS)


def pair_count_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).count_history


def movement_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).volume


def location_recurrence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.location_recurrence(_run(spark, base_dir).pairs)


def sku_materiality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.sku_materiality(_run(spark, base_dir).position)


def materiality_thresholds_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate P75 thresholds (fixed-size sketches) for very many SKUs."""
    from opstally.operators.quantiles import approx_percentiles

    pos = _run(spark, base_dir).position
    t = approx_percentiles(pos, inv.MATERIAL_MEASURES, 0.75).crossJoin(
        pos.agg(F.count(F.lit(1)).alias("n")))
    return t.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"p_{m}").alias("threshold"),
                 F.col("n").cast("long").alias("n")) for m in inv.MATERIAL_MEASURES])))


def replenishment_queue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).replenishment


def replenishment_queue_unbounded_demand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run(spark, base_dir, zero_demand="unbounded")
    return run.replenishment.select(
        "priority_rank", "sku", "total_physical_qty", "average_daily_demand", "days_of_supply",
        "reorder_point_trigger", "safety_stock_trigger", "lead_time_trigger", "materiality_flag",
        "replenishment_tier", "action_flag", "priority_score")


def cycle_count_queue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).count_queue


def stockout_risk_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).stockout


def location_variance_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).locations


def exposed_locations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.exposed_locations(_run(spark, base_dir).locations)


def inventory_accuracy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.inventory_accuracy(Tables(spark, base_dir).inventory_snapshot)


def historical_stockout_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run(spark, base_dir)
    return inv.historical_stockout_rate(run.snapshots, run.master, run.demand)


def cycle_count_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.cycle_count_kpis(Tables(spark, base_dir).cycle_counts)


def on_time_shipment_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.on_time_shipment_rate(Tables(spark, base_dir).sku_orders)


def tier_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).tiers


def movement_type_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.movement_type_counts(Tables(spark, base_dir).stock_movements)


def inventory_kpi_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).kpis()


def count_evidence_top15_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run(spark, base_dir)
    return inv.count_evidence(inv.cycle_count_queue(
        run.pairs, run.master, run.count_history, run.volume, run.policy, first=15))


def kpi_cards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run(spark, base_dir)
    return inv.kpi_cards(run.kpis(), q.inventory_quality_checks(run))


def replenishment_queue_sql_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run(spark, base_dir)
    return sr.replenishment_queue_sql(run.pairs, run.master, run.demand, run.policy)


def cycle_count_queue_sql_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run(spark, base_dir)
    return sr.cycle_count_queue_sql(run.pairs, run.master, run.counts, run.volume, run.policy)


def stockout_report_sql_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sr.stockout_report_sql(replenishment_queue_sql_rules_job(spark, base_dir))


def sql_tier_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sr.sql_tier_counts(replenishment_queue_sql_rules_job(spark, base_dir),
                              cycle_count_queue_sql_rules_job(spark, base_dir))


def sql_cycle_count_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.sql_cycle_count_kpis(Tables(spark, base_dir).cycle_counts)


def sql_queue_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.sql_queue_reconciliation(replenishment_queue_sql_rules_job(spark, base_dir),
                                      cycle_count_queue_sql_rules_job(spark, base_dir))


def source_required_and_unique_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.source_required_and_unique(_run(spark, base_dir))


def source_reference_checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.source_reference_checks(_run(spark, base_dir))


def shipment_and_volume_checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.shipment_and_volume_checks(_run(spark, base_dir))


def queue_output_checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.queue_output_checks(_run(spark, base_dir))


def inventory_quality_checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.inventory_quality_checks(_run(spark, base_dir))


def inventory_analysis_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from opstally.plans.reports import run_inventory_analysis
    from opstally.session import scratch_path

    return run_inventory_analysis(spark, base_dir, scratch_path(spark, "inventory-reports"))


def inventory_publication_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from opstally.plans.reports import gate_and_publish
    from opstally.session import scratch_path

    root = scratch_path(spark, "inventory-publication")
    return gate_and_publish(spark, base_dir, f"{root}/staging", f"{root}/published")


def cycle_count_team_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.cycle_count_team_performance(Tables(spark, base_dir).cycle_counts)


def movement_posting_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.movement_posting_lag(Tables(spark, base_dir).stock_movements)


def inventory_accuracy_by_zone_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.inventory_accuracy_by_zone(_run(spark, base_dir).pairs)


def stock_ledger_reconciliation_job(spark: SparkSession, base_dir: str,
                                    rejected_path: str | None = None) -> DataFrame:
    """Stock changes against movements; those that cannot be counted are written
    as a table to ``rejected_path`` (by default a new folder in the checkpoint folder)."""
    t = Tables(spark, base_dir)
    ensure_checkpoint_dir(spark)
    transactions = flow.latest_transactions(t.stock_movements).checkpoint(eager=True)
    flow.rejected_transactions(transactions).write.parquet(
        rejected_path or scratch_path(spark, "rejected-movements"))
    return flow.stock_ledger_reconciliation(t.inventory_snapshot, transactions)


def adjustment_value_drivers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return flow.adjustment_value_drivers(flow.latest_transactions(t.stock_movements), t.product_master)


def replenishment_tier_changes_job(spark: SparkSession, base_dir: str, days_back: int = 7) -> DataFrame:
    t = Tables(spark, base_dir)
    return replenishment_tier_changes(t.product_master, t.inventory_snapshot, t.sku_orders, days_back)


def sku_demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_demand_forecast(Tables(spark, base_dir).sku_orders)


def inventory_turnover_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return flow.inventory_turnover(t.inventory_snapshot, t.product_master, t.sku_orders)


def replenishment_queue_by_supplier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run(spark, base_dir)
    return inv.replenishment_by_supplier(run.position, run.replenishment_tiers)


def missed_shipments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return service.missed_shipments(t.sku_orders, t.inventory_snapshot)


def stock_shortage_episodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return service.stock_shortage_episodes(t.inventory_snapshot, t.product_master, t.sku_orders)


def reorder_point_review_job(spark: SparkSession, base_dir: str, service_pct: float = 95) -> DataFrame:
    t = Tables(spark, base_dir)
    return service.reorder_point_review(t.product_master, t.sku_orders, service_pct)


def cycle_count_schedule_job(spark: SparkSession, base_dir: str, start_date: str | None = None) -> DataFrame:
    """The schedule starts on ``start_date``, by default the day after the last snapshot."""
    day = F.lit(start_date).cast("date") if start_date else F.date_add(F.max("snapshot_date"), 1)
    start = Tables(spark, base_dir).inventory_snapshot.agg(day.alias("start_date"))
    return cycle_count_schedule(_run(spark, base_dir).count_queue, start)


def inventory_source_cleaning_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and rejected tables go to ``out_dir``, by default a new folder in the checkpoint folder."""
    t = Tables(spark, base_dir)
    return clean_sources({name: t.get(name) for name in INVENTORY_KEYS}, out_dir or scratch_path(spark, "clean-sources"))
