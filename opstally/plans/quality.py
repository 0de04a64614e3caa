"""Data-quality checks of the inventory run and the publication gate.

A check is a row ``(check_name, status, records_affected, details)`` that
passes when ``records_affected`` is 0.  "Flag" checks report 0 or 1.  Every
check is computed as part of a one-row aggregate per source table (one scan
per table for all of its rules), then unpivoted with ``inline``.  Checks that
compare a fact with the product master first fold the fact to the few columns
the rule needs (``groupBy(sku, ...).count()``), so the join touches a small
table even when the fact is huge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opstally.functions.exprs import is_blank_text, is_exactly_yes
from opstally.plans.inventory import (
    MOVEMENT_TYPES, TIERS, InventoryRun, master_rows)
from opstally.sources.tables import INVENTORY_KEYS

CHECK_COLUMNS = ["check_name", "status", "records_affected", "details"]


def _row(name: str, records: Column, details: Column) -> Column:
    rec = F.coalesce(records.cast("long"), F.lit(0).cast("long"))
    return F.struct(
        F.lit(name).alias("check_name"),
        F.when(rec == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        rec.alias("records_affected"),
        details.alias("details"))


def check_rows(one_row: DataFrame, rules: list[tuple[str, Column, Column]]) -> DataFrame:
    """Turn a one-row aggregate into one check row per rule."""
    return one_row.select(F.inline(F.array(*[_row(n, r, d) for n, r, d in rules])))


def flag(pred: Column) -> Column:
    return F.when(pred, F.lit(1)).otherwise(F.lit(0))


def _txt(*parts) -> Column:
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


# --------------------------------------------------------------------------
# Generic rule builders
# --------------------------------------------------------------------------

def required_and_unique(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Blank cells over all columns plus rows minus distinct key tuples."""
    blanks = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            blanks.append(F.count_if(is_blank_text(f.name)))
        else:
            blanks.append(F.count_if(F.col(f.name).isNull()))
    total_blank = reduce(lambda a, b: a + b, blanks) if blanks else F.lit(0)
    a = df.agg(total_blank.cast("long").alias("blank_cells"),
               F.count(F.lit(1)).alias("rows"),
               F.count_distinct(F.struct(*keys)).alias("distinct_keys"))
    a = a.select("blank_cells", (F.col("rows") - F.col("distinct_keys")).alias("duplicate_keys"))
    rec = F.col("blank_cells") + F.col("duplicate_keys")
    return a.select(
        F.lit(f"{label} required fields and duplicates").alias("check_name"),
        F.when(rec == 0, "PASS").otherwise("FAIL").alias("status"),
        rec.cast("long").alias("records_affected"), "blank_cells", "duplicate_keys",
        _txt(F.col("blank_cells").cast("string"), " blank cells; ",
             F.col("duplicate_keys").cast("string"), " repeated keys on ",
             ", ".join(keys)).alias("details"))


def source_required_and_unique(run: InventoryRun) -> DataFrame:
    tables = {"inventory_snapshot": run.snapshots, "product_master": run.master,
              "stock_movements": run.movements, "sku_orders": run.orders,
              "cycle_counts": run.counts}
    parts = [required_and_unique(df, INVENTORY_KEYS[name], name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def source_reference_checks(run: InventoryRun, period_days: int = 180) -> DataFrame:
    """Checks of the facts against the master, the period and the movement types.

    Each fact is read once: folded by SKU and the column that a rule needs, it
    meets the master, and all of its rules are sums over that small table.
    """
    master = master_rows(run.master).select("sku", F.col("unit_cost").alias("master_cost"),
                                            F.lit(True).alias("known"))
    rows, orphan = F.col("n"), F.sum(F.when(F.col("known").isNull(), F.col("n")))
    below_zero = (F.col("system_qty") < 0) | (F.col("physical_qty") < 0)
    snapshots = (run.snapshots.groupBy("sku", "unit_cost").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(below_zero).alias("negative"),
        F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"))
        .join(master, "sku", "left").agg(
            orphan.alias("snapshot_orphans"), F.sum("negative").alias("negative"),
            F.sum(F.when(F.col("unit_cost") != F.col("master_cost"), rows)).alias("cost_diff"),
            (F.datediff(F.max("last_day"), F.min("first_day")) + 1).alias("period_days")))
    movements = (run.movements.groupBy("sku", "transaction_type").agg(F.count(F.lit(1)).alias("n"))
                 .join(master, "sku", "left").agg(
                     orphan.alias("movement_orphans"),
                     F.count_distinct(F.when(F.col("transaction_type").isin(MOVEMENT_TYPES),
                                             F.col("transaction_type"))).alias("types_seen")))
    others = (reduce(DataFrame.unionByName, [t.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
                                             for t in (run.counts, run.orders)])
              .join(master, "sku", "left").agg(orphan.alias("other_orphans")))
    orphans = reduce(lambda a, b: a + b, [F.coalesce(f"{part}_orphans", F.lit(0))
                                          for part in ("snapshot", "movement", "other")])
    one = (snapshots.crossJoin(movements).crossJoin(others).withColumn("orphans", orphans.cast("long"))
           .fillna(0, ["negative", "cost_diff"]))
    return check_rows(one, [
        ("sku_reference_integrity", F.col("orphans"),
         _txt(F.col("orphans").cast("string"), " fact rows with a SKU missing from the master")),
        ("date_range_180_days", flag(F.coalesce(F.col("period_days") != period_days, F.lit(True))),
         _txt("snapshot period of ", F.coalesce(F.col("period_days").cast("string"), F.lit("no")),
              f" days; expected {period_days}")),
        ("non_negative_inventory", F.col("negative"),
         _txt(F.col("negative").cast("string"), " snapshot rows with a negative quantity")),
        ("snapshot_cost_matches_master", F.col("cost_diff"),
         _txt(F.col("cost_diff").cast("string"), " snapshot rows priced unlike the master")),
        ("required_transaction_types", flag(F.col("types_seen") < len(MOVEMENT_TYPES)),
         _txt(F.col("types_seen").cast("string"), f" of {len(MOVEMENT_TYPES)} movement types present")),
    ])


def shipment_and_volume_checks(run: InventoryRun, min_orders: int = 3000,
                               min_movements: int = 8000, min_counts: int = 450) -> DataFrame:
    o = run.orders.agg(
        F.count_if(F.col("shipped_qty") > F.col("ordered_qty")).alias("over"),
        F.count_if(F.col("ship_date") < F.col("order_date")).alias("early"),
        F.count_if(F.col("shipped_qty") < F.col("ordered_qty")).alias("partial"),
        F.count_if(F.col("ship_date") > F.col("promised_date")).alias("late"),
        F.count(F.lit(1)).alias("order_rows"))
    m = run.movements.agg(F.count(F.lit(1)).alias("movement_rows"))
    c = run.counts.agg(F.count(F.lit(1)).alias("count_rows"))
    one = o.crossJoin(m).crossJoin(c)
    return check_rows(one, [
        ("shipped_not_over_ordered", F.col("over"),
         _txt(F.col("over").cast("string"), " order rows shipped more than ordered")),
        ("ship_date_not_before_order", F.col("early"),
         _txt(F.col("early").cast("string"), " order rows shipped before the order date")),
        ("partial_shipments", flag(F.col("partial") == 0),
         _txt(F.col("partial").cast("string"), " partially shipped order rows")),
        ("delayed_shipments", flag(F.col("late") == 0),
         _txt(F.col("late").cast("string"), " order rows shipped after the promise")),
        ("minimum_order_volume", flag(F.col("order_rows") < min_orders),
         _txt(F.col("order_rows").cast("string"), f" order rows; minimum {min_orders}")),
        ("minimum_transaction_volume", flag(F.col("movement_rows") < min_movements),
         _txt(F.col("movement_rows").cast("string"), f" movement rows; minimum {min_movements}")),
        ("minimum_cycle_count_volume", flag(F.col("count_rows") < min_counts),
         _txt(F.col("count_rows").cast("string"), f" cycle-count rows; minimum {min_counts}")),
    ])


FORBIDDEN_COUNT_WORDS = ("stockout", "replenishment")


def queue_output_checks(run: InventoryRun, expected_pairs: int | None = None,
                        replenishment: DataFrame | None = None,
                        count_queue: DataFrame | None = None,
                        stockout: DataFrame | None = None) -> DataFrame:
    """Reconciliation of both queues and the stockout report.

    The outputs are checked as given, for example as read back from where they
    were written; one that is not given is taken from ``run``.
    """
    repl = run.replenishment if replenishment is None else replenishment
    cq = run.count_queue if count_queue is None else count_queue
    so = run.stockout if stockout is None else stockout
    r = repl.agg(F.count(F.lit(1)).alias("r_rows"),
                 F.count_if(F.col("replenishment_tier").isin(TIERS)).alias("r_tiered"),
                 F.count_distinct("sku").alias("r_skus"),
                 F.count_if(F.col("replenishment_tier") == "Routine").alias("r_routine"))
    c = cq.agg(F.count(F.lit(1)).alias("c_rows"),
               F.count_if(F.col("control_tier").isin(TIERS)).alias("c_tiered"),
               F.count_if(F.col("control_tier") == "Routine").alias("c_routine"))
    s = so.agg(F.count(F.lit(1)).alias("s_rows"), F.count_distinct("sku").alias("s_skus"),
               F.count_if(~(F.coalesce(F.col("replenishment_tier").isin("Critical", "High")
                                       & (F.col("action_flag") == "Y"), F.lit(False))))
               .alias("s_bad"))
    ms = master_rows(run.master).agg(F.count(F.lit(1)).alias("master_skus"))
    pc = run.pairs.agg(F.count(F.lit(1)).alias("pair_count"))
    one = r.crossJoin(c).crossJoin(s).crossJoin(ms).crossJoin(pc)
    expected = F.lit(expected_pairs) if expected_pairs is not None else F.col("pair_count")
    bad_cols = [c_ for c_ in cq.columns if any(w in c_.lower() for w in FORBIDDEN_COUNT_WORDS)]
    return check_rows(one, [
        ("replenishment_tier_reconciliation", flag(F.col("r_tiered") != F.col("r_rows")),
         _txt(F.col("r_tiered").cast("string"), " tiered of ", F.col("r_rows").cast("string"))),
        ("replenishment_output_sku_grain",
         flag((F.col("r_rows") != F.col("master_skus")) | (F.col("r_skus") != F.col("r_rows"))),
         _txt(F.col("r_rows").cast("string"), " rows for ", F.col("master_skus").cast("string"),
              " master SKUs")),
        ("count_tier_reconciliation", flag(F.col("c_tiered") != F.col("c_rows")),
         _txt(F.col("c_tiered").cast("string"), " tiered of ", F.col("c_rows").cast("string"))),
        ("count_output_all_sku_locations",
         flag((F.col("c_rows") != F.col("pair_count")) | (F.col("c_rows") != expected)),
         _txt(F.col("c_rows").cast("string"), " rows for ", F.col("pair_count").cast("string"),
              " snapshot pairs")),
        ("replenishment_routine_majority", flag(~(F.col("r_routine") * 2 > F.col("r_rows"))),
         _txt(F.col("r_routine").cast("string"), " Routine of ", F.col("r_rows").cast("string"))),
        ("count_routine_majority", flag(~(F.col("c_routine") * 2 > F.col("c_rows"))),
         _txt(F.col("c_routine").cast("string"), " Routine of ", F.col("c_rows").cast("string"))),
        ("stockout_report_sku_grain", flag(F.col("s_skus") != F.col("s_rows")),
         _txt(F.col("s_rows").cast("string"), " rows for ", F.col("s_skus").cast("string"),
              " SKUs")),
        ("stockout_report_tier_filter", F.col("s_bad"),
         _txt(F.col("s_bad").cast("string"), " report rows outside Critical or High actions")),
        ("count_queue_has_no_enterprise_stockout", F.lit(1 if bad_cols else 0),
         F.lit("count queue columns: " + (", ".join(bad_cols) if bad_cols else "none forbidden"))),
    ])


def inventory_quality_checks(run: InventoryRun, period_days: int = 180,
                             expected_pairs: int | None = None) -> DataFrame:
    """All 26 checks of the inventory run."""
    first = source_required_and_unique(run).select(*CHECK_COLUMNS)
    return (first.unionByName(source_reference_checks(run, period_days))
            .unionByName(shipment_and_volume_checks(run))
            .unionByName(queue_output_checks(run, expected_pairs)))


# --------------------------------------------------------------------------
# SQL-rules variant reconciliation and KPIs
# --------------------------------------------------------------------------

def sql_cycle_count_kpis(counts: DataFrame) -> DataFrame:
    """Completion and recount rates with case-sensitive flags; null on 0."""
    sched = is_exactly_yes("scheduled_flag")
    done = sched & is_exactly_yes("completed_flag")
    rec = done & is_exactly_yes("recount_flag")
    a = counts.agg(F.count_if(sched).alias("s"), F.count_if(done).alias("d"),
                   F.count_if(rec).alias("r"))
    return a.select(
        (F.lit(100.0) * F.try_divide(F.col("d").cast("double"), F.col("s").cast("double")))
        .alias("cycle_count_completion_pct"),
        (F.lit(100.0) * F.try_divide(F.col("r").cast("double"), F.col("d").cast("double")))
        .alias("recount_rate_pct"))


def sql_queue_reconciliation(repl_sql: DataFrame, count_sql: DataFrame,
                             expected_skus: int | None = None,
                             expected_pairs: int | None = None) -> DataFrame:
    r = repl_sql.agg(F.count(F.lit(1)).alias("r_rows"), F.count_distinct("sku").alias("r_skus"),
                     F.count_if(F.col("replenishment_tier").isin("Critical", "High")).alias("ch"))
    c = count_sql.agg(F.count(F.lit(1)).alias("c_rows"),
                      F.count_distinct(F.struct("sku", "location")).alias("c_pairs"))
    es = F.lit(expected_skus) if expected_skus is not None else F.col("r_skus")
    ep = F.lit(expected_pairs) if expected_pairs is not None else F.col("c_pairs")

    def st(ok):
        return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))

    one = r.crossJoin(c)
    return one.select(F.inline(F.array(
        F.struct(F.lit("sku_replenishment_queue_grain").alias("check_name"),
                 st((F.col("r_rows") == F.col("r_skus")) & (F.col("r_rows") == es)).alias("status"),
                 F.col("r_rows").cast("long").alias("records")),
        F.struct(F.lit("sku_location_count_queue_grain").alias("check_name"),
                 st((F.col("c_rows") == F.col("c_pairs")) & (F.col("c_rows") == ep)).alias("status"),
                 F.col("c_rows").cast("long").alias("records")),
        F.struct(F.lit("stockout_report_tier_filter").alias("check_name"),
                 st(F.col("ch") > 0).alias("status"),
                 F.col("ch").cast("long").alias("records")))))


# --------------------------------------------------------------------------
# Publication gate
# --------------------------------------------------------------------------

def publication_gate(spark, outputs: dict, contract: dict) -> DataFrame:
    """Decide whether a set of written outputs may be published.

    ``outputs`` maps an output name to the DataFrame read back from where it
    was written, or ``None`` when nothing was found.  ``contract`` maps the
    name to ``(required_columns, expected_rows)``.  The row counts are small
    per-output aggregates; the gate itself is a table of one row per output.
    """
    rows = []
    for name, (columns, expected_rows) in contract.items():
        df = outputs.get(name)
        present = df is not None
        complete = present and all(c in df.columns for c in columns)
        written = df.count() if present else None
        rows_ok = present and written == expected_rows
        if present and rows_ok and name == "data_quality_checks" and "status" in df.columns:
            rows_ok = df.where(F.col("status") != "PASS").isEmpty()
        rows.append((name, present, bool(complete), int(expected_rows), bool(rows_ok)))
    passed = all(p and c and ok for _, p, c, _, ok in rows)
    return spark.createDataFrame(
        [r + (passed,) for r in rows],
        "output_name string, present boolean, columns_complete boolean, rows_expected bigint, "
        "rows_ok boolean, gate_passed boolean")
