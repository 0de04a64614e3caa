"""Quality checks fail on the cases they exist for; contract reads, the
publication gate, versioned edits and ingest behave as documented."""

from __future__ import annotations

import datetime as dt
import io
import os
import tracemalloc
import zipfile
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from opstally.plans import quality as q
from opstally.plans.edits import VersionedTable, append_rows, delete_keys
from opstally.sources import ingest
from opstally.sources.csv import ContractError, read_contract_csv, read_typed_csv, write_report
from opstally.sources.ingest import table_name_from_stem
from opstally.sources.tables import (
    INVENTORY_SNAPSHOT, PRODUCT_MASTER, SALES_ORDERS, SKU_ORDERS)


def test_required_and_unique_counts_blank_cells_and_repeated_keys(spark):
    rows = [("A", "n", "c", "s", Decimal("1.00"), 1, 1, 1, 1, "Y"),
            ("B", " \t", None, "s", Decimal("1.00"), 1, 1, 1, 1, "Y"),
            ("B", "m", "c", "s", Decimal("2.00"), 1, 1, 1, 1, "Y")]
    df = spark.createDataFrame(rows, PRODUCT_MASTER)
    r = q.required_and_unique(df, ["sku"], "product_master").first()
    assert (r["blank_cells"], r["duplicate_keys"], r["records_affected"]) == (2, 1, 3)
    assert r["status"] == "FAIL"


def _write_csv(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)


def test_contract_read_fails_on_missing_reordered_or_empty(spark, scratch):
    header = "snapshot_date,sku,location,zone,system_qty,physical_qty,unit_cost\n"
    good = os.path.join(scratch, "good.csv")
    _write_csv(good, header + "2026-01-01,A,L1,,5,,1.50\n")
    df = read_contract_csv(spark, good, INVENTORY_SNAPSHOT)
    r = df.first()
    assert r["zone"] is None and r["physical_qty"] is None and r["unit_cost"] == Decimal("1.50")
    with pytest.raises(ContractError):
        read_contract_csv(spark, os.path.join(scratch, "missing.csv"), INVENTORY_SNAPSHOT)
    # a file with a wrong header order, made up for the test
    swapped = os.path.join(scratch, "swapped.csv")
    _write_csv(swapped, header.replace("sku,location", "location,sku") + "2026-01-01,A,L1,,5,,1.50\n")
    with pytest.raises(ContractError):
        read_contract_csv(spark, swapped, INVENTORY_SNAPSHOT)
    empty = os.path.join(scratch, "empty.csv")
    _write_csv(empty, header)
    with pytest.raises(ContractError):
        read_contract_csv(spark, empty, INVENTORY_SNAPSHOT)


def test_typed_load_fails_on_a_bad_value(spark, scratch):
    path = os.path.join(scratch, "sales.csv")
    header = "order_id,order_date,region,channel,product,units,unit_price,unit_cost,payment_terms_days\r\n"
    _write_csv(path, header + "o1,2024-01-01,West,Web,P,2,10.00,5.00,30\r\n")
    assert read_typed_csv(spark, path, SALES_ORDERS).first()["units"] == 2
    bad = os.path.join(scratch, "bad.csv")
    # a deliberately corrupted row, made up for the test
    _write_csv(bad, header + "o1,2024-01-01,West,Web,P,two,10.00,5.00,30\r\n")
    with pytest.raises(Exception):
        read_typed_csv(spark, bad, SALES_ORDERS).collect()


def test_report_writer_keeps_order_and_plain_numbers(spark, scratch):
    df = spark.createDataFrame([(2, 124676423.1, " x"), (1, 0.5, 'say "hi"')],
                               "k int, v double, t string")
    out = os.path.join(scratch, "report")
    assert write_report(df, out, [F.col("k")]) == 2
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    text = open(os.path.join(out, part)).read().splitlines()
    assert text[0] == "k,v,t"
    assert text[1] == '1,0.5,"say ""hi"""'
    assert text[2] == "2,124676423.1, x"


def test_gate_blocks_on_failed_check_and_missing_output(spark):
    checks = spark.createDataFrame([("c1", "PASS", 0, ""), ("c2", "FAIL", 3, "")],
                                   "check_name string, status string, records_affected long, details string")
    outputs = {"data_quality_checks": checks, "other": None}
    contract = {"data_quality_checks": (["check_name", "status"], 2), "other": (["a"], 0)}
    rows = {r["output_name"]: r for r in q.publication_gate(spark, outputs, contract).collect()}
    assert rows["data_quality_checks"]["rows_ok"] is False
    assert rows["other"]["present"] is False
    assert all(r["gate_passed"] is False for r in rows.values())


def test_versioned_append_is_all_or_nothing_and_delete_keeps_null_keys(spark, scratch):
    base = os.path.join(scratch, "orders_v0")
    d = dt.date(2026, 1, 1)
    spark.createDataFrame([("o1", d, "A", 1, 0, d, None, None), ("o2", d, "B", 2, 2, d, d, "R"),
                           (None, d, "C", 3, 0, d, None, None)], SKU_ORDERS).write.parquet(base)
    table = VersionedTable.create(spark, os.path.join(scratch, "orders"), base)
    good = spark.createDataFrame([(" o3 ", "2026-01-02", " A", "4", "4", "2026-01-09", "", " W ")],
                                 ",".join(f"c{i} string" for i in range(8)))
    after = append_rows(table, good)
    assert after.count() == 4 and table.version == 1
    added = after.where(F.col("order_id") == "o3").first()
    assert added["ordered_qty"] == 4 and added["ship_date"] is None and added["customer_segment"] == "W"
    # a deliberately corrupted row, made up for the test
    bad = spark.createDataFrame([("o4", "2026-01-02", "A", "four", "4", "2026-01-09", "", "W")],
                                ",".join(f"c{i} string" for i in range(8)))
    with pytest.raises(Exception):
        append_rows(table, bad)
    assert table.version == 1 and table.read().count() == 4
    kept = delete_keys(table, "order_id", table.read().where(F.col("shipped_qty") == 0))
    assert sorted((r["order_id"] or "") for r in kept.collect()) == ["", "o2", "o3"]
    assert spark.read.parquet(base).count() == 3


@pytest.mark.parametrize("stem,name", [("2024 sales", "t_2024_sales"), ("---", "table"),
                                       ("cash-receipts (v2)", "cash_receipts_v2"), ("_a__b_", "a__b")])
def test_table_names_from_file_stems(stem, name):
    assert table_name_from_stem(stem) == name


def test_failed_gate_publishes_nothing(spark, sf0001, scratch):
    from opstally.plans.reports import gate_and_publish
    from opstally.sources.csv import path_exists
    staging, published = os.path.join(scratch, "staging"), os.path.join(scratch, "published")
    gate = {r["output_name"]: r for r in gate_and_publish(spark, sf0001, staging, published).collect()}
    assert set(gate) == {"replenishment_queue", "cycle_count_queue", "stockout_risk_report",
                         "location_variance_summary", "kpi_summary", "data_quality_checks"}
    assert all(r["present"] and r["columns_complete"] for r in gate.values())
    if not gate["data_quality_checks"]["rows_ok"]:
        assert all(r["gate_passed"] is False for r in gate.values())
        assert not path_exists(spark, published)


def test_inferred_read_nulls_na_tokens(spark, scratch):
    from opstally.sources.csv import read_inferred
    path = os.path.join(scratch, "athletes.csv")
    _write_csv(path, "Name,Age\nA,23\nB,NA\nC,\n")
    df = read_inferred(spark, path)
    assert dict(df.dtypes)["Age"] == "int"
    assert [r["Age"] for r in df.orderBy("Name").collect()] == [23, None, None]


def test_missing_required_values(spark):
    from opstally.operators.shaping import missing_values
    df = spark.createDataFrame([("PICK",), ("pick",), ("RECEIPT",), (None,)], "t string")
    got = sorted(r["t"] for r in missing_values(df, "t", ["RECEIPT", "PICK", "RETURN"]).collect())
    assert got == ["RETURN"]


def test_quotes_commas_and_spaces_survive_a_csv_round_trip(spark, tmp_path):
    from opstally.sources.csv import read_inferred
    schema = "name string, n int"
    # made up for the test
    rows = [('say "hi", ok', 1), (" x1 ", 2), ("a\nb", 3)]
    path = str(tmp_path / "quoted")
    assert write_report(spark.createDataFrame(rows, schema), path) == 3
    path = str(tmp_path / "plain")
    df = spark.createDataFrame(rows[:2], schema)
    write_report(df, path)
    for back in (read_contract_csv(spark, path, df.schema), read_typed_csv(spark, path, df.schema),
                 read_inferred(spark, path)):
        assert sorted(tuple(r) for r in back.collect()) == sorted(rows[:2])


def test_numbers_out_of_range_are_null_and_large_whole_numbers_exact(spark):
    from opstally.functions.exprs import parse_decimal_text
    from opstally.plans.explore import apply_promotion
    df = spark.createDataFrame([("1e999",), ("9007199254740993",)], "x string")
    assert [r[0] for r in df.select(parse_decimal_text("x")).collect()][0] is None
    plan = [{"column_name": "x", "promoted": True, "result_type": "bigint", "source_type": "string"}]
    assert apply_promotion(df, plan).collect()[1][0] == 9007199254740993


def test_maker_labels_come_from_the_caller(spark):
    from opstally.plans.cars import labelled_car_rows
    df = spark.createDataFrame([("Tatra", "T1", "1", "2", "3", "4"), ("Skoda", "S", "1", "2", "3", "4")],
                               "Manufacturer string, Model string, Sales_in_thousands string, "
                               "Price_in_thousands string, Horsepower string, Fuel_efficiency string")
    assert [r.Model_Label for r in labelled_car_rows(df, abbreviations={"Tatra": "Ta"}).collect()] == ["Ta T1", "Skoda S"]
    assert [r.Model_Label for r in labelled_car_rows(df).collect()] == ["Tatra T1", "Skoda S"]


def _workbook(sheet: str, shared: str = "") -> bytes:
    """A workbook of one sheet, made up for the tests."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    links = "http://schemas.openxmlformats.org/{}/2006/relationships"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{links.format("officeDocument")}"><sheets>'
                                      '<sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{links.format("package")}">'
                                                 '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{shared}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet}</sheetData></worksheet>')
    return packed.getvalue()


def test_large_sheets_leave_the_parser_in_batches():
    n = ingest.CELLS_PER_BATCH
    rows = "".join(f'<row><c t="s"><v>{i % 2}</v></c><c><v>{i}</v></c></row>' for i in range(n))
    book = _workbook(rows, "<si><t>even</t></si><si><r><t>o</t></r><r><t>dd</t></r></si>")
    frames = list(ingest._parse_batches([pd.DataFrame({"path": ["/x/b.xlsx"], "content": [book]})]))
    assert [len(f) for f in frames] == [n, n]
    assert frames[0].iloc[3].tolist() == ["b", "S", 2, 2, "1"]
    assert frames[1].iloc[-2].tolist() == ["b", "S", n, 1, "odd"]


def test_parser_keeps_no_rows_of_a_sheet():
    book = _workbook("".join(f"<row><c><v>{i}</v></c></row>" for i in range(100_000)))
    tracemalloc.start()
    assert sum(1 for _ in ingest.workbook_cells("b", book)) == 100_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3_000_000
