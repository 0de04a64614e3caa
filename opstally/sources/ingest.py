"""Bulk ingest: every CSV of a folder, and every sheet of every workbook.

File discovery lists names through the Hadoop file system API (metadata
only).  Workbooks are read with the ``binaryFile`` source and parsed on the
executors by ``mapInPandas`` into a long cell table ``(file, sheet, row, col,
value)``; cleaning (empty rows and columns) and the pivot back to one table
per sheet are Spark aggregations.  One workbook is one task, since the
format cannot be split, but many workbooks parse in parallel.  A sheet is read
row by row and its cells leave the task in batches, so a task holds the packed
file and a few rows, never a whole sheet.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import chain, islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opstally.sources.csv import CSV_FORMAT


def table_name_from_stem(stem: str) -> str:
    """Safe table name: runs outside [0-9A-Za-z_] become '_', edges trimmed,
    empty becomes 'table', a leading digit gets a 't_' prefix."""
    name = re.sub(r"[^0-9A-Za-z_]+", "_", stem).strip("_")
    if not name:
        name = "table"
    if name[0].isdigit():
        name = "t_" + name
    return name


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Full paths of the files in ``folder`` ending in ``suffix``, by name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isFile() and name.endswith(suffix):
            found.append((name, st.getPath().toString()))
    return [p for _, p in sorted(found)]


def _stem(path: str, suffix: str) -> str:
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return base[: -len(suffix)] if base.endswith(suffix) else base


def ingest_csv_folder(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Register each ``*.csv`` of ``folder`` as a temp view named from its stem.

    Files load in name order with inferred types; a later file whose name
    maps to an existing table replaces it.  Returns the tables and a summary
    ``(table_name, source_file, row_count, column_count)``.
    """
    tables: dict[str, tuple[str, DataFrame]] = {}
    for path in list_files(spark, folder, ".csv"):
        df = (spark.read.options(**CSV_FORMAT).option("inferSchema", "true")
              .option("mode", "FAILFAST").csv(path))
        name = table_name_from_stem(_stem(path, ".csv"))
        df.createOrReplaceTempView(name)
        tables[name] = (path.rsplit("/", 1)[-1], df)
    counts = None
    for name, (source, df) in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(source).alias("source_file"),
            "row_count", F.lit(len(df.columns)).alias("column_count"))
        counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        counts = spark.createDataFrame(
            [], "table_name string, source_file string, row_count bigint, column_count int")
    return {n: df for n, (_, df) in tables.items()}, counts


# --------------------------------------------------------------------------
# Workbooks
# --------------------------------------------------------------------------

CELLS_PER_BATCH = 50_000
CELL_SCHEMA = "file string, sheet string, row int, col int, value string"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _elements(z: zipfile.ZipFile, part: str, parent: str, name: str):
    """Yield each ``name`` element inside ``parent``, and forget it afterwards."""
    parent, name, holder = f"{{{_NS['m']}}}{parent}", f"{{{_NS['m']}}}{name}", None
    with z.open(part) as file:
        for event, el in ET.iterparse(file, ("start", "end")):
            if event == "start" and el.tag == parent:
                holder = el
            elif event == "end" and el.tag == name:
                yield el
                holder.clear()


def workbook_cells(stem: str, content: bytes):
    """Yield ``(stem, sheet, row, col, value)`` for every non-empty cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text_of(si) for si in _elements(z, "xl/sharedStrings.xml", "sst", "si")]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("pr:Relationship", _NS):
                target = rel.get("Target").lstrip("/")
                rels[rel.get("Id")] = target if target.startswith("xl/") else "xl/" + target
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in wb.findall("m:sheets/m:sheet", _NS):
            target = rels.get(sheet.get(f"{{{_NS['r']}}}id"))
            if target not in names:
                continue
            for r_index, row in enumerate(_elements(z, target, "sheetData", "row"), start=1):
                row_no = int(row.get("r", r_index))
                for c_index, cell in enumerate(row.findall("m:c", _NS), start=1):
                    ref = cell.get("r")
                    col_no = _col_index(ref) if ref else c_index
                    kind = cell.get("t")
                    v = cell.find("m:v", _NS)
                    if kind == "inlineStr":
                        value = _text_of(cell)
                    elif v is None or v.text is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind == "b":
                        value = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        value = v.text
                    if value is not None and value != "":
                        yield stem, sheet.get("name"), row_no, col_no, value


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        cells = chain.from_iterable(workbook_cells(_stem(path, ".xlsx"), content)
                                    for path, content in zip(batch["path"], batch["content"]))
        while rows := list(islice(cells, CELLS_PER_BATCH)):
            yield pd.DataFrame(rows, columns=["file", "sheet", "row", "col", "value"])


def read_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Long cell table of every sheet of every ``*.xlsx`` under ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .load(folder).select("path", "content"))
    return files.mapInPandas(_parse_batches, CELL_SCHEMA)


def ingest_workbooks(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """One cleaned table per sheet, named ``<workbook stem>--<sheet>``.

    The first row holds the header.  Rows with no value and columns with no
    value below the header are dropped; a column with values but no header is
    named after its position.  Values stay text.  Returns the
    tables (also registered as temp views, with '-' written as '_') and a summary
    ``(table_name, row_count, column_count)``.
    """
    # Parsed once and written to the checkpoint folder: every sheet's table
    # and the summary read the same cells.  Rows of one large sheet are dealt
    # out, since one task parsed them all.
    cells = read_workbook_cells(spark, folder).repartition("file", "sheet", "row").checkpoint(eager=True)
    header_row = cells.groupBy("file", "sheet").agg(F.min("row").alias("__h"))
    c = cells.join(header_row, ["file", "sheet"])
    headers = c.where(F.col("row") == F.col("__h")).select(
        "file", "sheet", "col", F.col("value").alias("header"))
    body = c.where(F.col("row") > F.col("__h")).drop("__h")
    kept_cols = body.select("file", "sheet", "col").distinct()
    unnamed = F.concat(F.lit("column_"), F.col("col").cast("string"))
    layout = (kept_cols.join(headers, ["file", "sheet", "col"], "left")
              .withColumn("header", F.coalesce("header", unnamed))
              .orderBy("file", "sheet", "col").collect())
    tables: dict[str, DataFrame] = {}
    per_sheet: dict[tuple, list] = {}
    for r in layout:
        per_sheet.setdefault((r["file"], r["sheet"]), []).append((r["col"], r["header"]))
    for (file, sheet), cols in per_sheet.items():
        col_ids = [cid for cid, _ in cols]
        part = body.where((F.col("file") == file) & (F.col("sheet") == sheet)
                          & F.col("col").isin(col_ids))
        wide = part.groupBy("row").pivot("col", col_ids).agg(F.first("value"))
        wide = wide.select(*[F.col(f"`{cid}`").alias(h) for cid, h in cols])
        name = f"{file}--{sheet}"
        tables[name] = wide
        wide.createOrReplaceTempView(name.replace("-", "_"))
    summary = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).alias("column_count"))
        summary = part if summary is None else summary.unionByName(part)
    if summary is None:
        summary = spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
    return tables, summary
