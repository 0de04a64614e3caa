"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_connection(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(table_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _family(type_name: str) -> str:
    t = type_name.lower()
    if t.startswith("decimal"):
        return "decimal"
    if any(k in t for k in ("tinyint", "smallint", "bigint", "hugeint", "integer", "int", "long",
                            "short", "byte")):
        return "integer"
    if any(k in t for k in ("double", "float", "real")):
        return "float"
    if t.startswith("timestamp"):
        return "timestamp"
    if t == "date":
        return "date"
    if t.startswith("bool"):
        return "boolean"
    if t in ("varchar", "string"):
        return "text"
    return t


def duck_rows(table_dir: str, sql: str, columns: list[str] | None = None):
    con = duck_connection(table_dir)
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    duck_rows.last_types = [str(t) for t in rel.types]
    rows = rel.fetchall()
    con.close()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
        names = columns
    return names, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, table_dir: str, sql: str, max_show: int = 5):
    cols = spark_df.columns
    got = normalized(tuple(r) for r in spark_df.collect())
    names, exp_rows = duck_rows(table_dir, sql)
    assert names == cols, f"columns differ: spark {cols} vs sql {names}"
    spark_types = [_family(f.dataType.simpleString()) for f in spark_df.schema.fields]
    sql_types = [_family(t) for t in duck_rows.last_types]
    assert spark_types == sql_types, f"column types differ: spark {spark_types} vs sql {sql_types}"
    exp = normalized(exp_rows)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    bad = []
    for g, e in zip(got, exp):
        if len(g) != len(e) or not all(close(x, y) for x, y in zip(g, e)):
            bad.append((g, e))
    assert not bad, "rows differ (spark, sql):\n" + "\n".join(map(str, bad[:max_show]))
