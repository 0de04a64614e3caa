"""CSV scans under a declared contract, strict typed loads and report writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: How every CSV file is read and written: quotes inside a quoted field are
#: doubled, and outer white space belongs to the field.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class ContractError(ValueError):
    """An input does not meet its declared contract."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The first line of the (first) CSV file at ``path``, split into names."""
    first = spark.read.options(**CSV_FORMAT | {"header": "false"}).csv(path).limit(1).collect()
    if not first:
        return []
    return [v if v is not None else "" for v in first[0]]


def read_contract_csv(spark: SparkSession, path: str, schema: T.StructType,
                      require_rows: bool = True) -> DataFrame:
    """Read a headered CSV that must match ``schema`` exactly.

    Fails with ``ContractError`` when the path is missing, when the header
    differs from the schema in any name or in order, or when there are no
    data rows.  Every part file's header is also checked by the CSV reader
    (``enforceSchema=false``).  Empty fields are read as null.
    """
    if not path_exists(spark, path):
        raise ContractError(f"input not found: {path}")
    expected = [f.name for f in schema.fields]
    header = read_header(spark, path)
    if header != expected:
        raise ContractError(f"header of {path} is {header}, expected {expected}")
    df = (spark.read.schema(schema).options(**CSV_FORMAT).option("enforceSchema", "false")
          .option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd").csv(path))
    if require_rows and df.isEmpty():
        raise ContractError(f"input has no data rows: {path}")
    return df


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a headered CSV, casting each column to its declared type.

    Columns are read as text and cast with a checked cast, so a non-empty
    field that does not cast makes the load fail (ANSI cast error) instead of
    becoming null.  CRLF and LF line ends are both accepted.
    """
    text = (spark.read.options(**CSV_FORMAT).option("mode", "FAILFAST")
            .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
            .csv(path))
    cols = []
    for f in schema.fields:
        raw = F.regexp_replace(F.col(f.name), "\r$", "")
        cols.append(F.when(raw == "", F.lit(None)).otherwise(raw).cast(f.dataType).alias(f.name))
    return text.select(*cols)


def plain_number(c: Column) -> Column:
    """A double as plain decimal text (no exponent), trailing zeros removed."""
    dec = c.try_cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(dec, "0+$", ""), r"\.$", "")
    return F.when(c.isNull(), F.lit(None)).otherwise(F.coalesce(trimmed, c.cast("string")))


def write_report(df: DataFrame, path: str, order: list | None = None,
                 single_file: bool = True) -> int:
    """Write a headered CSV with fixed column and row order; return its rows.

    Doubles are written as plain decimals, quotes are escaped by doubling and
    surrounding spaces are kept.  ``single_file`` writes one part file (for
    report-sized outputs); large outputs keep the range-partitioned order
    across part files.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_number(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = df.select(*cols)
    if order:
        out = out.orderBy(*order)
    if single_file:
        out = out.coalesce(1)
    written = Observation("written")
    (out.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
     .options(**CSV_FORMAT).option("nullValue", "").option("emptyValue", '""').option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    return written.get["rows"]


def read_inferred(spark: SparkSession, path: str, null_token: str = "NA") -> DataFrame:
    """Headered CSV with inferred column types; ``null_token`` and empty
    fields read as null (otherwise 'NA' would keep a numeric column as text)."""
    return (spark.read.options(**CSV_FORMAT).option("inferSchema", "true")
            .option("nullValue", null_token).csv(path))
