"""Row selection, top-k, repeatable sampling and binning operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_FILTER = ("All", "ALL")


def _is_no_filter(value) -> bool:
    if value is None:
        return True
    if isinstance(value, (list, tuple, set)):
        return len(value) == 0
    return isinstance(value, str) and value in NO_FILTER


def filter_predicate(filters: dict) -> Column:
    """ANDed filters: None, an empty list, 'All' or 'ALL' mean no filter; a
    scalar means equality; a list means membership."""
    pred = F.lit(True)
    for column, value in (filters or {}).items():
        if _is_no_filter(value):
            continue
        if isinstance(value, (list, tuple, set)):
            pred = pred & F.col(column).isin(list(value))
        else:
            pred = pred & (F.col(column) == F.lit(value))
    return pred


def slice_rows(df: DataFrame, filters: dict | None = None) -> DataFrame:
    return df.where(filter_predicate(filters or {}))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of a total order (a map-side top-k, then a merge)."""
    return df.orderBy(*order).limit(k)


def capped_sample(df: DataFrame, cap: int, seed: int = 42) -> DataFrame:
    """All rows when there are at most ``cap``, else exactly ``cap`` rows.

    The choice is repeatable: rows are ordered by a hash of the seed and the
    row's own values, plus the values themselves so that the order is total,
    and the first ``cap`` are kept (a bounded top-k, never a full collect).
    Identical rows are distinct picks, so a row never appears more often than
    it occurs.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    key = F.xxhash64(F.lit(seed), *cols)
    return (df.withColumn("__sample_key", key)
            .orderBy(F.col("__sample_key"), *[c.asc_nulls_first() for c in cols])
            .limit(cap).drop("__sample_key"))


def equal_width_bins(df: DataFrame, value: str, bins: int = 30,
                     group_cols: list[Column] | None = None, fill_empty: bool = False) -> DataFrame:
    """Equal-width histogram on [min, max] with the maximum in the last bin.

    Bounds come from one global aggregate joined by broadcast.  When min and
    max are equal, every row falls in bin 1, the only bin returned.
    """
    v = df.where(F.col(value).isNotNull()).select(*(group_cols or []), F.col(value).cast("double").alias("__v"))
    bounds = v.agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    b = v.crossJoin(F.broadcast(bounds))
    idx = F.when(F.col("__hi") == F.col("__lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("__v") - F.col("__lo")) / width) + 1, F.lit(bins)).cast("int"))
    keys = [c for c in (group_cols or [])]
    counted = b.groupBy(*keys, idx.alias("bin"), "__lo", "__hi").agg(
        F.count(F.lit(1)).alias("entries"))
    if fill_empty:
        spine = bounds.where(F.col("__lo").isNotNull()).select(
            "__lo", "__hi",
            F.explode(F.when(F.col("__hi") == F.col("__lo"), F.array(F.lit(1)))
                      .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
        counted = spine.join(counted, ["bin", "__lo", "__hi"], "left").withColumn(
            "entries", F.coalesce("entries", F.lit(0)).cast("long"))
    w = F.when(F.col("__hi") == F.col("__lo"), F.lit(0.0)).otherwise(
        (F.col("__hi") - F.col("__lo")) / F.lit(float(bins)))
    return counted.select(
        *[c for c in counted.columns if c not in ("bin", "__lo", "__hi", "entries")],
        "bin",
        (F.col("__lo") + (F.col("bin") - 1) * w).alias("bin_low"),
        F.when(F.col("__hi") == F.col("__lo"), F.col("__hi"))
        .otherwise(F.col("__lo") + F.col("bin") * w).alias("bin_high"),
        "entries")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by the first column, then the others,
    ascending with nulls last (a fixed set even with repeated values)."""
    order = [F.col(f"`{c}`").asc_nulls_last() for c in df.columns]
    return df.orderBy(*order).limit(n)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are null in every column."""
    return df.na.drop(how="all")


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns with no non-null value (one aggregate decides which)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}")
                      for i, c in enumerate(df.columns)]).first()
    return df.select(*[F.col(f"`{c}`") for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0])


def missing_values(df: DataFrame, column: str, required: list) -> DataFrame:
    """The required values that never occur in ``column`` (exact match).

    The observed side is reduced to the required values first, so the
    set difference touches at most ``len(required)`` rows per partition.
    """
    spark = df.sparkSession
    wanted = spark.createDataFrame([(v,) for v in required], [column])
    seen = df.where(F.col(column).isin(list(required))).select(column).distinct()
    return wanted.subtract(seen)
