"""Chart-ready tables for the athlete dashboard and the generic explorer.

Every function returns the small table a chart draws, computed on the
cluster: filters and binning run as column expressions, top-k selections are
bounded ``orderBy().limit(k)`` merges, samples are repeatable hash-ordered
top-k picks, and box statistics use exact grouped quantiles over a range-
partitioned sort.  Column names are parameters, so the explorer works on any
table; the defaults are those of the athlete entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opstally.functions.exprs import DECIMAL_TEXT, WHOLE_TEXT, parse_decimal_text, strip_ws
from opstally.operators.quantiles import grouped_exact_quantiles
from opstally.operators.shaping import capped_sample, equal_width_bins, filter_predicate, top_k

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def is_numeric_type(dt) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


# --------------------------------------------------------------------------
# Type promotion and narrowing
# --------------------------------------------------------------------------

def _missing(c):
    return F.col(c).isNull() | (F.col(c) == "") | (F.col(c) == "NA")


def _narrowest(lo, hi) -> str:
    for name, bits in (("tinyint", 8), ("smallint", 16), ("int", 32)):
        if lo is not None and hi is not None and -(2 ** (bits - 1)) <= lo and hi < 2 ** (bits - 1):
            return name
    return "bigint"


def promotion_plan(df: DataFrame, share: float = 0.9) -> list[dict]:
    """Decide each column's final type with one aggregate over the table.

    A text column whose every non-missing value (missing: null, empty or
    'NA') is a decimal number becomes numeric: bigint when nothing is missing
    and all values are whole numbers written without a point, else double.
    Otherwise it becomes double only when its parsable count reaches
    ``floor(share * max(rows, 1))``.  Integer columns are narrowed to the
    smallest integer type holding their minimum and maximum.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = f"`{f.name}`"
        if isinstance(f.dataType, T.StringType):
            ok = ~_missing(c) & F.col(c).rlike(DECIMAL_TEXT)
            whole = ~_missing(c) & F.col(c).rlike(WHOLE_TEXT)
            aggs += [F.count_if(~_missing(c)).alias(f"__present{i}"),
                     F.count_if(ok).alias(f"__ok{i}"),
                     F.count_if(whole).alias(f"__whole{i}"),
                     F.min(F.when(whole, F.col(c).try_cast("bigint"))).alias(f"__min{i}"),
                     F.max(F.when(whole, F.col(c).try_cast("bigint"))).alias(f"__max{i}")]
        elif isinstance(f.dataType, INTEGRAL_TYPES):
            aggs += [F.min(c).cast("bigint").alias(f"__min{i}"),
                     F.max(c).cast("bigint").alias(f"__max{i}")]
    stats = df.agg(*aggs).first()
    rows = stats["__rows"]
    plan = []
    for i, f in enumerate(fields):
        entry = {"column_name": f.name, "position": i + 1, "promoted": False,
                 "source_type": f.dataType.simpleString()}
        if isinstance(f.dataType, T.StringType):
            present, ok, whole = stats[f"__present{i}"], stats[f"__ok{i}"], stats[f"__whole{i}"]
            lo, hi = stats[f"__min{i}"], stats[f"__max{i}"]
            if present > 0 and ok == present:
                entry["promoted"] = True
                if present == rows and whole == rows and lo is not None:
                    entry["result_type"] = _narrowest(lo, hi)
                else:
                    entry["result_type"] = "double"
            elif ok >= int(share * max(rows, 1)):
                entry["promoted"] = True
                entry["result_type"] = "double"
            else:
                entry["result_type"] = "string"
        elif isinstance(f.dataType, INTEGRAL_TYPES):
            entry["result_type"] = _narrowest(stats[f"__min{i}"], stats[f"__max{i}"])
        else:
            entry["result_type"] = f.dataType.simpleString()
        plan.append(entry)
    return plan


def apply_promotion(df: DataFrame, plan: list[dict]) -> DataFrame:
    cols = []
    for entry in plan:
        c = f"`{entry['column_name']}`"
        if entry["promoted"]:
            number = parse_decimal_text(c).cast(entry["result_type"])
            if entry["result_type"] != "double":  # whole numbers above 2**53 must not pass through a double
                number = F.coalesce(strip_ws(c).try_cast(entry["result_type"]), number)
            cols.append(F.when(~_missing(c), number).alias(entry["column_name"]))
        elif entry["result_type"] != entry["source_type"]:
            cols.append(F.col(c).cast(entry["result_type"]).alias(entry["column_name"]))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def load_promoted(df: DataFrame, share: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """The typed table and its per-column report (name, position, promoted, type)."""
    plan = promotion_plan(df, share)
    report = df.sparkSession.createDataFrame(
        [(p["column_name"], p["position"], p["promoted"], p["result_type"]) for p in plan],
        "column_name string, position int, promoted boolean, result_type string")
    return apply_promotion(df, plan), report


# --------------------------------------------------------------------------
# Athlete dashboard
# --------------------------------------------------------------------------

def headline_counts(df: DataFrame, name_col: str = "Name", team_col: str = "Team",
                    medal_col: str = "Medal") -> DataFrame:
    """Rows, distinct names, distinct teams, non-null medals."""
    cols = set(df.columns)
    rows = F.count(F.lit(1))
    return df.agg(
        rows.alias("row_count"),
        (F.count_distinct(name_col) if name_col in cols else rows).alias("athlete_count"),
        (F.count_distinct(team_col) if team_col in cols else F.lit(0).cast("long")).alias("team_count"),
        (F.count(medal_col) if medal_col in cols else F.lit(0).cast("long")).alias("medal_count"))


def counts_by(df: DataFrame, col: str, name: str = "entries") -> DataFrame:
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(name)).orderBy(col))


def top_counts(df: DataFrame, col: str, k: int, name: str = "entries") -> DataFrame:
    counted = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return top_k(counted, [F.col(name).desc(), F.col(col).asc()], k)


def _season_sex(sex="ALL", season="ALL") -> dict:
    return {"Sex": sex, "Season": season}


def age_histogram(df: DataFrame, sex="ALL", season="ALL", bins: int = 30) -> DataFrame:
    rows = df.where(filter_predicate(_season_sex(sex, season))).select(
        parse_decimal_text("Age").alias("Age"))
    return equal_width_bins(rows, "Age", bins, fill_empty=True).orderBy("bin")


def height_weight_sample(df: DataFrame, sex="ALL", season="ALL", cap: int = 8000,
                         seed: int = 42) -> DataFrame:
    rows = (df.where(filter_predicate(_season_sex(sex, season)))
            .withColumn("__h", parse_decimal_text("Height"))
            .withColumn("__w", parse_decimal_text("Weight"))
            .where(F.col("__h").isNotNull() & F.col("__w").isNotNull()))
    picked = capped_sample(rows, cap, seed)
    return picked.select(F.col("__h").alias("Height"), F.col("__w").alias("Weight"), "Sex")


def medal_rows(df: DataFrame, year_from=None, year_to=None, medal="ALL",
               season="ALL") -> DataFrame:
    pred = F.col("Medal").isNotNull() & filter_predicate({"Medal": medal, "Season": season})
    if year_from is not None:
        pred = pred & (F.col("Year") >= year_from)
    if year_to is not None:
        pred = pred & (F.col("Year") <= year_to)
    return df.where(pred)


def medal_leaders(df: DataFrame, year_from=None, year_to=None, medal="ALL", season="ALL",
                  n: int = 20) -> DataFrame:
    if n not in (10, 20, 30):
        raise ValueError("n must be 10, 20 or 30")
    rows = medal_rows(df, year_from, year_to, medal, season).where(F.col("NOC").isNotNull())
    counted = rows.groupBy("NOC").agg(F.count(F.lit(1)).alias("medals"))
    return top_k(counted, [F.col("medals").desc(), F.col("NOC").asc()], n)


def medals_by_year(df: DataFrame, year_from=None, year_to=None, medal="ALL",
                   season="ALL") -> DataFrame:
    rows = medal_rows(df, year_from, year_to, medal, season)
    return rows.groupBy("Year", "Medal").agg(F.count(F.lit(1)).alias("medal_count"))


def year_range(df: DataFrame, col: str = "Year", default=(1896, 2016)) -> DataFrame:
    spark = df.sparkSession
    if col not in df.columns:
        return spark.createDataFrame([default], "year_min int, year_max int")
    return df.agg(F.min(col).cast("int").alias("year_min"), F.max(col).cast("int").alias("year_max"))


# --------------------------------------------------------------------------
# Generic explorer
# --------------------------------------------------------------------------

def column_roles(df: DataFrame, exclude=("ID",), max_levels: int = 12) -> DataFrame:
    """Numeric or categorical role, distinct count and default axes."""
    fields = [f for f in df.schema.fields if f.name not in exclude]
    counts = df.agg(*[F.count_distinct(F.col(f"`{f.name}`")).alias(f"c{i}")
                      for i, f in enumerate(fields)]).first()
    numeric = [f.name for f in fields if is_numeric_type(f.dataType)]
    default_x = numeric[0] if numeric else (fields[0].name if fields else None)
    default_y = numeric[1] if len(numeric) > 1 else (numeric[0] if numeric else None)
    rows = []
    for i, f in enumerate(fields):
        distinct = counts[f"c{i}"]
        rows.append((f.name, i + 1, "numeric" if is_numeric_type(f.dataType) else "categorical",
                     distinct, distinct <= max_levels, f.name == default_x, f.name == default_y))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, position int, role string, distinct_values bigint, "
              "split_ok boolean, is_default_x boolean, is_default_y boolean")


BAR_CHARTS = ("bar", "bar_sum", "bar_avg", "box")


def split_guard(df: DataFrame, split: str | None, chart: str) -> DataFrame:
    """One row: distinct split values and whether the split is kept.

    Distinct values are counted over all rows; null is not one of them.
    """
    spark = df.sparkSession
    if split is None or split not in df.columns:
        return spark.createDataFrame([(split, chart, None, False)],
                                     "split_column string, chart_type string, "
                                     "distinct_values bigint, split_kept boolean")
    distinct = df.where(F.col(f"`{split}`").isNotNull()).select(f"`{split}`").distinct()
    n = distinct.agg(F.count(F.lit(1)).alias("d"))
    limit = F.when(F.lit(chart).isin(*BAR_CHARTS), F.lit(12)).otherwise(F.lit(40))
    return n.select(F.lit(split).alias("split_column"), F.lit(chart).alias("chart_type"),
                    F.col("d").cast("long").alias("distinct_values"),
                    (F.col("d") <= limit).alias("split_kept"))


def kept_split(df: DataFrame, split: str | None, chart: str) -> str | None:
    """The split column if the guard keeps it, else None (one small action)."""
    if split is None or split not in df.columns:
        return None
    cap = 12 if chart in BAR_CHARTS else 40
    seen = (df.where(F.col(f"`{split}`").isNotNull()).select(f"`{split}`").distinct()
            .limit(cap + 1).count())
    return split if seen <= cap else None


def _split_col(split):
    return (F.col(f"`{split}`").cast("string") if split else F.lit(None).cast("string")).alias(
        "split_value")


def explorer_histogram(df: DataFrame, x: str, split: str | None = None,
                       bins: int = 30) -> DataFrame:
    split = kept_split(df, split, "histogram")
    rows = df.where(F.col(f"`{x}`").isNotNull()).select(
        F.col(f"`{x}`").cast("double").alias("__x"), _split_col(split))
    return equal_width_bins(rows, "__x", bins, group_cols=[F.col("split_value")])


def explorer_text_histogram(df: DataFrame, x: str, split: str | None = None) -> DataFrame:
    """Rows per value of a text column and split value; null values are left out."""
    split = kept_split(df, split, "histogram")
    return (df.where(F.col(f"`{x}`").isNotNull())
            .groupBy(_split_col(split), F.col(f"`{x}`").cast("string").alias("category"))
            .agg(F.count(F.lit(1)).alias("entries")))


def text_label(c):
    return F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("<NA>"))


def explorer_top_values(df: DataFrame, x: str, k: int = 30) -> DataFrame:
    counted = df.groupBy(text_label(x).alias("category")).agg(F.count(F.lit(1)).alias("row_count"))
    return top_k(counted, [F.col("row_count").desc(), F.col("category").asc()], k)


def _top_categories(rows: DataFrame, k: int) -> DataFrame:
    counted = rows.groupBy("x_value").agg(F.count(F.lit(1)).alias("__n"))
    return top_k(counted, [F.col("__n").desc(), F.col("x_value").asc()], k).select("x_value")


def explorer_group_measure(df: DataFrame, x: str, y: str, agg: str = "mean",
                           split: str | None = None, k: int = 30) -> DataFrame:
    chart = "bar_sum" if agg == "sum" else "bar_avg"
    split = kept_split(df, split, chart)
    rows = df.where(F.col(f"`{x}`").isNotNull() & F.col(f"`{y}`").isNotNull()).select(
        F.col(f"`{x}`").cast("string").alias("x_value"), _split_col(split),
        F.col(f"`{y}`").cast("double").alias("__y"))
    top = _top_categories(rows, k)
    kept = rows.join(F.broadcast(top), "x_value", "left_semi")
    func = F.sum if agg == "sum" else F.avg
    return kept.groupBy("x_value", "split_value").agg(func("__y").alias("value"))


def explorer_scatter_sample(df: DataFrame, x: str, y: str, split: str | None = None,
                            cap: int = 3000, seed: int = 42) -> DataFrame:
    split = kept_split(df, split, "scatter")
    rows = df.where(F.col(f"`{x}`").isNotNull() & F.col(f"`{y}`").isNotNull())
    picked = capped_sample(rows, cap, seed)
    return picked.select(F.col(f"`{x}`").cast("string").alias("x_value"),
                         F.col(f"`{y}`").cast("double").alias("y_value"), _split_col(split))


def explorer_box_stats(df: DataFrame, x: str, y: str, split: str | None = None,
                       k: int = 12) -> DataFrame:
    split = kept_split(df, split, "box")
    rows = df.where(F.col(f"`{x}`").isNotNull() & F.col(f"`{y}`").isNotNull()).select(
        F.col(f"`{x}`").cast("string").alias("x_value"), _split_col(split),
        F.col(f"`{y}`").cast("double").alias("y"))
    top = _top_categories(rows, k)
    kept = rows.join(F.broadcast(top), "x_value", "left_semi")
    q = grouped_exact_quantiles(kept, ["x_value", "split_value"], "y", [0.25, 0.5, 0.75],
                                ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    q = q.select("x_value", "split_value", "n", "q1", "median", "q3",
                 (F.col("q1") - 1.5 * iqr).alias("__lo"), (F.col("q3") + 1.5 * iqr).alias("__hi"))
    # One row per kept group (at most k * split levels), so broadcasting is bounded.
    b = F.broadcast(q).alias("q")
    r = kept.alias("r")
    on = (F.col("r.x_value") == F.col("q.x_value")) & \
        F.col("r.split_value").eqNullSafe(F.col("q.split_value"))
    j = r.join(b, on).select("q.*", "r.y")
    out = j.groupBy("x_value", "split_value", "n", "q1", "median", "q3").agg(
        F.min("y").alias("min"), F.max("y").alias("max"),
        F.min(F.when(F.col("y") >= F.col("__lo"), F.col("y"))).alias("lower_whisker"),
        F.max(F.when(F.col("y") <= F.col("__hi"), F.col("y"))).alias("upper_whisker"))
    return out.select("x_value", "split_value", F.col("n").cast("long").alias("n"), "min", "q1",
                      "median", "q3", "max", "lower_whisker", "upper_whisker")


def facet_values(df: DataFrame, column: str, filters: dict | None = None) -> DataFrame:
    """Sorted distinct non-null values of ``column`` under optional filters."""
    from opstally.operators.ranking import global_rank

    vals = df.where(filter_predicate(filters or {}) & F.col(f"`{column}`").isNotNull()).select(
        F.col(f"`{column}`").alias("__v")).distinct()
    ranked = global_rank(vals, ["__v"], rank_col="position")
    return ranked.select(F.col("__v").cast("string").alias("value"), "position")
