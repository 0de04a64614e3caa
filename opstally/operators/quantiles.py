"""Exact and approximate percentiles over many rows.

The exact form is the linear interpolation at position (n-1)*p of the
ascending values (0-based), the definition of SQL ``PERCENTILE_CONT``.
A quantile sketch first brackets each position.  A second pass counts the rows
below the bracket and those on each value inside it, so no row is shuffled by
itself: equal values and everything outside are folded before the exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The sketch is off by at most n / ACCURACY ranks; brackets reach ten times as far.
ACCURACY = 10_000
REACH = 10 / ACCURACY


def grouped_exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                            probs: list[float], names: list[str] | None = None) -> DataFrame:
    """Per group (null keys form their own group): ``n`` and one double
    column per probability (``names`` or ``q0``, ``q1``, ...).

    One sketch per group is broadcast, so groups must be few (categories of a
    chart, measures of a table); a group may hold any number of rows.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("__v")).where(
        F.col("__v").isNotNull())
    ends = [min(max(p + side * REACH, 0.0), 1.0) for p in probs for side in (-1, 1)]
    sketches = values.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("__v", ends, ACCURACY).alias("__ends"))
    v, s = values.alias("v"), F.broadcast(sketches).alias("s")
    same = reduce(lambda a, b: a & b, [F.col(f"v.{k}").eqNullSafe(F.col(f"s.{k}")) for k in group_cols], F.lit(True))
    brackets = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"), F.col("s.__ends")[2 * i].alias("low"),
                 F.col("s.__ends")[2 * i + 1].alias("high")) for i, p in enumerate(probs)]))
    rows = v.join(s, same).select(*[F.col(f"v.{k}").alias(k) for k in group_cols], "s.n", "v.__v",
                                  brackets.alias("b"))
    side = F.when(F.col("__v") < F.col("b.low"), -1).when(F.col("__v") > F.col("b.high"), 1).otherwise(0)
    counted = (rows.withColumn("side", side).groupBy(
        *group_cols, "n", F.col("b.i").alias("i"), F.col("b.p").alias("p"), "side",
        F.when(F.col("side") == 0, F.col("__v")).alias("inside"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min("__v").alias("least"), F.max("__v").alias("most")))
    end = F.sum("rows").over(Window.partitionBy(*group_cols, "i").orderBy("side", "inside"))
    placed = counted.withColumn("end", end).withColumn("start", F.col("end") - F.col("rows"))
    position = (F.col("n") - 1) * F.col("p")

    def value_at(place):
        """The value at a 0-based place; beside the bracket only the nearest value is known."""
        return F.max(F.when((F.col("start") <= place) & (place < F.col("end")),
                            F.when((F.col("side") < 0) & (place == F.col("end") - 1), F.col("most"))
                            .when((F.col("side") > 0) & (place == F.col("start")), F.col("least"))
                            .when(F.col("side") == 0, F.col("inside"))))

    found = placed.groupBy(*group_cols, "n", "i", "p").agg(
        value_at(F.floor(position)).alias("low"), value_at(F.ceil(position)).alias("high"))
    share = position - F.floor(position)
    found = found.withColumn("q", F.col("low") + (F.col("high") - F.col("low")) * share)
    return found.groupBy(*group_cols, "n").agg(*[
        F.max(F.when(F.col("i") == i, F.col("q"))).alias(name) for i, name in enumerate(names)])


def exact_percentiles(df: DataFrame, columns: list[str], p: float = 0.75) -> DataFrame:
    """One row with a double column ``p_<col>`` per input column.

    Null values are ignored; a column with no values gives null.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("m")).select("m.*")
    per = grouped_exact_quantiles(long, ["measure"], "value", [p], ["t"])
    return per.groupBy().agg(*[
        F.max(F.when(F.col("measure") == c, F.col("t"))).alias(f"p_{c}") for c in columns])


def approx_percentiles(df: DataFrame, columns: list[str], p: float = 0.75,
                       accuracy: int = 10000) -> DataFrame:
    """One row of ``percentile_approx`` thresholds.

    The sketch guarantees a rank error of at most n/accuracy; 10000 keeps it
    within 0.01% of the rows, and the sketch size stays fixed as n grows.
    """
    return df.agg(*[F.percentile_approx(F.col(c).cast("double"), p, accuracy).alias(f"p_{c}")
                    for c in columns])
