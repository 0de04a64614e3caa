"""How strongly numeric columns move together."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opstally.functions.exprs import parse_decimal_text


def measure_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson's correlation of each two of ``columns``, over rows that have both.

    Text is read as a number; what does not parse is missing.  ``correlation``
    is null with fewer than two rows or where a column never changes.  All
    pairs come from one aggregate over one pass, which shuffles one row per
    input partition.
    """
    ordered = [c for c in df.columns if c in set(columns)]
    numbers = df.select(*[parse_decimal_text(c).alias(c) for c in ordered])
    pairs = []
    for a, b in combinations(ordered, 2):
        both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
        x, y = F.when(both, F.col(f"`{a}`")), F.when(both, F.col(f"`{b}`"))
        pairs.append(F.struct(
            F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.count_if(both).alias("row_count"),
            F.covar_pop(x, y).alias("covariance"), F.stddev_pop(x).alias("spread_a"), F.stddev_pop(y).alias("spread_b"),
            ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies")))
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "column_a string, column_b string, row_count long, correlation double")
    measured = F.col("covariance") / (F.col("spread_a") * F.col("spread_b"))
    within = F.greatest(F.least(measured, F.lit(1.0)), F.lit(-1.0))
    return (numbers.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))
            .select("column_a", "column_b", "row_count", F.when(F.col("varies"), within).alias("correlation")))
