"""Global 1..N ranking without collapsing the data into one partition.

``row_number()`` over a window with no partition key moves every row into a
single task.  Here Spark partitions the rows by ranges of the sort key and
sorts each partition; the result is written once.  A row's rank is its place
in its partition plus the rows of all earlier partitions, and only that table
of partition sizes is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opstally.session import ensure_checkpoint_dir

_ROW = "__rank_row"
# monotonically_increasing_id holds the partition above this many bits for the row
ROW_BITS = 33


def _sort_keys(order) -> list[Column]:
    """Sort columns of names (ascending) and (name, 'desc') pairs, nulls first."""
    keys = []
    for item in order:
        name, direction = (item, "asc") if isinstance(item, str) else item
        column = F.col(f"`{name}`")
        keys.append(column.desc_nulls_first() if direction == "desc" else column.asc_nulls_first())
    return keys


def first_ranked(df: DataFrame, order, k: int, rank_col: str = "priority_rank") -> DataFrame:
    """The rows that ``global_rank`` numbers 1 to ``k``, without ranking the others."""
    keys = _sort_keys(order)
    return df.orderBy(*keys).limit(k).withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)))


def global_rank(df: DataFrame, order, rank_col: str = "priority_rank",
                partitions: int | None = None, rank_type: str = "int") -> DataFrame:
    """Add ``rank_col`` = 1..N following ``order``.

    ``order`` lists column names (ascending) or ``(name, 'desc')`` pairs, nulls
    first.  End it with the row key: then the ranks are fixed, and rows with
    one frequent value are spread over partitions by the columns behind it.
    ``partitions`` is left to Spark unless given.  ``rank_type`` must hold N:
    use ``long`` where rows may pass 2**31.

    The sorted rows go to the shared checkpoint folder, since their place must
    not change between counting and ranking, also when an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = _sort_keys(order)
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    placed = (ranged.sortWithinPartitions(*keys).withColumn(_ROW, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(_ROW, ROW_BITS)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    place = F.col(_ROW).bitwiseAND(F.lit(2 ** ROW_BITS - 1)) + 1
    return (placed.join(F.broadcast(offsets), part == F.col("__part"))
            .withColumn(rank_col, (F.col("__before") + place).cast(rank_type))
            .drop(_ROW, "__part", "__before"))
