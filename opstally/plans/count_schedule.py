"""Dated cycle counts from the ranked count queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opstally.operators.ranking import global_rank

SCHEDULE_DAYS = 84
INTERVAL_DAYS = {"Weekly": 7, "Biweekly": 14, "Monthly": 28, "Quarterly": 84}


def cycle_count_schedule(queue: DataFrame, start: DataFrame) -> DataFrame:
    """One row per count of the twelve weeks from ``start`` (one row, start_date).

    The pairs of a frequency start within its first interval in order of
    priority, spread evenly with the fuller days first, and then return at
    that interval.  Places within a frequency come from one distributed
    ranking, as most pairs may share a frequency.
    """
    interval = F.create_map(*[F.lit(x) for item in INTERVAL_DAYS.items() for x in item])
    pairs = queue.select("sku", "location", "priority_rank", "recommended_count_frequency")
    placed = global_rank(pairs, ["recommended_count_frequency", "priority_rank", "sku", "location"],
                         "place", rank_type="long")
    sizes = placed.groupBy("recommended_count_frequency").agg(
        F.min("place").alias("first_place"), F.count("*").alias("pairs"))
    spread = (placed.join(F.broadcast(sizes), "recommended_count_frequency").crossJoin(F.broadcast(start))
              .withColumn("every", interval[F.col("recommended_count_frequency")])
              .withColumn("at", F.col("place") - F.col("first_place"))
              .withColumn("fuller_days", F.col("pairs") % F.col("every"))
              .withColumn("a_day", F.expr("pairs div every")))
    first = F.expr("""CASE WHEN at < fuller_days * (a_day + 1) THEN at div (a_day + 1)
                      ELSE fuller_days + (at - fuller_days * (a_day + 1)) div a_day END""").cast("int")
    return (spread.withColumn("first", first)
            .withColumn("offset", F.explode(F.sequence("first", F.lit(SCHEDULE_DAYS - 1), "every")))
            .select(F.date_add("start_date", F.col("offset")).alias("count_date"),
                    "sku", "location", "priority_rank", "recommended_count_frequency"))
