"""Per-pair movement counts kept current from a stream of movement files.

The stream aggregates ``count(*)`` by (sku, location) in the state store
(``update`` output mode), and every micro-batch writes the pairs it changed
into a new epoch folder of the result table.  The checkpoint makes a
restart resume exactly where it stopped: a replayed epoch writes the same
rows again into another folder, and since each pair takes its value from the
newest epoch, nothing is lost or counted twice.  No folder is ever replaced.

Counts never expire, so no watermark is set and late rows (posted days after
the movement) are counted like any other; the state holds one row per pair.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opstally.sources.tables import STOCK_MOVEMENTS


def movement_count_stream(spark: SparkSession, source_dir: str,
                          files_per_batch: int = 1) -> DataFrame:
    """The streaming aggregate (not started)."""
    stream = (spark.readStream.schema(STOCK_MOVEMENTS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    return (stream.where(F.col("sku").isNotNull() & F.col("location").isNotNull())
            .groupBy("sku", "location").agg(F.count(F.lit(1)).alias("transaction_volume")))


def _epoch_writer(result_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # Each attempt gets its own new folder.  A replayed epoch (after a
        # restart) carries the same counts, so readers may see both copies.
        folder = f"{result_dir}/epoch-{int(epoch_id):09d}-{uuid.uuid4().hex[:8]}"
        (batch.withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
         .write.mode("errorifexists").parquet(folder))
    return write


def run_movement_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                        result_dir: str, files_per_batch: int = 1,
                        state_partitions: int | None = None):
    """Process everything available now, then stop (``availableNow``).

    ``state_partitions`` sets how many state-store partitions hold the
    per-pair counts (default: the cluster's default parallelism).  It is fixed
    into the checkpoint when the query first starts; later restarts keep it.
    """
    parts = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        query = (movement_count_stream(spark, source_dir, files_per_batch).writeStream
                 .outputMode("update").option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(_epoch_writer(result_dir)).trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    return query


def current_movement_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """The result table: each pair's count from the newest epoch that has it."""
    epochs = spark.read.option("recursiveFileLookup", "true").parquet(result_dir)
    return epochs.groupBy("sku", "location").agg(
        F.max_by("transaction_volume", "epoch").alias("transaction_volume"))
