"""Latest-position table maintained by merging snapshot batches as they land.

Each batch (any day, in any order, late days included) is folded to one
candidate row per pair, then merged with the stored table: the row with the
greater (snapshot_date, system_qty, physical_qty) wins.  The merge is a
maximum, so it is order-independent and idempotent: replaying a batch, or
merging days out of order, gives the same table.  Every merge writes a new
version of the table (see ``VersionedTable``); readers switch once it has
committed.  The streaming job uses ``foreachBatch`` with a checkpoint, so a
restart resumes with the next unprocessed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opstally.plans.edits import VersionedTable
from opstally.plans.inventory import valid_snapshots
from opstally.sources.tables import INVENTORY_SNAPSHOT

POSITION_COLUMNS = ["sku", "location", "latest_snapshot_date", "latest_system_qty",
                    "latest_physical_qty", "quantity_variance", "absolute_quantity_variance"]
POSITION_SCHEMA = ("sku string, location string, latest_snapshot_date date, "
                   "latest_system_qty bigint, latest_physical_qty bigint, "
                   "quantity_variance bigint, absolute_quantity_variance bigint")


def _candidates(batch: DataFrame) -> DataFrame:
    v = valid_snapshots(batch)
    return v.select("sku", "location", F.struct(
        F.col("snapshot_date").alias("d"), F.col("system_qty").alias("s"),
        F.col("physical_qty").alias("p")).alias("k"))


def merge_positions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a snapshot batch into a position table (pure DataFrame step)."""
    stored = current.select("sku", "location", F.struct(
        F.col("latest_snapshot_date").alias("d"), F.col("latest_system_qty").alias("s"),
        F.col("latest_physical_qty").alias("p")).alias("k"))
    best = stored.unionByName(_candidates(batch)).groupBy("sku", "location").agg(
        F.max("k").alias("k"))
    return best.select(
        "sku", "location", F.col("k.d").alias("latest_snapshot_date"),
        F.col("k.s").alias("latest_system_qty"), F.col("k.p").alias("latest_physical_qty"),
        (F.col("k.s") - F.col("k.p")).alias("quantity_variance"),
        F.abs(F.col("k.s") - F.col("k.p")).alias("absolute_quantity_variance"))


def create_position_table(spark: SparkSession, root: str) -> VersionedTable:
    """A new, empty versioned position table under ``root``."""
    empty_path = f"{root.rstrip('/')}/v000000"
    spark.createDataFrame([], POSITION_SCHEMA).write.mode("errorifexists").parquet(empty_path)
    return VersionedTable.create(spark, root, empty_path)


def upsert_batch(table: VersionedTable, batch: DataFrame) -> DataFrame:
    return table.commit(merge_positions(table.read(), batch))


def run_position_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                        table: VersionedTable, files_per_batch: int = 1):
    """Merge every landed snapshot file into ``table``, then stop."""
    stream = (spark.readStream.schema(INVENTORY_SNAPSHOT)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_batch(table, batch)

    query = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
             .foreachBatch(merge).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
