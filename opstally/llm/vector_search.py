"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are scaled to length one, so the nearest by distance has the largest
cosine.  Each table cuts a few Gaussian projections into cells; the cell
numbers name a bucket.  A query visits its own bucket and those reached by
moving single projections to a neighbouring cell, in the order of how likely
each holds near vectors (least squared distance to the borders crossed).  Every
bucket ranks its vectors exactly, and the tables' best are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opstally.llm.hashing import mix
from opstally.llm.storage import stored

BLOCK_VECTORS = 20_000
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Tables:
    """Hash tables: more tables and probes find more, narrower cells scan less."""
    tables: int = 6
    functions: int = 4
    width: float = 1.5
    probes: int = 24
    seed: int = 7

    def cells(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell numbers and the place within the cell: (n, tables, functions)."""
        random = np.random.default_rng(self.seed)
        shape = self.tables * self.functions
        lines = random.normal(size=(unit.shape[1], shape))
        at = (unit @ lines + random.random(shape) * self.width) / self.width
        at = at.reshape(len(unit), self.tables, self.functions)
        return np.floor(at).astype(np.int64), at - np.floor(at)

    def buckets(self, cells: np.ndarray) -> np.ndarray:
        """One 64-bit bucket number per table."""
        key = np.arange(1, self.tables + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        key = np.broadcast_to(key, cells.shape[:-1])
        for i in range(self.functions):
            key = mix(key ^ cells[..., i].astype(np.uint64)) + np.uint64(i)
        return key.view(np.int64)

    def moves(self, place: np.ndarray) -> np.ndarray:
        """Cell moves to probe from a place in a cell, likeliest first."""
        k = self.functions
        cost = np.concatenate((place ** 2, (1 - place) ** 2))
        order = np.argsort(cost, kind="stable")
        cost = cost[order]
        found, heap = [np.zeros(k, np.int64)], [(cost[0], (0,))]
        while heap and len(found) < self.probes:
            total, chosen = heapq.heappop(heap)
            single = order[list(chosen)]
            if len(set((single % k).tolist())) == len(chosen):  # not both ways at once
                move = np.zeros(k, np.int64)
                move[single % k] = np.where(single < k, -1, 1)
                found.append(move)
            last = chosen[-1] + 1
            if last < 2 * k:
                heapq.heappush(heap, (total - cost[last - 1] + cost[last], (*chosen[:-1], last)))
                heapq.heappush(heap, (total + cost[last], (*chosen, last)))
        return np.stack(found)


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _bucketed(setup: Tables, dimensions: int, probing: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, place = setup.cells(_unit(_matrix(batch.column("vector"), dimensions)))
            lists = ([_probes(setup, *row) for row in zip(cells, place)] if probing
                     else setup.buckets(cells))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(lists), pa.list_(pa.int64()))], [*batch.schema.names, "buckets"])
    return run


def _probes(setup: Tables, cells: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Buckets that one query visits in all tables."""
    visited = []
    for table in range(setup.tables):
        moved = np.repeat(cells[None], setup.probes, axis=0)
        moves = setup.moves(place[table])
        moved = moved[:len(moves)]
        moved[:, table] += moves
        visited.append(setup.buckets(moved)[:, table])
    return np.concatenate(visited)


def _nearest(k: int, dimensions: int):
    """Exact ranking of one block of vectors for each query that visits it."""
    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        rows = {"query_id": [], "vec_id": [], "score": []}
        if block.num_rows and queries.num_rows:
            ids = block.column("vec_id").to_numpy()
            x = _matrix(block.column("vector").combine_chunks(), dimensions)
            q = _matrix(queries.column("vector").combine_chunks(), dimensions)
            lengths = np.sqrt((x * x).sum(axis=1))
            unit = x / lengths[:, None]
            for query, own in zip(q, queries.column("query_id").to_numpy()):
                length = np.sqrt((query * query).sum())
                rough = unit @ (query / length)
                rough[ids == own] = -np.inf
                at = np.flatnonzero(rough > -np.inf)
                if len(at) > k:  # ties and rounding stay in
                    at = at[rough[at] >= np.partition(rough[at], -k)[-k] - 1e-9]
                score = (x[at] * query).sum(axis=1) / (lengths[at] * length)
                best = np.lexsort((ids[at], -score))[:k]
                rows["query_id"].append(np.full(len(best), own))
                rows["vec_id"].append(ids[at][best])
                rows["score"].append(score[best])
        return pa.table({name: np.concatenate(v) if v else np.zeros(0, kind)
                         for (name, v), kind in zip(rows.items(), (np.int64, np.int64, np.float64))})
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5,
                       setup: Tables = Tables()) -> DataFrame:
    """The ``k`` nearest vectors found for every query row, by cosine.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the query rows,
    and all other rows are candidates for each of them.  Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id.  A query for
    which the buckets hold fewer than ``k`` vectors is compared with all.

    Rows without vec_id, and vectors that are null, empty, zero or hold a null
    or non-finite number take no part, nor do those whose length differs from
    that of most.  Rows that repeat a vec_id are one vector, of which any row
    may be taken.
    """
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    usable = (vectors.withColumn("__query", F.coalesce(is_query, F.lit(False)))
              .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                      F.col("__query").alias("is_query"))
              .where(f"vec_id IS NOT NULL AND {finite} AND exists(vector, x -> x <> 0)"))
    lengths = usable.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimensions = lengths["d"]
    # the largest component becomes 1, so that squares neither overflow nor vanish
    largest = F.expr("array_max(transform(vector, x -> abs(x)))")
    usable = (usable.where(F.size("vector") == dimensions).withColumn("largest", largest)
              .withColumn("vector", F.expr("transform(vector, x -> x / largest)")).drop("largest"))
    columns = "vec_id long, vector array<double>, is_query boolean, buckets array<long>"
    index = stored(usable.mapInArrow(_bucketed(setup, dimensions, False), columns), "vector-index")
    queries = index.where("is_query").drop("buckets").dropDuplicates(["vec_id"])
    probes = (queries.mapInArrow(_bucketed(setup, dimensions, True), columns)
              .select(F.col("vec_id").alias("query_id"), "vector", F.explode("buckets").alias("bucket")))

    members = index.select("vec_id", "vector", F.explode("buckets").alias("bucket"))
    large = stored(members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
                   .where("blocks > 1"), "large-buckets")
    # a large bucket is dealt out in blocks, and its queries visit them all
    found = stored(_search(
        members.join(large, "bucket", "left")
        .select("vec_id", "vector", "bucket", F.expr("pmod(xxhash64(vec_id), coalesce(blocks, 1))").alias("block")),
        probes.join(large, "bucket", "left")
        .select("query_id", "vector", "bucket",
                F.explode(F.expr("sequence(0L, coalesce(blocks, 1) - 1L)")).alias("block")),
        k, dimensions), "neighbours")

    counts = found.select("query_id", "vec_id").distinct().groupBy("query_id").agg(F.count("*").alias("n"))
    short = stored(queries.join(counts.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
                   .where(f"coalesce(n, 0) < {k}").select("vec_id", "vector"), "short-queries")
    if not short.isEmpty():
        blocks = index.count() // BLOCK_VECTORS + 1
        everywhere = F.explode(F.expr(f"sequence(0L, {blocks} - 1L)"))
        found = found.unionByName(_search(
            index.select("vec_id", "vector", F.lit(0).alias("bucket"),
                         F.expr(f"pmod(xxhash64(vec_id), {blocks})").alias("block")),
            short.select(F.col("vec_id").alias("query_id"), "vector", F.lit(0).alias("bucket"),
                         everywhere.alias("block")), k, dimensions))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _search(members: DataFrame, probes: DataFrame, k: int, dimensions: int) -> DataFrame:
    return (members.groupBy("bucket", "block").cogroup(probes.groupBy("bucket", "block"))
            .applyInArrow(_nearest(k, dimensions), FOUND))
