"""Hard negatives for contrastive training, found through segment summaries.

A vector is cut into segments, and each segment's mean and deviation is stored.
The inner product of two segments lies around the product of their means, off
by no more than the product of their deviations (both times the length), so
summaries bound the inner product of whole vectors.  Rows whose bounds miss the
wanted range are dropped at a few long segments, then at shorter ones, and only
the rest is multiplied out exactly.

Anchors are searched in blocks of bounded size; every task compares a block
with its share of the vectors and reports only the best rows of each search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opstally.llm.storage import stored

#: Segments per vector, coarse to fine.
SEGMENTS = (4, 16)
#: Anchors that are searched in one pass over the vectors.
ANCHORS_PER_PASS = 10_000
ROWS = 5000
SUMMARISED = ("vec_id long, is_anchor boolean, label long, vector array<long>, "
              "means array<double>, deviations array<double>")
LOWEST, HIGHEST = -2**63, 2**63 - 1


def summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of all segments, each times the root of its length.

    So scaled, a product of two means (deviations) needs no further factor.
    """
    means, deviations = [], []
    for segments in SEGMENTS:
        width = -(-vectors.shape[1] // segments)
        padded = np.zeros((len(vectors), segments * width))
        padded[:, :vectors.shape[1]] = vectors
        parts = padded.reshape(len(vectors), segments, width)
        means.append(parts.mean(axis=2) * np.sqrt(width))
        deviations.append(parts.std(axis=2) * np.sqrt(width))
    return np.hstack(means), np.hstack(deviations)


def _matrix(column: pa.Array, rows: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind, copy=False).reshape(rows, -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(matrix.ravel()))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            means, deviations = summaries(_matrix(batch.column("vector"), batch.num_rows, np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(means), _lists(deviations)],
                                             [*batch.schema.names, "means", "deviations"])


class Block:
    """Some vectors with their summaries."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        if isinstance(rows, pa.Table):
            rows = rows.combine_chunks().to_batches()[0]
        n = rows.num_rows
        self.ids, self.labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        self.vectors = _matrix(rows.column("vector"), n, np.int64)
        self.means = _matrix(rows.column("means"), n, np.float64)
        self.deviations = _matrix(rows.column("deviations"), n, np.float64)

    def within(self, rows: np.ndarray, other: Block, i: int, lowest: int, highest: int) -> np.ndarray:
        """Those of ``rows`` whose inner product with row i of ``other`` may lie in the range."""
        first = 0
        for segments in SEGMENTS:
            level = slice(first, first + segments)
            first += segments
            middle = self.means[rows, level] @ other.means[i, level]
            spread = self.deviations[rows, level] @ other.deviations[i, level]
            spread += 1 + 1e-9 * (np.abs(middle) + spread)  # rounding
            rows = rows[(middle + spread >= lowest) & (middle - spread <= highest)]
        return rows


@dataclass(frozen=True)
class Searches:
    """Ranges of scores to search for each anchor of a block.

    ``of_anchor`` holds the numbers of an anchor's searches; each wants the
    best ``k`` rows with a score from ``lowest`` to ``highest``.
    """
    anchors: Block
    same_label: bool
    k: int
    of_anchor: list[np.ndarray]
    lowest: np.ndarray
    highest: np.ndarray


def _run_searches(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        anchors, k, lowest = wanted.anchors, wanted.k, wanted.lowest.copy()
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(lowest)
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS):
                block = Block(batch.slice(lo, ROWS))
                for i, searches in enumerate(wanted.of_anchor):
                    if not len(searches):
                        continue
                    rows = np.flatnonzero(((block.labels == anchors.labels[i]) == wanted.same_label)
                                          & (block.ids != anchors.ids[i]))
                    rows = block.within(rows, anchors, i, lowest[searches].min(), wanted.highest[searches].max())
                    scores = block.vectors[rows] @ anchors.vectors[i]
                    for search in searches:
                        fits = (scores >= lowest[search]) & (scores <= wanted.highest[search])
                        if fits.any():
                            ids = np.concatenate((best[search][0], block.ids[rows[fits]]))
                            found = np.concatenate((best[search][1], scores[fits]))
                            order = np.lexsort((ids, -found))[:k]
                            best[search] = ids[order], found[order]
                            if len(order) == k:
                                lowest[search] = found[order[-1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b[0]) for b in best])),
             *(pa.array(np.concatenate([none, *(b[side] for b in best)])) for side in (0, 1))],
            ["search", "vec_id", "score"])
    return run


def _best_rows(vectors: DataFrame, searches: Searches) -> DataFrame:
    """search, rank, vec_id and score of the best rows of every search."""
    shared = vectors.sparkSession.sparkContext.broadcast(searches)
    found = vectors.mapInArrow(_run_searches(shared), "search long, vec_id long, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= searches.k)


def _mine_block(vectors: DataFrame, anchors: Block, positives: int, negatives: int,
                band: tuple[int, int]) -> DataFrame:
    n = len(anchors.ids)
    near = _best_rows(vectors, Searches(anchors, True, positives, list(np.arange(n)[:, None]),
                                        np.full(n, LOWEST), np.full(n, HIGHEST)))
    near = near.select("search", "rank", "vec_id", "score").orderBy("search", "rank").toArrow()
    owner, positive, score = (near.column(c).to_numpy() for c in ("search", "vec_id", "score"))
    lowest, highest = -(-band[0] * score // 100), band[1] * score // 100
    ends = np.searchsorted(owner, np.arange(n + 1))
    far = _best_rows(vectors, Searches(anchors, False, negatives,
                                       [np.arange(a, b) for a, b in zip(ends[:-1], ends[1:])], lowest, highest))
    pairs = vectors.sparkSession.createDataFrame(
        pa.table({"search": np.arange(len(owner)), "anchor_id": anchors.ids[owner], "positive_id": positive,
                  "positive_score": score}))
    return far.join(F.broadcast(pairs), "search").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Rows of another label that score close to, but below, an anchor's positives.

    ``vectors`` has vec_id, embedding and label.  Components are multiplied by
    ``scale`` and rounded down, so scores (inner products with the anchor) are
    whole numbers.  An anchor's positives are its ``positives`` best other rows
    of the same label.  For each of them the ``negatives`` best rows of other
    labels are returned whose score is from ``band[0]`` to ``band[1]`` percent
    of the positive's: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Higher scores come first, ties go to
    the smaller vec_id.  A positive without such rows is absent.

    Rows without vec_id or label take no part, nor do vectors that are null or
    empty, hold a null or non-finite number, differ in length from most, or
    hold numbers so large that scores would not fit 64 bits.  Of rows that
    repeat a vec_id the one with the greatest label and vector counts.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    usable = (vectors.withColumn("__anchor", F.coalesce(is_anchor, F.lit(False)))
              .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                      F.col("embedding").cast("array<double>"), F.col("__anchor").alias("is_anchor"))
              .where(f"vec_id IS NOT NULL AND label IS NOT NULL AND {finite} AND size(embedding) > 0"))
    common = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    empty = vectors.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if common is None:
        return empty
    largest = int((2**56 / common["d"]) ** 0.5)
    whole = (usable.where(F.size("embedding") == common["d"])
             .where(f"forall(embedding, x -> abs({scale} * x) < {largest})")
             .select("vec_id", "is_anchor", "label",
                     F.expr(f"transform(embedding, x -> floor({scale} * x))").alias("vector"))
             .groupBy("vec_id").agg(F.max("is_anchor").alias("is_anchor"),
                                   F.max(F.struct("label", "vector")).alias("row")))
    table = stored(whole.select("vec_id", "is_anchor", "row.label", "row.vector")
                   .mapInArrow(_summarise, SUMMARISED), "summaries")
    anchors = table.where("is_anchor")
    passes = anchors.count() // ANCHORS_PER_PASS + 1
    mined = empty
    for i in range(passes):
        rows = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).orderBy("vec_id").toArrow()
        if rows.num_rows:
            mined = mined.unionByName(_mine_block(table, Block(rows), positives, negatives, band))
    return mined
