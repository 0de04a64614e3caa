"""Ranked lexical search, term at a time with limited accumulators.

One pass over the documents keeps how often each holds the searched terms.
Tasks then score their share of the documents.  The terms of an item are taken
rarest first, and every document that holds one gets an accumulator.  Once the
remaining terms together cannot lift a new document to the k-th best score so
far, no more accumulators are opened, and the remaining terms only update those
that exist.  The best of all tasks are merged, so only k rows per item and task
are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opstally.llm.hashing import byte_slices, text_bytes
from opstally.llm.storage import stored

#: Text of the items that are searched in one pass over the documents.
ITEM_CHARACTERS = 4_000_000
FOUND = "item_id long, doc_id long, score long"


def _folding() -> np.ndarray:
    """Each byte as it counts in a term; bytes between terms become spaces."""
    table = np.arange(256, dtype=np.uint8)
    for byte in range(128):
        letter = chr(byte)
        table[byte] = ord(letter.lower()) if letter.isalnum() else 32
    return table


FOLDED = _folding()


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Terms of all texts end to end, and the text that each belongs to.

    A term is a run of ASCII letters and digits and of any characters beyond
    ASCII; A-Z count as a-z.
    """
    data, offsets = text_bytes(texts)
    folded = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(FOLDED[data]))
    lists = pc.ascii_split_whitespace(folded)
    words, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), text.filter(filled).to_numpy().astype(np.int64)


def _count_terms(vocabulary: pa.Array):
    """Per document: number of terms, and the searched ones with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                words, text = terms(part.column("text"))
                term = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy()
                known = term >= 0
                pair, times = np.unique(text[known] * len(vocabulary) + term[known], return_counts=True)
                ends = np.searchsorted(pair, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.bincount(text, minlength=part.num_rows)),
                     pa.ListArray.from_arrays(ends, pa.array((pair % len(vocabulary)).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))],
                    ["doc_id", "n_terms", "terms", "times"])
    return run


@dataclass(frozen=True)
class Items:
    """Searched items: per item the numbers of its terms, rarest first, and repeats."""
    item_ids: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    weights: np.ndarray
    documents: int
    total_terms: int


class _Postings:
    """Score contributions of one batch of documents, by term."""

    def __init__(self, batch: pa.RecordBatch, items: Items):
        counts = batch.column("terms")
        term, times = counts.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
        document = np.repeat(np.arange(batch.num_rows), pc.list_value_length(counts).to_numpy())
        length = 75 + 25 * batch.column("n_terms").to_numpy() * items.documents // items.total_terms
        order = np.argsort(term, kind="stable")
        times, self.document = times[order], document[order]
        self.share = (items.weights[term[order]]
                      * (1_000_000_000 * times // (1000 * times + 12 * length[self.document])))
        self.ends = np.concatenate(([0], np.cumsum(np.bincount(term, minlength=len(items.weights)))))
        self.most = np.zeros(len(items.weights), np.int64)
        held = np.flatnonzero(np.diff(self.ends))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.share, self.ends[held])

    def score(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int, scores: np.ndarray) -> np.ndarray:
        """Add up ``scores`` (zeros, one per document); returns the documents with an accumulator.

        ``least`` is a score that k documents elsewhere reach already.
        """
        bounds = np.append(np.cumsum((self.most[terms] * repeats)[::-1])[::-1], 0)
        alive = None
        for i, (term, times) in enumerate(zip(terms, repeats)):
            part = slice(self.ends[term], self.ends[term + 1])
            document, share = self.document[part], self.share[part] * times
            if alive is None and bounds[i] < least:
                alive = np.flatnonzero(scores)
            if alive is None:
                scores[document] += share
                if len(scores) >= k and bounds[i + 1] < scores.max():
                    least = max(least, int(np.partition(scores, -k)[-k]))
            elif len(document) and len(alive):
                at = np.minimum(np.searchsorted(document, alive), len(document) - 1)
                hit = document[at] == alive
                scores[alive[hit]] += share[at[hit]]
        return np.flatnonzero(scores) if alive is None else alive


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(items.item_ids)
        for batch in batches:
            postings, ids = _Postings(batch, items), batch.column("doc_id").to_numpy()
            for i, (numbers, repeats) in enumerate(zip(items.terms, items.repeats)):
                scores = np.zeros(len(ids), np.int64)
                least = int(best[i][1][-1]) if len(best[i][0]) == k else 0
                found = postings.score(numbers, repeats, k, least, scores)
                found = found[scores[found] >= max(least, 1)]
                if len(found):
                    best[i] = _best(np.concatenate((best[i][0], ids[found])),
                                    np.concatenate((best[i][1], scores[found])), k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(items.item_ids, [len(b[0]) for b in best])),
             *(pa.array(np.concatenate([none, *(b[side] for b in best)])) for side in (0, 1))],
            ["item_id", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, item_ids: np.ndarray, texts: pa.Array, k: int) -> DataFrame | None:
    """The k best documents of some items; None if no document holds any of their terms."""
    words, item = terms(texts)
    vocabulary = pc.unique(words)
    if not len(vocabulary):
        return None
    index = stored(docs.mapInArrow(_count_terms(vocabulary),
                                   "doc_id long, n_terms long, terms array<int>, times array<int>"), "term-counts")
    size = index.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("terms")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    if not holders.any():
        return None
    weights = np.floor(1000 * np.log((2 * size["documents"] + 2) / (2 * holders + 1))).astype(np.int64)
    number = pc.index_in(words, value_set=vocabulary).to_numpy()
    lists, repeats = [], []
    for i in range(len(item_ids)):
        own, times = np.unique(number[item == i], return_counts=True)
        rarest = np.argsort(holders[own], kind="stable")
        rarest = rarest[holders[own[rarest]] > 0]
        lists.append(own[rarest])
        repeats.append(times[rarest])
    shared = docs.sparkSession.sparkContext.broadcast(
        Items(item_ids, lists, repeats, weights, size["documents"], size["terms"]))
    return index.mapInArrow(_search(shared, k), FOUND)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each item (item_id, text) best.

    A document's score adds, for every term of the item with its repeats, the
    term's weight (high for rare terms) times a share that grows with the
    term's count in the document and falls with the document's length.  All
    scores are whole numbers.  Returns item_id, rank (from 1), doc_id and
    score; ties go to the smaller doc_id, and documents that hold none of the
    terms, or only terms without weight, are left out.

    Null and empty texts have no terms; an item without terms has no rows.
    Rows without doc_id or item_id take no part.  Rows that repeat a doc_id are
    ranked one by one; of rows that repeat an item_id the greatest text counts.
    Items are searched in blocks of bounded size, so there may be any number.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    items = stored(items.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL")
                   .groupBy("item_id").agg(F.max("text").alias("text")), "items")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARACTERS + 1
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        part = _search_block(docs, rows.column("item_id").to_numpy(),
                             rows.column("text").combine_chunks(), k)
        if part is not None:
            found = found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
