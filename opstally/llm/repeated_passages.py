"""Removal of repeated passages: word windows seen before are cut out.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  Spark
deals the hashes to buckets by value; each bucket finds the hashes that occur
more than once and reports every occurrence but the earliest.  Occurrences
then return to their document, where overlapping windows merge into maximal
removal intervals.

Hashes travel in blocks, one per bucket and slice of documents, as a row for
each window would cost several times the space.  A slice reports a hash that it
holds many times only once (its other occurrences are repeats already), so a
passage common to most documents never gathers in one bucket.

A start is one number: a hash of the whole text above the index of the word, so
that different texts may share a doc_id.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opstally.llm.hashing import byte_slices, mix, window_hashes, word_hashes
from opstally.llm.storage import stored

BUCKET_WINDOWS = 1_000_000
SLICE_BYTES = 4_000_000
TEXT_SHIFT = 32
BLOCK_SCHEMA = "bucket long, hashes binary, ids binary, starts binary"


def _planes(values: np.ndarray) -> bytes:
    """The numbers byte by byte, so that mostly small ones compress."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _numbers(planes: bytes, dtype) -> np.ndarray:
    columns = np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(columns.T).view(dtype).ravel()


def _pack(ids: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes]:
    """Steps from one occurrence to the next; a new document starts from 0."""
    id_steps, start_steps = np.diff(ids, prepend=0), np.diff(starts, prepend=0)
    new = id_steps != 0
    start_steps[new] = starts[new]
    return _planes(id_steps), _planes(start_steps)


def _unpack(id_planes: bytes, start_planes: bytes) -> tuple[np.ndarray, np.ndarray]:
    id_steps, start_steps = _numbers(id_planes, np.int64), _numbers(start_planes, np.int64)
    total = np.cumsum(start_steps)
    new = id_steps != 0
    if len(new):
        new[0] = True
    first = np.flatnonzero(new)
    before = (total[first] - start_steps[first])[np.cumsum(new) - 1]
    return np.cumsum(id_steps), total - before


def _later(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices of all occurrences of a hash but its earliest, in document order."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    again = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    again = again[np.lexsort((starts[again], ids[again], hashes[again]))]
    new = np.ones(len(again), bool)
    new[1:] = hashes[again][1:] != hashes[again][:-1]
    earliest = again[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = again[(ids[again] != ids[earliest]) | (starts[again] != starts[earliest])]
    return later[np.lexsort((starts[later], ids[later]))]


def _blocks(window: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                hashes, text, starts = window_hashes(*word_hashes(part.column("text")), window)
                if not len(hashes):
                    continue
                ids = part.column("doc_id").to_numpy()[text]
                starts += part.column("text_key").to_numpy()[text] << TEXT_SHIFT
                later = _later(hashes, ids, starts)
                first = np.ones(len(hashes), bool)
                first[later] = False
                rows = []
                if len(later):  # known repeats travel without hashes
                    rows.append((int(hashes[0] % np.uint64(buckets)), None,
                                 *_pack(ids[later], starts[later])))
                hashes, ids, starts = hashes[first], ids[first], starts[first]
                bucket = (hashes % np.uint64(buckets)).astype(np.int64)
                rows += [(key, hashes[at].tobytes(), *_pack(ids[at], starts[at])) for key, at in _parts(bucket)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                    ["bucket", "hashes", "ids", "starts"])
    return run


def _parts(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the places where it stands."""
    order = np.argsort(keys, kind="stable")
    edges = np.flatnonzero(np.diff(keys[order], prepend=-1, append=-1))
    for lo, hi in itertools.pairwise(edges):
        yield int(keys[order[lo]]), order[lo:hi]


def _repeats(buckets: int):
    """Occurrences to remove in one bucket, in blocks of documents."""
    def run(table: pa.Table) -> pa.Table:
        known, fresh = [], []
        for hashes, ids, starts in zip(*(table.column(c).to_pylist() for c in ("hashes", "ids", "starts"))):
            row = _unpack(ids, starts)
            if hashes is None:
                known.append(row)
            else:
                fresh.append((np.frombuffer(hashes, np.uint64), *row))
        if fresh:
            hashes, ids, starts = map(np.concatenate, zip(*fresh))
            later = _later(hashes, ids, starts)
            known.append((ids[later], starts[later]))
        ids, starts = map(np.concatenate, zip(*known))
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        group = (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        rows = [(key, *_pack(ids[at], starts[at])) for key, at in _parts(group)]
        return pa.Table.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in
                                     enumerate((pa.int64(), pa.binary(), pa.binary()))],
                                    ["documents", "ids", "starts"])
    return run


def _by_document(table: pa.Table) -> pa.Table:
    """First word of every window to remove, a list for each text."""
    rows = [_unpack(*row) for row in zip(table.column("ids").to_pylist(), table.column("starts").to_pylist())]
    ids, starts = map(np.concatenate, zip(*rows))
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    keys = starts >> TEXT_SHIFT
    edges = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]))))
    words = (starts - (keys << TEXT_SHIFT)).astype(np.int32)
    return pa.table({"doc_id": ids[edges], "__text_key": keys[edges], "__starts": pa.ListArray.from_arrays(
        np.append(edges, len(ids)).astype(np.int32), pa.array(words))})


def _cut(window: int, keep_layout: bool, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                texts, counts, removed = [], [], []
                for text, starts in zip(part.column("text"), part.column("__starts")):
                    text = text.as_py()
                    words = (text or "").encode().split()
                    counts.append(len(words))
                    gone = 0
                    if starts.is_valid and len(starts):
                        at = np.unique(starts.values.to_numpy())
                        steps = np.zeros(len(words) + 1, np.int64)
                        steps[at] += 1
                        steps[at + window] -= 1
                        keep = np.cumsum(steps)[:-1] == 0
                        gone = len(words) - int(np.count_nonzero(keep))
                        words = itertools.compress(words, keep.tolist())
                    removed.append(gone)
                    texts.append(text if keep_layout and not gone else b" ".join(words).decode())
                new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()),
                       "n_removed": pa.array(removed, pa.int64())}
                yield pa.RecordBatch.from_arrays(
                    [new[c] if c in new else part.column(c) for c in columns], columns)
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20, keep_layout: bool = False) -> DataFrame:
    """Remove every word covered by a word window that also starts earlier.

    Earlier means in a document of smaller doc_id, or at an earlier word of the
    same document.  Windows are judged on the texts as given.  Returns ``docs``
    with ``text`` replaced by the kept words, joined by one space, and the long
    columns n_words (before) and n_removed, which replace columns of the same
    name.  With ``keep_layout`` a text that loses nothing stays as it was,
    white space and null included.

    Words are runs of non-white-space, compared exactly.  Null and empty texts
    have none.  Rows without doc_id are compared with nothing and lose nothing.
    Rows that repeat a doc_id and text are one document and get one result.
    Different texts of one doc_id are documents of their own, in an order that
    depends on the texts alone.
    """
    docs = docs.drop("n_words", "n_removed").withColumn("doc_id", F.col("doc_id").cast("long"))
    keyed = docs.withColumn("__text_key", F.abs(F.hash("text").cast("long")) % 2**31)
    texts = keyed.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.col("__text_key").alias("text_key"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // 6 // BUCKET_WINDOWS + 1  # about six bytes a word
    repeats = (texts.mapInArrow(_blocks(window, buckets), BLOCK_SCHEMA)
               .groupBy("bucket").applyInArrow(_repeats(buckets), "documents long, ids binary, starts binary"))
    by_document = stored(
        repeats.groupBy("documents").applyInArrow(
            _by_document, "doc_id long, __text_key long, __starts array<int>"), "repeated-windows")
    schema = T.StructType(docs.schema.fields + [T.StructField("n_words", T.LongType()),
                                                T.StructField("n_removed", T.LongType())])
    return (keyed.join(by_document, ["doc_id", "__text_key"], "left")
            .mapInArrow(_cut(window, keep_layout, schema.fieldNames()), schema))
