"""Near-duplicate documents: SuperMinHash, banding, verification, union-find.

A document's set holds its distinct word shingles.  Documents whose sets are
equal form one class, and only the class's first document goes on.  Bands of
the SuperMinHash signature put similar sets into common buckets.  Each bucket
member is checked against the bucket's first member on the full sets, which
joins most groups with one check per member.  What remains open are members of
different components in one bucket; these are found by the rare shingles that
any sufficiently similar pair must share, so a bucket of thousands of loosely
related texts does not cause all its pairs to be checked and none is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opstally.llm.components import connected_components
from opstally.llm.hashing import byte_slices, mix, window_hashes, word_hashes
from opstally.llm.storage import stored
from opstally.llm.superminhash import band_keys, signatures

SIGNATURE = 96
BAND_ROWS = 4
SKETCH_WORDS = 32


def _distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ordered by text and hash."""
    words, first = word_hashes(texts, fold_case=True)
    hashes, text, _ = window_hashes(words, first, size, whole_if_short=True)
    by_hash = np.argsort(hashes)
    hashes, text = hashes[by_hash], text[by_hash].astype(np.uint16)
    by_text = np.argsort(text, kind="stable")
    hashes, text = hashes[by_text], text[by_text]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new].astype(np.int64)


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                hashes, text = _distinct_shingles(part.column("text"), size)
                n = part.num_rows
                bounds = np.searchsorted(text, np.arange(n + 1))
                digests = []
                for salt in (1, 2):
                    sums = np.concatenate(([0], np.cumsum(mix(hashes + np.uint64(salt))))).astype(np.uint64)
                    digests.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
                bands = band_keys(signatures(hashes, text, n, SIGNATURE), BAND_ROWS)
                offsets = np.arange(n + 1, dtype=np.int32) * bands.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), *map(pa.array, digests),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "d1", "d2", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                hashes, text = _distinct_shingles(part.column("text"), size)
                bounds = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes.view(np.int64)))],
                    ["doc_id", "shingles"])
    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("sa", "sb"):
                column = batch.column(name)
                sides.append((column.offsets.to_numpy(), column.values.to_numpy()))
            (oa, va), (ob, vb) = sides
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = va[oa[i]:oa[i + 1]], vb[ob[i]:ob[i + 1]]
                both = np.concatenate((x, y))
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = 100 * common >= percent * (len(both) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    sided = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
             .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
             .where(100 * F.least(F.size("sa"), F.size("sb"))
                    >= percent * F.greatest(F.size("sa"), F.size("sb"))))
    return sided.select("a", "b", "sa", "sb").mapInArrow(_similar(percent), "a long, b long")


def _rare_shingles(percent: int):
    """Per set: the shingles that a similar set must share one of, and a sketch.

    With shingles ordered from rare to common, a set of n shares one of the
    first n - ceil(percent * n / 100) + 1 with any set that is similar enough.
    ``own`` counts the shingles that no other set has; they come first in that
    order.  Each of the others flips one bit of the sketch, so two sketches
    differ in at most as many bits as the sets differ in shingles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("n").to_numpy().astype(np.int64)
            shared = batch.column("shared")
            items = shared.flatten()
            df, shingle = (items.field(name).to_numpy() for name in ("df", "shingle"))
            counts = np.diff(shared.offsets.to_numpy()).astype(np.int64)
            text = np.repeat(np.arange(len(counts)), counts)
            order = np.lexsort((shingle, df, text))
            rank = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            own = size - counts
            prefix = size - -(-percent * size // 100) + 1 - own
            use = rank < prefix[text]
            bits = SKETCH_WORDS * 64
            odd = np.bincount(text * bits + shingle % bits, minlength=len(counts) * bits) % 2 == 1
            sketch = np.packbits(odd.reshape(-1, bits), axis=1).view(np.int64)
            text, shingle = text[use], shingle[order][use]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), batch.column("component").take(pa.array(text)),
                 pa.array(size[text]), pa.array(own[text]), pa.array(shingle),
                 *(pa.array(sketch[text, w]) for w in range(SKETCH_WORDS))],
                ["doc_id", "component", "n", "own", "shingle", *(f"s{w}" for w in range(SKETCH_WORDS))])
    return run


def _open_pairs(members: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components in mixed buckets that may still be similar.

    Besides sharing a rare shingle, the sets may differ in no more than
    (100 - percent) / (100 + percent) of their summed sizes.  They differ at
    least in their own shingles and in one more for each bit of their sketches.
    """
    labelled = (members.join(components.withColumnRenamed("node", "member"), "member", "left")
                .withColumn("component", F.coalesce("component", "member")))
    mixed = (labelled.groupBy("key")
             .agg(F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("n > 2 AND lo <> hi").select("key"))
    unsettled = (labelled.join(mixed, "key").groupBy(F.col("member").alias("doc_id"))
                 .agg(F.min("component").alias("component")))
    shingles = (sets.join(unsettled, "doc_id")
                .select("doc_id", "component", F.size("shingles").alias("n"),
                        F.explode("shingles").alias("shingle")))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    shared = (shingles.join(common, "shingle").groupBy("doc_id", "component", "n")
              .agg(F.collect_list(F.struct("df", "shingle")).alias("shared")))
    words = [f"s{w}" for w in range(SKETCH_WORDS)]
    rare = shared.mapInArrow(
        _rare_shingles(percent), "doc_id long, component long, n long, own long, shingle long, "
        + ", ".join(f"{w} long" for w in words))
    a, b = rare.alias("a"), rare.alias("b")
    apart = " + ".join(["a.own + b.own", *(f"bit_count(a.{w} ^ b.{w})" for w in words)])
    return (a.join(b, F.expr(
        f"a.shingle = b.shingle AND a.doc_id < b.doc_id AND a.component <> b.component "
        f"AND {100 + percent} * ({apart}) <= {100 - percent} * (a.n + b.n)"))
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``.

    Words are runs of non-white-space with A-Z lower-cased; a text with fewer
    than ``shingle_words`` words has one shingle, all its words.  Returns one
    row per row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, n_shingles, component_id (least doc_id linked to it directly or
    through others) and kept (doc_id = component_id).

    Null, empty and blank texts have no shingles and stand alone.  Rows that
    repeat a doc_id count as one document.  Rows without doc_id are compared
    with nothing and have a null component_id and kept = true.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = stored(docs.mapInArrow(
        _profiles(shingle_words),
        "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>"), "shingle-profiles")
    compared = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(compared.groupBy("d1", "d2").agg(
        F.min(F.struct("doc_id", "bands")).alias("first"), F.count("*").alias("copies"))
        .select("d1", "d2", "copies", F.col("first.doc_id").alias("member"), "first.bands"), "set-classes")

    banded = classes.select("member", F.explode("bands").alias("key"))
    buckets = (banded.groupBy("key").agg(F.min("member").alias("leader"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    members = stored(banded.join(buckets, "key"), "band-members")
    pairs = members.where("member <> leader").select(F.col("leader").alias("a"),
                                                     F.col("member").alias("b")).distinct()
    candidates = members.select(F.col("member").alias("doc_id")).distinct()
    sets = stored(docs.join(candidates, "doc_id", "left_semi")
                  .mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>"), "shingle-sets")
    links = stored(_verified(pairs, sets, percent), "links")
    components = stored(connected_components(links), "components")
    rest = stored(_verified(_open_pairs(members, sets, components, percent), sets, percent), "links")
    components = connected_components(links.unionByName(rest))

    copies = classes.where("copies > 1").select("d1", "d2", F.col("member").alias("first"))
    return (profiles.join(copies, ["d1", "d2"], "left")
            .withColumn("node", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")))
            .join(components, "node", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
