"""Exact duplicates against a history of texts seen before.

The history holds the SHA-256 digest of every distinct text.  Its parts carry a
minimal perfect hash each: every digest has a slot of its own, no slot is
empty, and the slot holds the whole digest, the document that stays for it and
the number of copies.  New texts are grouped first, so a text with millions of
copies is looked up once.  A lookup compares the whole digest in the slot:
members join their slot's group, all others form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opstally.llm.hashing import mix
from opstally.llm.storage import stored

DIGESTS_PER_PART = 100_000
GROUPS = "digest binary, keep_id long, group_size long"
HISTORY = "part int, parts int, levels array<int>, bits binary, digests binary, keep_ids array<long>, sizes array<long>"


def _halves(digests: np.ndarray) -> np.ndarray:
    return digests.reshape(-1, 32)[:, :16].copy().view(np.uint64)


def _places(halves: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(halves[:, 0] + mix(halves[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> list[np.ndarray]:
    """Bit tables that give each of the distinct digests a place of its own.

    A level marks the places that exactly one digest falls on; the others go on
    to the next level.  A digest's slot is the number of marks before its own.
    """
    rest, tables = _halves(digests), []
    while len(rest):
        at = _places(rest, len(tables), 2 * len(rest))
        alone = np.bincount(at, minlength=2 * len(rest)) == 1
        tables.append(alone)
        rest = rest[~alone[at]]
    return tables


def slots(tables: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """Slot of each digest; one that was not hashed gets any slot or -1."""
    halves = _halves(digests)
    found, open_rows, before = np.full(len(halves), -1), np.arange(len(halves)), 0
    for level, table in enumerate(tables):
        at = _places(halves[open_rows], level, len(table))
        marked = table[at]
        found[open_rows[marked]] = before + np.cumsum(table)[at[marked]] - 1
        before += int(table.sum())
        open_rows = open_rows[~marked]
    return found


def _bytes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)


def _pack(rows: pa.Table) -> pa.Table:
    """One part of the history from its groups."""
    digests = _bytes(rows.column("digest"))
    tables = perfect_hash(digests)
    order = np.argsort(slots(tables, digests))
    return pa.table({
        "part": rows.column("part")[:1], "parts": rows.column("parts")[:1],
        "levels": [[len(t) for t in tables]],
        "bits": [np.packbits(np.concatenate(tables)).tobytes()],
        "digests": [digests.reshape(-1, 32)[order].tobytes()],
        "keep_ids": [rows.column("keep_id").take(pa.array(order)).to_pylist()],
        "sizes": [rows.column("group_size").take(pa.array(order)).to_pylist()]},
        schema=pa.schema([("part", pa.int32()), ("parts", pa.int32()), ("levels", pa.list_(pa.int32())),
                          ("bits", pa.binary()), ("digests", pa.binary()),
                          ("keep_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]))


def _groups(digests: np.ndarray, keep_ids: pa.Array, sizes: np.ndarray) -> pa.Table:
    rows = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(32), len(sizes), [None, pa.py_buffer(np.ascontiguousarray(digests))])
    return pa.table({"digest": rows.cast(pa.binary()), "keep_id": keep_ids, "group_size": sizes})


def _merge(new: pa.Table, history: pa.Table) -> pa.Table:
    """The groups of one part after the new ones have been looked up."""
    new = new.select(["digest", "keep_id", "group_size"])
    if not history.num_rows:
        return new
    part = history.to_pylist()[0]
    old = np.frombuffer(part["digests"], np.uint8).reshape(-1, 32)
    keep, sizes = np.array(part["keep_ids"], object), np.array(part["sizes"], np.int64)
    if new.num_rows:
        ends = np.cumsum(part["levels"])
        bits = np.unpackbits(np.frombuffer(part["bits"], np.uint8))[:ends[-1]].astype(bool)
        digests = _bytes(new.column("digest"))
        slot = slots(np.split(bits, ends[:-1]), digests)
        member = (slot >= 0) & (old[slot] == digests.reshape(-1, 32)).all(axis=1)
        hit = slot[member]
        sizes[hit] += new.column("group_size").filter(pa.array(member)).to_numpy()
        later = new.column("keep_id").filter(pa.array(member)).to_pylist()
        keep[hit] = [a if b is None or (a is not None and a > b) else b for a, b in zip(keep[hit], later)]
        new = new.filter(pa.array(~member))
    return pa.concat_tables([_groups(old, pa.array(keep, pa.int64()), sizes), new])


def text_groups(digests: DataFrame) -> DataFrame:
    """Distinct digests of (doc_id, digest) with their largest doc_id and number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def build_history(groups: DataFrame, parts: int) -> DataFrame:
    """Index groups (digest, keep_id, group_size) for lookups, in ``parts`` parts.

    The result is a table like any other: store it and read it in a later run.
    """
    return (groups.withColumn("parts", F.lit(parts)).withColumn("part", _part(parts))
            .groupBy("part").applyInArrow(_pack, HISTORY))


def history_groups(history: DataFrame) -> DataFrame:
    """The groups in a history's slots."""
    return history.select(F.expr(
        "inline(transform(sequence(0, size(sizes) - 1), i -> struct("
        "substring(digests, 32 * i + 1, 32) AS digest, keep_ids[i] AS keep_id, sizes[i] AS group_size)))"))


def merge_history(history: DataFrame, groups: DataFrame) -> DataFrame:
    """All groups of a history and of new texts, each distinct text once.

    A history laid out for far fewer texts than come in is dealt anew first.
    """
    parts = history.agg(F.max("parts")).first()[0]
    if parts is None:
        return groups
    needed = groups.count() // DIGESTS_PER_PART + 1
    if needed > 4 * parts:
        history, parts = stored(build_history(history_groups(history), needed), "text-history"), needed
    return (groups.withColumn("part", _part(parts)).groupBy("part")
            .cogroup(history.groupBy("part")).applyInArrow(_merge, GROUPS))


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int")


def exact_duplicates(docs: DataFrame, seen_before: Column) -> DataFrame:
    """Find documents (doc_id, text) with identical texts; the largest doc_id stays.

    The texts of rows with ``seen_before`` form the history that all others are
    looked up in.  Returns one row per row of ``docs``: doc_id, keep_id,
    group_size, kept and text_sha256 (hex).  Which rows were seen before does
    not change the result.

    A null text counts as empty, and all empty texts are equal.  Rows without
    doc_id are counted and stay only where no copy has a doc_id; rows that
    repeat the largest doc_id of their text all stay.
    """
    rows = stored(docs.select(
        F.col("doc_id").cast("long"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        F.coalesce(seen_before, F.lit(False)).alias("seen")), "text-digests")
    old = stored(text_groups(rows.where("seen")), "text-groups")
    new = stored(text_groups(rows.where("NOT seen")), "text-groups")
    parts = max(old.count(), new.count()) // DIGESTS_PER_PART + 1
    history = stored(build_history(old, parts), "text-history")
    repeated = merge_history(history, new).where("group_size > 1")
    return (rows.join(repeated, "digest", "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
