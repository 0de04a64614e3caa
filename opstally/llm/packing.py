"""Best-fit packing of documents into training sequences, with conflicts.

Documents longer than a sequence are cut into full sequences and a rest.  The
rests are dealt at random to groups, and each group packs its share from long
to short: each piece goes to the open sequence with the tightest fit among
those without a conflict, or opens a new one.  Open sequences are kept in order
of their free space and have bitmaps of the sources and duplicate clusters in
them, so the search starts at the first that is large enough and goes on until
one is compatible.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opstally.llm.storage import stored

GROUP_PIECES = 20_000
SEARCH_WIDTH = 64
PIECE = "struct<doc_id:long,start:long,length:long>"


def _bits(labels: list) -> tuple[list[tuple[int, np.uint64] | None], int]:
    """Row and bit of each label in the bitmaps, and the number of rows.

    None for a label that no other piece has.
    """
    counts = Counter(labels)
    places: dict = {}
    used = [None if pd.isna(label) or counts[label] == 1 else places.setdefault(label, len(places))
            for label in labels]
    return [None if n is None else (n // 64, np.uint64(1 << n % 64)) for n in used], len(places) // 64 + 1


def pack(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[list[int]]:
    """Indices of the pieces in each sequence; no two share a source or cluster."""
    kinds = []
    for labels in (sources, clusters):
        bits, rows = _bits(labels)
        kinds.append((bits, np.zeros((rows, len(lengths)), np.uint64)))
    packed: list[list[int]] = []
    n = len(lengths) + 1
    # open sequences ordered by free space, then age: free * n + number
    ordered = np.zeros(n, np.int64)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        wanted = [(maps[bits[i][0]], bits[i][1]) for bits, maps in kinds if bits[i]]
        opened = len(packed)
        at, chosen, width = int(np.searchsorted(ordered[:opened], lengths[i] * n)), None, SEARCH_WIDTH
        while at < opened and chosen is None:  # on to the next larger ones until one has no conflict
            numbers = ordered[at:min(at + width, opened)] % n
            compatible = np.ones(len(numbers), bool)
            for held, bit in wanted:
                compatible &= (held[numbers] & bit) == 0
            first = int(compatible.argmax())
            if compatible[first]:
                chosen = int(numbers[first])
                at += first
            else:
                at, width = at + width, width * 4
        if chosen is None:
            chosen, at, free = opened, opened, capacity
            packed.append([])
        else:
            free = int(ordered[at]) // n
        packed[chosen].append(i)
        moved = (free - lengths[i]) * n + chosen
        to = int(np.searchsorted(ordered[:at], moved))
        ordered[to + 1:at + 1] = ordered[to:at].copy()
        ordered[to] = moved
        for held, bit in wanted:
            held[chosen] |= bit
    return packed


def _pack_group(capacity: int):
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        lengths = pieces["length"].tolist()
        columns = list(zip(pieces["doc_id"].tolist(), pieces["start"].tolist(), lengths))
        packed = pack(lengths, pieces["source"].tolist(), pieces["cluster"].tolist(), capacity)
        return pd.DataFrame({
            "sequence_id": [f"{key[0]}-{n}" for n in range(len(packed))],
            "pieces": [[dict(zip(("doc_id", "start", "length"), columns[i])) for i in s] for s in packed]})
    return run


def pack_documents(docs: DataFrame, length: Column, source: Column, cluster: Column,
                   capacity: int = 4096) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``capacity`` tokens.

    ``length`` counts a document's tokens, ``source`` and ``cluster`` name what
    never meets in one sequence.  Returns sequence_id, doc_ids, pieces
    (doc_id, start and length in tokens) and used.

    Every token of every document is in exactly one piece.  Documents of null
    or no length have nothing to pack.  Null sources and clusters conflict with
    nothing.  A frequent source or cluster takes a sequence for each of its
    documents, even if these stay partly empty; pass a null ``source`` where
    full sequences matter more.  Rows that repeat a doc_id, or lack one, are
    documents of their own, and every sequence_id is unique.
    """
    sized = stored(docs.select(F.monotonically_increasing_id().alias("row"),
                               F.col("doc_id").cast("long"), length.cast("long").alias("n"),
                               source.cast("string").alias("source"), cluster.cast("string").alias("cluster"))
                   .where("n > 0"), "document-sizes")
    full = (sized.where(f"n >= {capacity}")
            .select("row", "doc_id", F.explode(F.expr(f"sequence(0L, n div {capacity} - 1)")).alias("k"))
            .select(F.format_string("%d+%d", "row", "k").alias("sequence_id"),
                    F.array(F.struct("doc_id", (F.col("k") * capacity).alias("start"),
                                     F.lit(capacity).cast("long").alias("length"))).cast(f"array<{PIECE}>")
                    .alias("pieces")))
    rests = (sized.withColumn("length", F.col("n") % capacity).where("length > 0")
             .withColumn("start", F.col("n") - F.col("length")))
    groups = rests.count() // GROUP_PIECES + 1
    packed = (rests.withColumn("group", F.expr(f"pmod(xxhash64(doc_id, n, cluster), {groups})"))
              .select("group", "doc_id", "start", "length", "source", "cluster").groupBy("group")
              .applyInPandas(_pack_group(capacity), f"sequence_id string, pieces array<{PIECE}>"))
    return full.unionByName(packed).select(
        "sequence_id", F.col("pieces.doc_id").alias("doc_ids"), "pieces",
        F.expr("aggregate(pieces, 0L, (total, p) -> total + p.length)").alias("used"))
