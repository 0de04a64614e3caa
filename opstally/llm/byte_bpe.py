"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

Spark deals the texts out.  Each task splits its texts into pieces and encodes
the distinct new ones together: a table of (piece, position, token) rows joins
the table of mergeable pairs, and every round contracts each piece's leftmost
pair of lowest rank until none is left.  Decoding joins the tokens with their
bytes and aggregates them in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opstally.llm.hashing import byte_slices
from opstally.llm.token_counts import merged_symbols

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
CACHED_PIECES = 500_000
QUERY_PIECES = 30_000
SLICE_BYTES = 4_000_000
#: The recursion keeps the rows of every round, about n * n / 2 for n bytes;
#: longer pieces are merged through a heap instead.  Must stay below 512.
LONG_PIECE = 500

# ``place`` is piece * 512 + position, so that a round sorts by one number;
# ``choice`` packs the lowest rank, then the places of the pair's two symbols
MERGE_PAIRS = """
WITH RECURSIVE state(place, token, unfinished) AS (
  SELECT piece::BIGINT * 512 + pos, token, true FROM symbols
  UNION ALL
  (WITH pairs AS MATERIALIZED (
     SELECT place, token, lead(token) OVER w AS next_token, lead(place) OVER w AS next_place
     FROM state WHERE unfinished WINDOW w AS (ORDER BY place)),
   lowest AS (
     SELECT place // 512 AS piece,
            min(merged * 1099511627776::BIGINT + place % 512 * 512 + next_place % 512) AS choice
     FROM pairs JOIN merges ON token = first AND next_token = second
     WHERE place // 512 = next_place // 512 GROUP BY ALL)
   SELECT place,
          CASE WHEN place % 512 = choice // 512 % 512 THEN (choice // 1099511627776)::INT ELSE token END,
          choice IS NOT NULL
   FROM pairs LEFT JOIN lowest ON place // 512 = piece
   WHERE choice IS NULL OR place % 512 <> choice % 512)
)
SELECT place // 512 AS piece, list(token ORDER BY place) AS tokens FROM state WHERE NOT unfinished
GROUP BY ALL ORDER BY piece
"""

JOIN_BYTES = """
SELECT text, list(bytes ORDER BY pos) AS parts
FROM tokens JOIN vocabulary ON tokens.token = vocabulary.token
GROUP BY text ORDER BY text
"""


class ByteBpe:
    """Encoder and decoder for the ranks of one vocabulary file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in rank_file.splitlines() if line.strip())}
        self.pattern = regex.compile(pattern)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1})
        pairs = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self._table("merges", dict(zip(("first", "second", "merged"), np.array(pairs, np.int32).T)))
        self._table("vocabulary", {"token": pa.array(self.ranks.values(), pa.int32()), "bytes": list(self.ranks)})

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("source", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM source")
        self.db.unregister("source")

    def _query(self, name: str, rows: pa.Table, sql: str) -> pa.ListArray:
        self.db.register(name, rows)
        found = self.db.sql(sql).to_arrow_table().column(1).combine_chunks()
        self.db.unregister(name)
        return found

    def _merge(self, pieces: list[str]) -> None:
        """Encode distinct pieces with one recursive query and remember them."""
        encoded = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        piece = np.repeat(np.arange(len(encoded)), lengths)
        pos = np.arange(len(piece)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        symbols = pa.table({
            "piece": piece.astype(np.int32), "pos": pos.astype(np.int32),
            "token": self.single[np.frombuffer(b"".join(encoded), np.uint8)]})
        found = self._query("symbols", symbols, MERGE_PAIRS)
        data, bounds = found.values.to_numpy().astype(np.int32).tobytes(), (found.offsets.to_numpy() * 4).tolist()
        self.known.update(zip(pieces, (data[a:b] for a, b in zip(bounds, bounds[1:]))))

    def _merge_long(self, piece: str) -> bytes:
        symbols = [bytes([b]) for b in piece.encode()]
        merged_symbols(symbols, lambda pair: self.ranks.get(pair[0] + pair[1]))
        return np.array([self.ranks[s] for s in symbols if s is not None], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as 32-bit integers."""
        if len(self.known) > CACHED_PIECES:  # pieces in use move on, others are forgotten
            self.known, self.older = {}, self.known
        split = [self.pattern.findall(t) for t in texts]
        new = set().union(*split) - self.known.keys()
        again = new & self.older.keys()
        self.known.update((p, self.older[p]) for p in again)
        new = sorted(new - again)
        short = [p for p in new if len(p) <= LONG_PIECE // 4]
        for at in range(0, len(short), QUERY_PIECES):
            self._merge(short[at:at + QUERY_PIECES])
        long = {p: self._merge_long(p) for p in new if len(p) > LONG_PIECE // 4}
        known = self.known | long if long else self.known
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def decode(self, tokens: pa.ListArray) -> list[bytes]:
        """The bytes that each list of token ids stands for."""
        counts = np.diff(tokens.offsets.to_numpy())
        text = np.repeat(np.arange(len(counts)), counts)
        rows = pa.table({"text": text.astype(np.int32), "pos": np.arange(len(text), dtype=np.int32),
                         "token": tokens.flatten()})
        parts = self._query("tokens", rows, JOIN_BYTES)
        out = [b""] * len(tokens)
        if len(text):
            # the parts of one text lie end to end in the result's buffer
            _, offsets, data = parts.values.buffers()
            offsets = np.frombuffer(offsets, np.int32)[parts.values.offset:]
            bounds = offsets[parts.offsets.to_numpy()].tolist()
            data = memoryview(data)
            for i, a, b in zip(np.flatnonzero(counts).tolist(), bounds, bounds[1:]):
                out[i] = bytes(data[a:b])
        return out


@lru_cache(maxsize=1)
def _bpe(rank_file: bytes) -> ByteBpe:
    """Python workers live on between tasks, and so do the tables."""
    return ByteBpe(rank_file)


def _encode(rank_file, decoded: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bpe = _bpe(rank_file.value)
    for batch in batches:
        for part in byte_slices(batch, "text", SLICE_BYTES):
            found = bpe.encode([t or "" for t in part.column("text").to_pylist()])
            offsets = np.concatenate(([0], np.cumsum([len(f) // 4 for f in found]))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
            rows = pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], ["doc_id", "tokens"])
            yield from _decoded(bpe, rows) if decoded else [rows]


def _decoded(bpe: ByteBpe, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, rows.num_rows, 1000):
        part = rows.slice(at, 1000)
        tokens = part.column("tokens")
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), tokens, pa.array(bpe.decode(tokens), pa.binary())],
            ["doc_id", "tokens", "decoded"])


def _decode(rank_file, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bpe = _bpe(rank_file.value)
    for batch in batches:
        yield from _decoded(bpe, batch)


def encode(docs: DataFrame, rank_file: bytes, decoded: bool = False) -> DataFrame:
    """Token ids (doc_id, tokens) of every text of ``docs`` (doc_id, text).

    ``rank_file`` is the content of a vocabulary file with a base64 token and
    its rank per line.  Strings of special tokens are ordinary text.  Null
    texts count as empty and give an empty list; every input row gives a row.

    ``decoded`` adds the bytes that the tokens decode to, as ``decode`` would,
    in the same Python process: two in a row hold the tables twice.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(partial(_encode, shared, decoded),
                        "doc_id long, tokens array<int>" + (", decoded binary" if decoded else "")))


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` (doc_id, tokens) with the decoded bytes; null stands for no tokens."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)
    tokens = F.coalesce("tokens", F.array().cast("array<int>")).alias("tokens")
    return encoded.select("doc_id", tokens).mapInArrow(
        partial(_decode, shared), "doc_id long, tokens array<int>, decoded binary")
