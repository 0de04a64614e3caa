"""Web pages as sharded WARC archives, written and read by Spark tasks.

Pages are sorted by id into shards of about equal size.  A shard's task writes
one compressed member per record and starts a new file when the current one is
large enough.  Files are written under temporary names, renamed when complete,
and count only once the manifest, written after all tasks, lists them; a task
that runs twice leaves the same bytes under the same names.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opstally.llm.storage import stored

SHARD_BYTES = 32_000_000
FILE_BYTES = 16_000_000
MAX_SHARDS = 10_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, first_page long, last_page long"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, size: int, sha1: str,
                refers_to: int | None, date: str) -> bytes:
    """One record with regenerated headers; a revisit carries no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http.encode() + (b"" if refers_to is not None else payload)

    def digest(sha: bytes) -> str:
        return "sha1:" + base64.b32encode(sha).decode()

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "WARC-Payload-Digest": digest(bytes.fromhex(sha1)),
        "WARC-Block-Digest": digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Shard:
    """Files of one shard; a new one starts when the current one is full."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.done, self.out = shard, file_bytes, [], None

    def write(self, page_id: int | None, record: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.shard:05d}-{len(self.done):05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.files.open_output_stream(self.temporary, compression=None)
            self.records = self.size = 0
            self.first = page_id
        packer = zlib.compressobj(5, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        self.out.write(member)
        self.records, self.size, self.last = self.records + 1, self.size + len(member), page_id
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.files.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.records, self.size, self.first, self.last))
            self.out = None


def _write(folder: str, date: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            columns = (batch.column(c) for c in
                       ("shard", "page_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to"))
            for values in zip(*columns):
                shard, page_id, *rest = (v.as_py() for v in values)
                if current is None or current.shard != shard:
                    if current:
                        current.close()
                        done += current.done
                    current = _Shard(folder, shard, file_bytes)
                current.write(page_id, warc_record(page_id, *rest, date))
        if current:
            current.close()
            names = [f.split()[0] for f in MANIFEST.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done + current.done],
                                             schema=pa.schema([(n, pa.string() if n == "file" else pa.int64())
                                                               for n in names]))
    return run


def _shard_of(bounds: np.ndarray):
    @F.pandas_udf("int")
    def shard(page_ids: pd.Series) -> pd.Series:
        known = page_ids.fillna(0).astype("int64")
        return pd.Series(np.searchsorted(bounds, known, "right").astype("int32"))
    return shard


def write_archives(pages: DataFrame, folder: str, identical_from: int = 1000,
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> str:
    """Write a record per row of ``pages`` (page_id, url, html) to ``folder``.

    The payload is the html in UTF-8, empty for null.  Of pages with equal
    payloads of at least ``identical_from`` bytes the one with the largest
    page_id is stored, and the others refer to it.  Equal input gives equal
    files.  ``folder`` must be new and reachable by all executors.  Rows
    without page_id are always stored.  Returns the manifest's path.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", F.encode(html, "UTF-8").alias("payload"),
                         F.octet_length(html).cast("long").alias("payload_bytes"),
                         F.sha1(html).alias("payload_digest"))
    light = stored(pages.select("page_id", "payload_bytes", "payload_digest"), "page-digests")
    kept = (light.where(f"payload_bytes >= {identical_from}").groupBy("payload_digest")
            .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # stored first, so that its real size decides how the pages are joined with it
    revisits = stored(light.join(kept, "payload_digest").where("page_id < refers_to")
                      .select("page_id", "payload_digest", "refers_to").distinct(), "revisits")

    rows, size = light.agg(F.count("*"), F.sum("payload_bytes")).first()
    shards = min(MAX_SHARDS, (size or 0) // shard_bytes + 1)
    every = max(1, rows // (shards * 100))  # about a hundred ids a shard decide the borders
    sample = np.sort([r[0] for r in light.where(f"page_id IS NOT NULL AND pmod(xxhash64(page_id), {every}) = 0")
                      .select("page_id").collect()]).astype(np.int64)
    bounds = sample[np.arange(1, shards) * len(sample) // shards] if len(sample) else sample
    placed = (pages.join(revisits, ["page_id", "payload_digest"], "left")
              .withColumn("shard", _shard_of(bounds)("page_id"))
              .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))))

    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    manifest = f"{folder.rstrip('/')}/manifest"
    # the shard number is the partition, so each task writes one range of pages
    (placed.repartitionById(int(shards), F.col("shard"))
     .sortWithinPartitions("page_id", "url", "payload_digest")
     .mapInArrow(_write(folder, date, file_bytes), MANIFEST).write.json(manifest))
    return manifest


def _members(stream) -> Iterator[bytes]:
    """Decompressed content of each member of a compressed file."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if line)


def parse_record(record: bytes) -> dict:
    """Fields of one record; a stored payload must have the digest it claims."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[:int(warc["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    stored = warc["WARC-Type"] == "response"
    if stored and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {warc['WARC-Record-ID']} does not have its digest")
    return {"page_id": _page_id(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"),
            "record_type": warc["WARC-Type"], "payload_bytes": int(_headers(http)["Content-Length"]),
            "payload_digest": digest, "refers_to": _page_id(warc.get("WARC-Refers-To")),
            "payload": payload if stored else None}


def _read(folder: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, size = [], 0
            with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for record in _members(stream):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all files that the manifest of ``folder`` lists.

    Returns page_id, url, record_type, payload_bytes, payload_digest (bare hex
    SHA-1), refers_to and payload (null for a revisit).
    """
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[t]) for n, t in (f.split() for f in RECORDS.split(", "))])
    files = spark.read.schema(MANIFEST).json(f"{folder.rstrip('/')}/manifest")
    return files.select("file").repartition(max(files.count(), 1), "file").mapInArrow(_read(folder, schema), RECORDS)
