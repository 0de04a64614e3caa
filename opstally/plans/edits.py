"""Bulk edits on Parquet tables kept as versions.

Parquet folders cannot be updated in place, and a job must never overwrite
the path it is reading.  A ``VersionedTable`` keeps small pointer files, one
per version, naming the folders that make up the table.  An append adds a
folder with the new rows alone; other edits write a complete new version.
Readers switch only once a write has committed, so a failed edit leaves the
table as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A table whose versions are lists of folders, kept under ``root``."""

    POINTER_PREFIX = "_version-"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    @classmethod
    def create(cls, spark: SparkSession, root: str, initial_path: str) -> "VersionedTable":
        """Start a versioned table whose first version is an existing folder."""
        t = cls(spark, root)
        t._write_pointer({"version": 0, "paths": [initial_path]})
        return t

    def _write_pointer(self, content: dict) -> None:
        """Add a pointer file for a version; the highest number is current.

        Pointer files are only ever added, never replaced, so a reader sees
        either the old or the new version, never a half-written pointer.
        """
        name = f"{self.POINTER_PREFIX}{int(content['version']):06d}.json"
        tmp = self._Path(f"{self.root}/.{name}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        out.write(bytearray(json.dumps(content).encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, self._Path(f"{self.root}/{name}")):
            raise RuntimeError(f"version {content['version']} of {self.root} already exists")

    def _pointer(self) -> dict:
        names = sorted(st.getPath().getName() for st in self._fs.listStatus(self._Path(self.root))
                       if st.getPath().getName().startswith(self.POINTER_PREFIX))
        if not names:
            raise FileNotFoundError(f"no versions under {self.root}")
        stream = self._fs.open(self._Path(f"{self.root}/{names[-1]}"))
        jio = self.spark.sparkContext._jvm.java.io
        reader = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8"))
        text = reader.readLine()
        reader.close()
        return json.loads(text)

    @property
    def version(self) -> int:
        return int(self._pointer()["version"])

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*self._pointer()["paths"])

    def commit(self, df: DataFrame, append: bool = False) -> DataFrame:
        """Write ``df`` as the next version, then switch readers to it.

        With ``append`` the rows join those of the current version, whose files
        stay as they are.  Each attempt writes into its own new folder; if the
        write fails, that folder (made by this call) is removed and the current
        version stays.
        """
        current = self._pointer()
        nxt = int(current["version"]) + 1
        path = f"{self.root}/v{nxt:06d}-{uuid.uuid4().hex[:8]}"
        try:
            df.write.mode("errorifexists").parquet(path)
        except Exception:
            target = self._Path(path)
            if self._fs.exists(target):
                self._fs.delete(target, True)
            raise
        self._write_pointer({"version": nxt, "paths": [*(current["paths"] if append else []), path]})
        return self.read()


def cast_text_rows(text_rows: DataFrame, target_schema) -> DataFrame:
    """Trim each text value, read empty as null, cast by position.

    The cast is a checked (ANSI) cast, so one value that does not cast makes
    the whole job fail.
    """
    fields = target_schema.fields
    if len(text_rows.columns) != len(fields):
        raise ValueError(f"rows have {len(text_rows.columns)} values, table has {len(fields)} columns")
    cols = []
    for src, f in zip(text_rows.columns, fields):
        v = F.regexp_replace(F.col(f"`{src}`"), r"^\s+|\s+$", "")
        cols.append(F.when(v == "", F.lit(None)).otherwise(v).cast(f.dataType).alias(f.name))
    return text_rows.select(*cols)


def append_rows(table: VersionedTable, text_rows: DataFrame) -> DataFrame:
    """Append text rows, all or nothing; only the new rows are written."""
    return table.commit(cast_text_rows(text_rows, table.read().schema), append=True)


def delete_keys(table: VersionedTable, key: str, keys: DataFrame) -> DataFrame:
    """Remove every row whose ``key`` is in ``keys`` (exact text match).

    Rows with a null key stay, since null matches nothing.  The key set is
    deduplicated first; the anti join lets the planner broadcast it when
    small and shuffle both sides otherwise.
    """
    current = table.read()
    key_set = keys.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    kept = current.join(key_set, current[key] == key_set["__k"], "left_anti")
    return table.commit(kept)
