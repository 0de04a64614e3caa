"""Document fingerprints by winnowing.

The k-grams of a text's code points get rolling hashes.  Of every ``window``
consecutive k-grams the one with the least hash is selected, the rightmost on
ties, and kept with its position.  Two texts that share a passage of at least
``window + k - 1`` code points therefore share a selected k-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opstally.llm.hashing import byte_slices, mix, powers

# passages of 27 code points or more are found, also in short texts
GRAM = 8
WINDOW = 20
LOW = np.uint64(0xFFFFFFFF)


class Fingerprints:
    """Selected k-gram hashes and positions of many texts, end to end."""

    def __init__(self, texts: list[str], gram: int = GRAM, window: int = WINDOW):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        first = np.concatenate(([0], np.cumsum(lengths)))
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        up, down = powers(len(points) + 1)
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum((points + np.uint64(1)) * up[:-1], out=sums[1:])
        # a text shorter than one k-gram is a single gram; grams that would
        # run into the next text are hashed but never looked at
        ends = np.minimum(np.arange(len(points)) + gram, len(points))
        hashes = (sums[ends] - sums[:-1]) * down[:-1]
        short = (lengths > 0) & (lengths < gram)
        at = first[:-1][short]
        hashes[at] = (sums[at + lengths[short]] - sums[at]) * down[at]
        # least hash first, then the largest position
        keys = (mix(hashes) & ~LOW) | (LOW - np.arange(len(points), dtype=np.uint64))
        grams = np.maximum(lengths - gram + 1, (lengths > 0).astype(np.int64))
        chosen = [self._sliding(keys, first, grams, window), self._whole(keys, first, grams, window)]
        text = np.concatenate([t for t, _ in chosen])
        keys = np.concatenate([k for _, k in chosen])
        order = np.argsort(text, kind="stable")
        text, keys = text[order], keys[order]
        self.hashes = (keys >> np.uint64(32)).astype(np.uint32)
        self.positions = ((LOW - (keys & LOW)).astype(np.int64) - first[text]).astype(np.uint32)
        self.text = text
        self.bounds = np.searchsorted(text, np.arange(len(texts) + 1))

    @staticmethod
    def _sliding(keys, first, grams, window):
        """Least key of every full window, each selected gram once."""
        least, width = keys, 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            width += step
        counts = np.maximum(grams - window + 1, 0)
        text = np.repeat(np.arange(len(grams)), counts)
        at = first[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        least = least[at]
        new = np.ones(len(least), bool)
        new[1:] = least[1:] != least[:-1]
        return text[new], least[new]

    @staticmethod
    def _whole(keys, first, grams, window):
        """Texts with fewer grams than a window: the least key of all."""
        text = np.flatnonzero((grams > 0) & (grams < window))
        if not len(text):
            return text, keys[:0]
        spans = np.stack((first[text], first[text] + grams[text]), axis=1).ravel()
        return text, np.minimum.reduceat(np.append(keys, ~np.uint64(0)), spans)[::2]

    def lists(self, values: np.ndarray) -> pa.ListArray:
        """The values of each text as one list."""
        return pa.ListArray.from_arrays(pa.array(self.bounds.astype(np.int32)), pa.array(values.view(np.int32)))


def _fingerprinted(columns: list[str], gram: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, columns[0]):
                arrays, names = list(part.columns), list(part.schema.names)
                for column in columns:
                    found = Fingerprints([t or "" for t in part.column(column).to_pylist()], gram, window)
                    arrays += [found.lists(found.hashes), found.lists(found.positions)]
                    names += [f"{column}_hashes", f"{column}_positions"]
                yield pa.RecordBatch.from_arrays(arrays, names)
    return run


def fingerprint(docs: DataFrame, *columns: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add the winnowing fingerprint of each named text column.

    Column ``x`` gives x_hashes (selected k-gram hashes in text order) and
    x_positions (where each k-gram starts, in code points), both array<int>;
    columns of these names are replaced.  Equal texts have equal fingerprints.
    A text shorter than ``gram`` is one k-gram; null and empty texts have
    empty lists.
    """
    columns = columns or ("text",)
    added = [f"{c}_{part}" for c in columns for part in ("hashes", "positions")]
    docs = docs.drop(*added)
    schema = T.StructType(docs.schema.fields
                          + [T.StructField(name, T.ArrayType(T.IntegerType())) for name in added])
    return docs.mapInArrow(_fingerprinted(list(columns), gram, window), schema)


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two columns of selected hashes; 1 if both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def as_text(numbers: str) -> Column:
    """A list of 32-bit numbers as one string, eight hex digits each."""
    return F.array_join(F.transform(numbers, lambda x: F.lower(F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")
