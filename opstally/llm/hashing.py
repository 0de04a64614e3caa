"""Vectorised Rabin-Karp hashes of words and word windows.

All arithmetic is modulo 2**64.  The hash of a span is a difference of prefix
sums of ``value[i] * BASE**i``, moved back to position 0 with the inverse of
the (odd) base, so every span of a whole batch of texts is hashed with a few
array operations instead of a loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
SEGMENT_BYTES = 1_000_000
SLICE_BYTES = 2_000_000

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for i below ``n`` (kept per process)."""
    have = _powers.get("up", np.zeros(0, np.uint64))
    if len(have) < n:
        size = max(n, 1 << 16)
        inverse = pow(int(BASE), -1, 1 << 64)
        for name, base in (("up", int(BASE)), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a common hash)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; equal content, equal hash."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset of each text."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    """ASCII space, tab, line feed, vertical tab, form feed and return."""
    return (data == 32) | ((data - np.uint8(9)) <= 4)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of each text.

    Returns the hashes of all texts end to end and, per text, the index of its
    first word (one more entry than texts).  ``fold_case`` maps A-Z to a-z.
    Texts are hashed in segments cut at white space, so memory follows the
    longest word rather than the longest text.
    """
    data, offsets = text_bytes(texts)
    first = np.zeros(len(data) + 1, bool)
    first[offsets[:-1]] = True
    hashes, starts_all = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _segments(data, first):
        part = data[lo:hi]
        gap = is_space(part)
        before = np.concatenate(([True], gap[:-1])) | first[lo:hi]
        after = np.concatenate((gap[1:], [True])) | np.concatenate((first[lo + 1:hi], [True]))
        starts = np.flatnonzero(~gap & before)
        ends = np.flatnonzero(~gap & after) + 1
        if fold_case:
            part = part + np.uint8(32) * ((part - np.uint8(65)) < 26)
        values = part.astype(np.uint64) + np.uint64(1)
        hashes.append(mix(span_hashes(values, starts, ends) + (ends - starts).astype(np.uint64)))
        starts_all.append(starts + lo)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_all), offsets)


def _segments(data: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
    lo = 0
    while lo < len(data):
        hi = min(lo + SEGMENT_BYTES, len(data))
        while hi < len(data):
            window = slice(hi, hi + SEGMENT_BYTES)
            cut = np.flatnonzero(is_space(data[window]) | first[:-1][window])
            if len(cut):
                hi += int(cut[0])
                break
            hi = min(hi + SEGMENT_BYTES, len(data))
        yield lo, hi
        lo = hi


def window_hashes(words: np.ndarray, first_word: np.ndarray, size: int,
                  whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words that lie within one text.

    Returns the hashes, the text index and the start (in words) of each.
    ``whole_if_short`` gives a text of fewer words one window: all its words.
    """
    lengths = np.diff(first_word)
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1) if whole_if_short else 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = first_word[:-1][text] + start
    ends = np.minimum(at + size, first_word[1:][text])
    return mix(span_hashes(words, at, ends) + (ends - at).astype(np.uint64)), text, start


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES,
                rows: int = 60_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each.

    A single longer text makes a slice of its own, so memory follows the
    longest text and not the batch.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    lo = 0
    while lo < batch.num_rows:
        before = ends[lo - 1] if lo else 0
        hi = min(max(lo + 1, int(np.searchsorted(ends, before + limit, "right"))), lo + rows)
        yield batch.slice(lo, hi - lo)
        lo = hi
