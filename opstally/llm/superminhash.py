"""SuperMinHash signatures of sets of 64-bit hashes, many sets at a time.

Each element carries one random permutation of the ``m`` signature positions
and, for rank j of its permutation, one random fraction; position i of a
signature is the least ``j + fraction`` that any element has there.  Ranks of
one element are correlated (each position is met once), which gives a lower
variance than independent hash functions.  A set whose every position lies
below rank j stops there, as later ranks cannot lower it.
"""

from __future__ import annotations

import numpy as np

from opstally.llm.hashing import mix

FRACTION_BITS = np.uint64(24)
EMPTY = np.uint32(0xFFFFFFFF)


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, m: int) -> np.ndarray:
    """Signature matrix (sets x m, unsigned 32-bit) of ``sets`` sets.

    ``owner`` names the set of each element.  Two positions agree with a
    probability equal to the Jaccard similarity of the sets.  A set without
    elements keeps the value EMPTY everywhere.
    """
    lowest = np.full(sets * m, EMPTY, np.uint32)
    order = None
    for rank in range(m):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64((rank + 1) * 0xD1B54A32D192ED03 % 2**64))
        value = ((np.uint64(rank) << FRACTION_BITS)
                 | (drawn >> (np.uint64(64) - FRACTION_BITS))).astype(np.uint32)
        pick = rank + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(m - rank)
                       >> np.uint64(32)).astype(np.int64)
        if rank == 0:
            place = pick
        else:
            rows = np.arange(len(elements))
            place = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        np.minimum.at(lowest, owner * m + place, value)
        # a set is finished once all its positions lie at this rank or below
        open_sets = lowest.reshape(sets, m).max(axis=1) >= np.uint32(rank + 1 << int(FRACTION_BITS))
        keep = open_sets[owner]
        if rank == 0:
            order = np.tile(np.arange(m, dtype=np.uint16), (int(keep.sum()), 1))
            order[np.arange(len(order)), pick[keep]] = 0
        else:
            order = order[keep]
        elements, owner = elements[keep], owner[keep]
    return lowest.reshape(sets, m)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring positions."""
    bands = signature.shape[1] // rows
    parts = signature[:, :bands * rows].astype(np.uint64).reshape(-1, bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for i in range(rows):
        keys = mix(keys ^ parts[:, :, i]) + np.uint64(i)
    return keys
