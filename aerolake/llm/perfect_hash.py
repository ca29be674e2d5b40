"""Minimal perfect hashes: n keys to the slots 0 to n-1, each key to its own.

On every level, keys that fall alone on a bit of a bit array own it; the others go on to
the next, smaller level. A key's slot is the number of owned bits before its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

LEVELS = 60


def hashes(keys: list[bytes]) -> np.ndarray:
    """64-bit hashes, equal to those of Spark's ``xxhash64``."""
    return np.fromiter((xxhash.xxh64_intdigest(k, 42) for k in keys), np.uint64, len(keys))


def _bit(hashed: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashed ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)) % np.uint64(size)


class PerfectHash:
    """A lookup table of keys that stores each key once, at its slot, and verifies it there."""

    def __init__(self, keys: list[bytes]) -> None:
        hashed, slots = hashes(keys), np.zeros(len(keys), np.int64)
        self.levels: list[np.ndarray] = []
        left, used = np.arange(len(keys)), 0
        while len(left) and len(self.levels) < LEVELS:
            bits = _bit(hashed[left], len(self.levels), 2 * len(left))
            owned = np.bincount(bits.astype(np.int64), minlength=2 * len(left)) == 1
            alone = owned[bits]
            slots[left[alone]] = used + (np.cumsum(owned) - 1)[bits[alone]]
            used, left = used + int(alone.sum()), left[~alone]
            self.levels.append(np.packbits(owned))
        # Keys whose hashes are equal never part: they are looked up by themselves.
        slots[left] = np.arange(used, len(keys))
        self.equal = {keys[i]: int(slots[i]) for i in left}
        self.keys = pa.array([keys[i] for i in np.argsort(slots)], pa.binary())

    def slots(self, keys: list[bytes], hashed: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that are not in the table."""
        found = np.full(len(keys), -1, np.int64)
        left, used, size = np.arange(len(keys)), 0, 2 * len(self.keys)
        for level, packed in enumerate(self.levels):
            owned = np.unpackbits(packed, count=size).astype(bool)
            bits = _bit(hashed[left], level, size)
            hit = owned[bits]
            found[left[hit]] = used + (np.cumsum(owned) - 1)[bits[hit]]
            used, left = used + int(owned.sum()), left[~hit]
            size = 2 * (len(self.keys) - used)
        stored = self.keys.take(pa.array(np.maximum(found, 0))) if len(self.keys) else pa.nulls(len(keys), pa.binary())
        same = pc.fill_null(pc.equal(stored, pa.array(keys, pa.binary())), False).to_numpy(zero_copy_only=False)
        found[~same] = -1
        for i, key in enumerate(keys) if self.equal else ():
            found[i] = self.equal.get(key, found[i])
        return found
