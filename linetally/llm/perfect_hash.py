"""Minimal perfect hashing of 64-bit keys, in NumPy.

Keys are hashed into a bit array; those that land alone are placed, the others go
on to the next, smaller array. The index of a key is the number of set bits before
its own, so ``n`` keys get the indexes 0 to ``n - 1``.
"""

from __future__ import annotations

import numpy as np

from linetally.llm.textbytes import mix

SPARE = 1.5


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ mix(np.full(1, level + 1, np.uint64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The bit arrays (as booleans) that place all distinct ``keys``."""
    levels = []
    while len(keys):
        size = int(len(keys) * SPARE) + 8
        slots = _slots(keys, len(levels), size)
        bits = np.bincount(slots, minlength=size) == 1
        levels.append(bits)
        keys = keys[~bits[slots]]
    return levels


class PerfectHash:
    """Looks up the indexes of keys; an unknown key gets -1 or the index of another."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels, self.ranks, placed = levels, [], 0
        for bits in levels:
            self.ranks.append((np.cumsum(bits) - 1 + placed).astype(np.int32))
            placed += int(bits.sum())

    def indexes(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            slots = _slots(keys[left], level, len(bits))
            hit = bits[slots]
            found[left[hit]] = ranks[slots[hit]]
            left = left[~hit]
        return found
