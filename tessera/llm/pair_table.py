"""A hash table on numpy arrays, looked up for many keys at once."""

from __future__ import annotations

import numpy as np


class PairTable:
    """Two 32-bit values for each pair of non-negative 32-bit numbers."""

    def __init__(self, missing: int):
        """``missing``: the second value of a pair that isn't in the table."""
        self.missing, self.count = missing, 0
        self._clear(10)

    def _clear(self, bits: int) -> None:
        self.bits = bits
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.zeros(1 << bits, np.int32), np.full(1 << bits, self.missing, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(32)) & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def add(self, left: np.ndarray, right: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
        """Store pairs that are new to the table and differ from each other."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        self.count += len(keys)
        if self.count * 6 > len(self.keys):
            full = np.flatnonzero(self.keys >= 0)
            keys = np.concatenate([self.keys[full], keys])
            first, second = (np.concatenate([old[full], new]) for old, new in zip(self.values, (first, second), strict=True))
            self._clear(int(self.count * 12).bit_length())
        slot = self._slots(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]  # of equal slots the last one stays
            done = self.keys[slot] == keys
            self.values[0][slot[done]], self.values[1][slot[done]] = first[done], second[done]
            keys, first, second, slot = keys[~done], first[~done], second[~done], (slot[~done] + 1) & ((1 << self.bits) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both values of each pair; 0 and ``missing`` for pairs that aren't in the table."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slots(keys)
        there = self.keys[slot]
        wrong = np.flatnonzero((there != keys) & (there != -1))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & ((1 << self.bits) - 1)
            there = self.keys[slot[wrong]]
            wrong = wrong[(there != keys[wrong]) & (there != -1)]
        return self.values[0][slot], self.values[1][slot]
