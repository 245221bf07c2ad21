"""A minimal perfect hash: a slot of its own for each of a fixed set of 64-bit keys, without gaps."""

from __future__ import annotations

import numpy as np

from tallyloom.llm.textwords import mixed


class PerfectHash:
    """Slots ``0`` to ``len(keys) - 1``, and the key stored in each.

    Keys are hashed to places in a map of bits twice as large as their number.
    Those alone at their place keep it, and the others try again in the next,
    smaller map.  A slot is the number of places taken before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        keys = left = np.unique(keys)
        taken = 0
        while len(left):
            size = 64 * (len(left) // 32 + 1)
            at = self._places(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            ones = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.levels.append((bits, taken + ones - np.bitwise_count(bits)))
            taken += int(ones[-1])
            left = left[~alone[at]]
        self.keys = np.empty_like(keys)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            at = self._places(keys[left], level, 64 * len(bits))
            word, bit = bits[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            here = word & bit != 0
            slots[left[here]] = (before[at >> 6] + np.bitwise_count(word & (bit - np.uint64(1))))[here]
            left = left[~here]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for a key outside the set."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        slots = self._slots(keys)
        return np.where(self.keys[slots] == keys, slots, -1)
