"""Sorted sets of offsets in compressed containers, with selection by rank.

Offsets are split by their high part; the low 16 bits of each part lie in the smallest of three
containers: an array of values, a bitmap of 65,536 bits, or runs of consecutive values. Cumulative counts
over the containers tell which of them holds the n-th offset, and a selection inside it returns it."""

from __future__ import annotations

import numpy as np

LOW_BITS = 16
BITMAP_BYTES = (1 << LOW_BITS) // 8
WORD_BITS = 64


class BoundarySet:
    """Ascending offsets without repeats. ``select(n)`` returns the n-th one, counted from 0."""

    def __init__(self, offsets: np.ndarray) -> None:
        high = offsets >> LOW_BITS
        cuts = np.flatnonzero(np.diff(high)) + 1
        firsts = np.concatenate([[0], cuts]).astype(np.int64) if len(offsets) else np.zeros(0, np.int64)
        self.high = high[firsts]
        self.before = np.append(firsts, len(offsets))  # how many offsets lie in earlier containers
        low = (offsets & ((1 << LOW_BITS) - 1)).astype(np.uint16)
        self.containers = [self._container(low[a:b]) for a, b in zip(self.before[:-1], self.before[1:])]

    @staticmethod
    def _container(low: np.ndarray) -> tuple[str, np.ndarray, np.ndarray | None]:
        """``(kind, values, counts)``: counts are cumulative, before each run or each word of a bitmap."""
        starts = np.flatnonzero(np.diff(low, prepend=low[0]) != 1)
        sizes = {"array": 2 * len(low), "bitmap": BITMAP_BYTES, "run": 4 * len(starts)}
        kind = min(sizes, key=sizes.get)
        if kind == "array":
            return kind, low, None
        if kind == "run":
            return kind, low[starts], starts
        bits = np.zeros(1 << LOW_BITS, bool)
        bits[low] = True
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(words).astype(np.int64)
        return kind, words, np.cumsum(counts) - counts

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        if not 0 <= rank < len(self):
            raise IndexError(rank)
        at = int(np.searchsorted(self.before, rank, side="right")) - 1
        kind, values, counts = self.containers[at]
        inside = rank - int(self.before[at])
        if kind == "array":
            low = int(values[inside])
        else:
            part = int(np.searchsorted(counts, inside, side="right")) - 1
            left = inside - int(counts[part])
            if kind == "run":
                low = int(values[part]) + left
            else:
                bits = np.unpackbits(values[part:part + 1].view(np.uint8), bitorder="little")
                low = part * WORD_BITS + int(np.flatnonzero(bits)[left])
        return (int(self.high[at]) << LOW_BITS) + low
