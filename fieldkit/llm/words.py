"""Hashes of words and word runs for whole Arrow batches of texts, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-xorshift finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offset where each starts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, *columns: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text in ``columns``, or one row."""
    if not batch.num_rows:
        return
    offsets = sum(utf8(batch[c])[1] for c in columns)
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


class WordHasher:
    """64-bit hashes of white-space separated words; ASCII letters count in lower case."""

    def __init__(self) -> None:
        codes = np.arange(256, dtype=np.uint64)
        codes[65:91] += np.uint64(32)
        self.codes = mix(codes + np.uint64(1)) | np.uint64(1)
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            inverse = pow(BASE, -1, 1 << 64)
            steps = np.full(n, BASE, np.uint64), np.full(n, inverse, np.uint64)
            steps[0][0] = steps[1][0] = 1
            self.powers, self.inverses = np.cumprod(steps[0]), np.cumprod(steps[1])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts in a row, and the offset where each text's words start."""
        raw, offsets = utf8(texts)
        if not len(raw):
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        self._grow(len(raw) + 1)
        solid = ~self.space[raw]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        cuts = offsets[1:-1]
        cuts = cuts[cuts < len(raw)]
        first[cuts] = solid[cuts]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        terms = self.codes[raw] * self.powers[:len(raw)]
        terms[~solid] = 0
        sums = np.add.reduceat(terms, starts)
        return mix(sums * self.inverses[starts]), np.searchsorted(starts, offsets)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Rolling (Karp-Rabin) hash of each run of ``length`` words of one text."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, length):
        out = out * np.uint64(BASE) + words[i:i + n]
    return mix(out)


def occurrences(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones stand before it."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    at = np.arange(len(values))
    count = np.empty(len(values), np.int64)
    count[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return count
