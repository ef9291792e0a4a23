"""Benchmark passages in documents, found by greedy string tiling.

Rolling Karp-Rabin hashes of five-word runs join documents with benchmark items. For each pair that
shares one, the longest common run of words not yet taken is marked, again and again, until
none of five words is left. The marked part of the item counts, in whatever order its parts stand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.scratch import saved
from fieldkit.llm.words import BASE, WordHasher, runs, slices
from fieldkit.sources.tables import load

WORDS = 5
COVERAGE = 0.8
BLOCK_BYTES = 16 << 20


def longest_matches(item: np.ndarray, text: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start in item, start in text, length)`` of the common runs of at least ``words`` that can't be made longer.

    A match starts where the words before it differ, so a word that is repeated on both sides brings one
    match for each way of shifting the repeats, not one for each pair of places. Lengths are found by halving, with
    Karp-Rabin hashes of any run taken from sums over prefixes."""
    a, b = runs(item, words), runs(text, words)
    values, rank = np.unique(a, return_inverse=True)
    at = np.searchsorted(values, b) if len(values) else np.zeros(0, np.int64)
    j = np.flatnonzero(np.append(values, 0)[at] == b) if len(values) else at
    j = j[at[j] < len(values)]
    if not len(j):
        return (np.zeros(0, np.int64),) * 3
    known = np.unique(item)
    width = len(known) + 2  # the word before: none, one of the item's, or another
    place = np.searchsorted(known, text[j - 1])
    before = np.where((j > 0) & (np.append(known, 0)[place] == text[j - 1]) & (place < len(known)), place + 1, width - 1)
    keys = rank * width
    keys[1:] += np.searchsorted(known, item[:len(a) - 1]) + 1
    order = np.argsort(keys, kind="stable")
    keys, own = keys[order], at[j] * width
    edges = [np.searchsorted(keys, x, side) for x, side in ((own, "left"), (own + before, "left"), (own + before, "right"), (own + width, "left"))]
    starts = []
    for low, high in (edges[:2], edges[2:]):  # all places of the run but those after the same word
        count = high - low
        inside = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        starts.append((order[np.repeat(low, count) + inside], np.repeat(j, count)))
    i, j = (np.concatenate(x) for x in zip(*starts))

    n = max(len(item), len(text)) + 1
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(n, x, np.uint64))) for x in (BASE, pow(BASE, -1, 1 << 64)))
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * powers[:len(x)])]) for x in (item, text)]
    low, high = np.full(len(i), words), np.minimum(len(item) - i, len(text) - j)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = (sums[0][i + middle] - sums[0][i]) * inverses[i] == (sums[1][j + middle] - sums[1][j]) * inverses[j]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return i, j, low


def tiles(item: np.ndarray, text: np.ndarray, words: int = WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: ``(start in item, start in text, length)``, longest first.

    ``item`` and ``text`` are word hashes. Ties go to the earliest place in the item, then in the text."""
    i, j, n = longest_matches(item, text, words)
    found = []
    while len(i):
        longest = np.flatnonzero(n == n.max())
        best = longest[np.lexsort((j[longest], i[longest]))[0]]
        s, t, m = int(i[best]), int(j[best]), int(n[best])
        found.append((s, t, m))
        # what the tile covers on either side is cut out of each match, which leaves up to three parts
        first, second = np.minimum(s - i, t - j), np.maximum(s - i, t - j)
        parts = [(np.zeros_like(n), first), (first + m, second), (second + m, n)]
        parts = [(np.clip(start, 0, n), np.clip(end, 0, n)) for start, end in parts]
        i, j, n = (np.concatenate(x) for x in zip(*((i + start, j + start, end - start) for start, end in parts)))
        free = n >= words
        i, j, n = i[free], j[free], n[free]
    return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", words: int = WORDS, coverage: float = COVERAGE) -> DataFrame:
    """One row for each document and item of which it holds at least ``coverage`` of the words:
    ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` (word positions ``item``, ``text`` and ``length``).

    Items under ``words`` words, null ones and null texts match nothing. The benchmark is sent to
    the tasks in blocks of about ``BLOCK_BYTES``, one after the other, each compared with all documents."""
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("text is not null")
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, tiles array<struct<item: int, text: int, length: int>>"
    out_types = pa.list_(pa.struct([("item", pa.int32()), ("text", pa.int32()), ("length", pa.int32())]))

    def compare(block: list[tuple]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            hashes, at = hasher(pa.array([text for _, text in block], pa.string()))
            own = [hashes[s:e] for s, e in zip(at[:-1], at[1:])]
            seeds = [runs(x, words) for x in own]
            number = np.repeat(np.arange(len(own)), [len(x) for x in seeds])
            seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
            by = np.argsort(seeds, kind="stable")
            seeds, number = seeds[by], number[by]
            maybe = np.zeros(1 << 22, bool)  # most runs of a text are told apart by one look-up
            maybe[seeds & np.uint64(len(maybe) - 1)] = True
            for batch in batches:
                for part in slices(batch, "text"):
                    found, (text, starts) = [], hasher(part["text"])
                    rolling = runs(text, words)  # runs across two texts are sorted out by the tiling
                    hit = np.flatnonzero(maybe[rolling & np.uint64(len(maybe) - 1)])
                    low, high = (np.searchsorted(seeds, rolling[hit], side) for side in ("left", "right"))
                    document = np.repeat(np.searchsorted(starts, hit, side="right") - 1, high - low)
                    item = number[np.repeat(high - np.cumsum(high - low), high - low) + np.arange(len(document))]
                    for d, k in np.unique(np.stack([document, item], axis=1), axis=0).tolist():
                        marked = tiles(own[k], text[starts[d]:starts[d + 1]], words)
                        share = sum(n for _, _, n in marked) / len(own[k])
                        if share >= coverage:
                            found.append((d, block[k][0], share, [dict(zip(("item", "text", "length"), x)) for x in marked]))
                    rows, ids, shares, marks = zip(*found) if found else ((), (), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(ids, None if ids else pa.int64()),
                         pa.array(shares, pa.float64()), pa.array(marks, out_types)], ["doc_id", "item_id", "coverage", "tiles"])

        return docs.mapInArrow(search, schema)

    result = None
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()  # bounded by the block size
        part = saved(compare([tuple(row) for row in block]), "leaks")
        result = part if result is None else result.union(part)
    return result


def decontaminate(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the parts that match."""
    return benchmark_leaks(load(spark, tables, "documents", ["doc_id", "text"]), load(spark, tables, "benchmark", ["item_id", "text"]))
