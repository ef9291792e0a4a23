"""Best-fit packing of tokenised documents into training sequences.

Packing runs in supersteps. Pieces and gaps are kept in order of size; each step takes the
longest pieces left, gives them the smallest gaps that hold them, and settles conflicts by
rank: the n-th piece of a length takes the n-th gap. Then the gaps are updated for the next step.
Only how many pieces have each length decides this, so the steps sweep over at most 4,096 size
classes, while Spark ranks the pieces of each length and gives each its place."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldkit.llm.numbering import number_rows
from fieldkit.llm.scratch import saved
from fieldkit.llm.tokens import ENTRIES, shared_encoder, tokenizer_json
from fieldkit.llm.words import slices
from fieldkit.sources.tables import load

CAPACITY = 4096


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces go, given how many there are of each length.

    Each row ``(length, first_rank, sequence, offset)`` holds for the pieces of a length from this rank
    on: rank ``first_rank + i`` goes to ``sequence + i`` at ``offset``."""
    rows: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap size -> ranges of sequences (first, how many)
    sizes: list[int] = []
    opened = 0

    def free(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                fresh = -(-left // (capacity // length))
                free(capacity, opened, fresh)
                opened += fresh
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = gap // length
            full = min(n, left // each)
            for i in range(each if full else 0):
                rows.append((length, rank, first, capacity - gap + i * length))
                rank += full
            free(gap - each * length, first, full)
            left -= each * full
            if full < n:
                for i in range(left):  # fewer than fill one gap
                    rows.append((length, rank, first + full, capacity - gap + i * length))
                    rank += 1
                free(gap - left * length, first + full, 1)
                free(gap, first + full + 1, n - full - 1)
                left = 0
    return np.array(rows, np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer: str, end: int = 1, capacity: int = CAPACITY, known_words: int = ENTRIES) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``: documents as ids with ``end`` after the last, cut
    only where they are longer than ``capacity``. Null texts are empty. Each Python process remembers the ids of about
    ``known_words`` words: fewer take less memory and more time."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, end, known_words)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, starts = encoder(rows["text"].to_pylist())
                raw, sizes = memoryview(ids.astype("<u4").tobytes()), np.diff(starts)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                at = starts[row] + start
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; sequences hold at most ``capacity`` ids, without gaps."""
    pieces = saved(pieces, "pieces")
    counts = {length: n for length, n in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places = best_fit(counts, capacity)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(places[at, 2] + rank - places[at, 1]), pa.array(places[at, 3])],
                [*names, "sequence_id", "offset"])

    ranked = number_rows(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank", cells=16)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*names, "rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizers: str | None = None, known_words: int = ENTRIES) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack all pieces. Rows with the same id are separate documents."""
    return packed(token_pieces(docs, tokenizer_json("word_bpe_49k.json", tokenizers), known_words=known_words))


def pack_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 4,096 tokens."""
    return pack_documents(load(spark, tables, "documents", ["doc_id", "text"]))
