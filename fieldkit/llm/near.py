"""Near copies of texts by Order MinHash, verified by banded alignment.

A text is a sequence of five-word runs, each labelled with how often it stood before. For
every one of ``SKETCHES`` random orders, the ``PICKS`` smallest labelled runs are taken and
written down in text order; texts that agree on such a pick share both content and order.
Texts that share a pick are candidates, and a banded alignment of their word runs decides.
Large groups of candidates are compared with two leaders first; what these leave open is
settled by the texts' rarest word runs, of which similar texts must share one."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.links import components
from fieldkit.llm.scratch import saved
from fieldkit.llm.words import BASE, WordHasher, mix, occurrences, runs, slices
from fieldkit.sources.tables import load

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 20  # texts of similarity 0.8 agree on a pick with probability 0.8**3: 1 pair in a million shares none
PICKS = 3
PASSES = 2  # leaders that every group of candidates gets
SIZE_STEP = 0.02  # texts are matched by classes of size, each so much wider than the one below
COLUMNS = 1 << 16


def order_sketch(labelled: np.ndarray, seeds: np.ndarray, picks: int = PICKS) -> np.ndarray:
    """One value for each seed: the ``picks`` smallest labelled runs under it, in text order."""
    best = None
    for start in range(0, len(labelled), COLUMNS):  # bounded memory for texts of any length
        part = np.arange(start, min(start + COLUMNS, len(labelled)))
        at = np.broadcast_to(part, (len(seeds), len(part)))
        at = at if best is None else np.concatenate([best, at], axis=1)
        keys = labelled[at] ^ seeds[:, None]
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(BASE)
        keys ^= keys >> np.uint64(32)
        k = min(picks, at.shape[1])
        best = np.take_along_axis(at, np.argpartition(keys, k - 1, axis=1)[:, :k], axis=1)
    chosen = labelled[np.sort(best, axis=1)]
    out = seeds.copy()
    for i in range(chosen.shape[1]):
        out = mix(out + chosen[:, i])
    return out


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence of ``a`` and ``b`` whose matches lie at most
    ``band`` places off the diagonal: one bit per place in the band, moved along ``b``."""
    width = 2 * band + 1
    full = (1 << width) - 1
    ahead = a.tolist()
    inside: dict[int, int] = {}  # for each value in the band, a bit at each of its places, counted from ``origin``
    origin = -band
    for i, x in enumerate(ahead[:band]):
        inside[x] = inside.get(x, 0) | 1 << (i - origin)
    open_, found = full, 0
    for j, y in enumerate(b.tolist()):
        low = j - band
        if j + band < len(ahead):
            x = ahead[j + band]
            inside[x] = inside.get(x, 0) | 1 << (j + band - origin)
        if low - origin >= width:  # drop the places that the band has left
            inside = {x: rest for x, bits in inside.items() if (rest := bits >> (low - origin))}
            origin = low
        match = inside.get(y, 0) >> (low - origin)
        if match:
            hit = open_ & match
            open_ = ((open_ + hit) | (open_ & ~match)) & full
        found += not open_ & 1
        open_ = (open_ >> 1) | (1 << (width - 1))
    return found + width - open_.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> float:
    """Word runs that two texts share in the same order, as a part of all their runs; 0 if below ``threshold``."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    needed = threshold / (1 + threshold) * (len(a) + len(b))  # of m matches: m / (a + b - m) >= threshold
    u, n = np.unique(a, return_counts=True)
    v, m = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(u, v, assume_unique=True, return_indices=True)
    if np.minimum(n[i], m[j]).sum() < needed - 1e-9:
        return 0.0
    # an alignment with enough matches leaves no more than this many runs out, so it can't leave the band
    band = int(len(a) + len(b) - 2 * needed) + 1
    shared = aligned(a, b, band)
    return 0.0 if shared < needed - 1e-9 else shared / (len(a) + len(b) - shared)


def sketches(docs: DataFrame, words: int = WORDS, count: int = SKETCHES, picks: int = PICKS) -> DataFrame:
    """``doc_id``, number of word runs, digest of the word sequence and Order MinHash sketches.

    ``docs`` has ``doc_id`` and ``text``. Texts shorter than ``words`` have no sketches."""
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(BASE))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, starts = hasher(part["text"])
                sizes, digests, all_sketches = [], [], []
                for s, e in zip(starts[:-1], starts[1:]):
                    own = hashes[s:e]
                    place = np.arange(1, e - s + 1, dtype=np.uint64)
                    digests.append(np.array([mix(own + place * np.uint64(BASE)).sum(), mix(own ^ mix(place)).sum()]).tobytes())
                    found = runs(own, words)
                    sizes.append(len(found))
                    labelled = mix(found + occurrences(found).astype(np.uint64)) if len(found) else found
                    all_sketches.append(order_sketch(labelled, seeds, picks).view(np.int64) if len(found) else [])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()),
                     pa.array(all_sketches, pa.list_(pa.int64()))], ["doc_id", "runs", "digest", "sketches"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, runs int, digest binary, sketches array<long>")


def verified(pairs: DataFrame, texts: DataFrame, words: int = WORDS, threshold: float = SIMILARITY) -> DataFrame:
    """The pairs ``(a, b)`` whose texts align to a similarity of at least ``threshold``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in slices(batch, "text_a", "text_b"):
                left, i = hasher(part["text_a"])
                right, j = hasher(part["text_b"])
                score = [similarity(runs(left[i[k]:i[k + 1]], words), runs(right[j[k]:j[k + 1]], words), threshold)
                         for k in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays([part["a"], part["b"], pa.array(score, pa.float64())], ["a", "b", "similarity"])

    kind = pairs.schema["a"].dataType.simpleString()
    with_texts = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                  .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(
        align, f"a {kind}, b {kind}, similarity double").where(F.col("similarity") >= threshold)


def labelled_runs(texts: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``run``: every word run of each text, labelled with how often it stood before."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, starts = hasher(part["text"])
                found = [runs(hashes[s:e], words) for s, e in zip(starts[:-1], starts[1:])]
                text = np.repeat(np.arange(len(found)), [len(r) for r in found])
                labelled = np.concatenate([mix(r + occurrences(r).astype(np.uint64)) for r in found])
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(text)), pa.array(labelled.view(np.int64))],
                                                 ["doc_id", "run"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, run long")


def rare_pairs(members: DataFrame, texts: DataFrame, words: int = WORDS, threshold: float = SIMILARITY) -> DataFrame:
    """All pairs ``(a, b)`` of different ``root`` that can reach ``threshold``, and few others.

    ``members`` has ``doc_id``, ``runs`` and ``root``. Two texts that must share m runs also share one of the
    first ``runs - m + 1`` of each, when all texts put their runs in the same order. With the rarest first, runs
    of a common template come last and bring no pairs, unless the template alone makes texts similar. As m
    depends on both sizes, every class of partner sizes has its own keys."""
    held = labelled_runs(texts_of(texts, members.select("doc_id")), words)
    holders = held.groupBy("run").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    common = held.join(holders, "run").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("holders", "run"))).alias("common"))
    step, size = math.log1p(SIZE_STEP), F.col("runs")
    smallest = F.floor(F.log(size * threshold) / step - 1e-9).cast("int")
    largest = F.floor(F.log(size / threshold) / step + 1e-9).cast("int")
    needed = F.ceil(threshold / (1 + threshold) * (size + F.greatest(F.exp(F.col("other") * step), size * threshold)) - 1e-6)
    reach = (F.size("common") + 1 - needed).cast("int")  # runs that no other text holds come first and need no key
    keys = saved(common.join(members, "doc_id").select(
        "*", F.floor(F.log(size) / step).cast("int").alias("own"), F.explode(F.sequence(smallest, largest)).alias("other")).where(
        reach > 0).select("doc_id", "root", "own", "other", F.explode(F.slice("common", F.lit(1), reach)).alias("key")).select(
        "doc_id", "root", "own", "other", "key.run"), "rare")
    small = keys.where("own <= other").select(F.xxhash64("run", "own", "other").alias("key"), F.col("doc_id").alias("a"), F.col("root").alias("root_a"))
    large = keys.where("own >= other").select(F.xxhash64("run", "other", "own").alias("key"), F.col("doc_id").alias("b"), F.col("root").alias("root_b"))
    # roots meet before their members do, so that a large class makes no pairs within itself
    met = small.select("key", "root_a").distinct().join(large.select("key", "root_b").distinct(), "key").where("root_a <> root_b")
    return small.join(met, ["key", "root_a"]).join(large, ["key", "root_b"]).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS,
                threshold: float = SIMILARITY) -> DataFrame:
    """One row per input row: ``doc_id``, ``class_id`` (smallest id of its class), ``kept``.

    Texts with the same words (ASCII letters in any case) are one class from the start and
    are compared once. Of the texts that share a sketch value, the one with most such
    company leads, and the others are compared with it, so a group of any size needs as many
    comparisons as it has members. Members unlike their leader choose a second one, which is
    compared with the whole group again. Where the others of a group are then still in several
    classes, they are compared with all texts of other classes that share a rare run. Texts under
    ``words`` words, empty and null ones only join equal ones. Rows with a null id are left
    out; texts that share an id share its class."""
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    everyone = saved(sketches(docs, words), "sketches")
    distinct = saved(everyone.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("runs").alias("runs"), F.first("sketches").alias("sketches")), "texts")
    places = distinct.select("doc_id", "runs", F.explode("sketches").alias("place"))
    shared = places.groupBy("place").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    members = saved(places.join(shared, "place").groupBy("doc_id").agg(
        F.first("runs").alias("runs"), F.sum("company").alias("weight"), F.collect_list("place").alias("places")), "members")
    places = members.select("doc_id", "runs", "weight", F.explode("places").alias("place"))
    texts = saved(texts_of(docs, members.select("doc_id")), "candidates")

    left, links = places.withColumn("before", F.lit(None).cast(places.schema["doc_id"].dataType)), None
    for last in range(PASSES - 1, -1, -1):
        heads = left.groupBy("place").agg(F.max(F.struct("weight", "doc_id", "runs")).alias("head"), F.first("before").alias("before"))
        led = saved(places.join(heads, "place").where("doc_id <> head.doc_id").select(
            F.col("head.doc_id").alias("a"), F.col("head.runs").alias("runs_a"), F.col("doc_id").alias("b"),
            "runs", "weight", "place", "before"), "led")
        alike = F.least("runs", "runs_a") >= threshold * F.greatest("runs", "runs_a")  # else they can't reach it
        found = saved(verified(led.where(alike).select("a", "b").distinct(), texts, words, threshold).select("a", "b"), "found")
        links = found if links is None else links.union(found)
        if last:
            left = led.join(found, ["a", "b"], "left_anti").select(
                F.col("b").alias("doc_id"), "runs", "weight", "place", F.col("a").alias("before"))
    roots = components(links)
    others = saved(led.where("b <> before").select(F.col("b").alias("id"), "runs", "place").join(roots, "id", "left").select(
        F.col("id").alias("doc_id"), "runs", "place", F.coalesce("root", "id").alias("root")), "others")
    open_ = others.groupBy("place").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    unsettled = saved(others.join(open_, "place", "left_semi").select("doc_id", "runs", "root").distinct(), "unsettled")
    pairs = saved(rare_pairs(unsettled, texts, words, threshold), "pairs")
    found = saved(verified(pairs, texts, words, threshold).select("a", "b"), "found")
    roots = components(roots.toDF("a", "b").union(found))
    known = everyone.select("doc_id", "digest").join(distinct.select("digest", F.col("doc_id").alias("first")), "digest")
    known = known.join(roots.withColumnRenamed("id", "first"), "first", "left")
    class_id = F.coalesce("root", "first")
    return known.select("doc_id", class_id.alias("class_id"), (F.col("doc_id") == class_id).alias("kept"))


def texts_of(docs: DataFrame, ids: DataFrame, cells: int = 1 << 20) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``.

    A broadcast table of at most ``cells`` hash cells first drops most other texts where they
    are read, so that few texts are shuffled for the exact join."""
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(cells)).cast("int")
    used = ids.select(cell.alias("__cell")).distinct()
    return docs.join(F.broadcast(used), cell == F.col("__cell"), "left_semi").join(ids, "doc_id", "left_semi")


def near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_copies(load(spark, tables, "documents", ["doc_id", "text"]))
