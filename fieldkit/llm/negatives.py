"""Hard negatives for contrastive training: other-class rows that score almost as high as a positive.

An anchor's positives are its best rows of the same label. Each of them sets an upper limit for its
negatives, and these limits cut the scores into slots that do not overlap. Every task keeps the best
rows of each slot only. Joined from a positive's slot downwards, the slots answer its window, however much the
windows of an anchor overlap. Anchors are a set of queries that is compared with all rows in blocks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.llm.scratch import saved

BLOCK = 8192  # anchors that are sent to the tasks at a time
CELLS = 1 << 20  # scores computed at a time
ROWS = 4096  # rows compared at a time
SCALE = 256
EXACT = 1 << 53
LARGEST = 1 << 25  # products of 4,096 such components fit 64 bits


def vectors(column: pa.Array, scale: int = SCALE) -> np.ndarray:
    """Rows of whole numbers ``floor(scale * x)``, held within ``LARGEST``; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = np.clip(np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)), -LARGEST, LARGEST)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all pairs of rows."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width < EXACT:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.T.astype(np.int64)


def best(score: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, column)`` of the ``k`` highest allowed scores of each row; ties go to the first columns."""
    low = np.iinfo(np.int64).min
    held = np.where(allowed, score, low)
    if held.shape[1] > k:
        least = np.partition(held, held.shape[1] - k, axis=1)[:, [held.shape[1] - k]]
        above = held > least
        tied = held == least
        allowed = allowed & (above | tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    return np.nonzero(allowed)


@dataclass
class Anchors:
    """A block of anchors. ``limits`` are each anchor's upper limits in descending order: slot ``s`` ranges from the
    s-th limit down to above the next one, the last slot to ``lowest``. Without limits, one slot takes the rows
    of the anchor's own label; with limits, the slots take those of other labels."""
    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    limits: np.ndarray | None = None
    lowest: np.ndarray | None = None

    def search(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        """``(anchor, slot, id, score)`` of the best ``k`` of these rows in each slot."""
        order = np.argsort(ids, kind="stable")
        ids, labels, rows = ids[order], labels[order], rows[order]
        step = max(1, CELLS // max(1, len(ids)))
        for at in range(0, len(self.ids), step):
            part = slice(at, at + step)
            score = scores(self.rows[part], rows)
            same = self.labels[part, None] == labels
            if self.limits is None:
                slots = [same & (self.ids[part, None] != ids)]
            else:
                upper = self.limits[part]
                lower = np.concatenate([upper[:, 1:], self.lowest[part, None] - 1], axis=1)
                slots = [~same & (score <= upper[:, [s]]) & (score > lower[:, [s]]) for s in range(upper.shape[1])]
            for slot, allowed in enumerate(slots):
                i, j = best(score, allowed, k)
                yield self.ids[at + i], np.full(len(i), slot), ids[j], score[i, j]


def _best_by_slot(rows: DataFrame, anchors: Anchors, k: int, scale: int) -> DataFrame:
    """The best ``k`` rows of each anchor and slot: ``anchor, slot, id, score, place`` (from 1). Every task
    sends ``k`` rows of a slot at most."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                own = part["id"].to_numpy(), part["label"].to_numpy(), vectors(part["vector"], scale)
                found = [np.concatenate(x) for x in zip(kept, *anchors.search(*own, k))]
                order = np.lexsort((found[2], -found[3], found[1], found[0]))
                kept = [x[order] for x in found]
                at, new = np.arange(len(order)), np.ones(len(order), bool)
                new[1:] = (np.diff(kept[0]) != 0) | (np.diff(kept[1]) != 0)
                few = at - np.maximum.accumulate(np.where(new, at, 0)) < k
                kept = [x[few] for x in kept]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in kept], ["anchor", "slot", "id", "score"])

    found = rows.mapInArrow(combine, "anchor long, slot long, id long, score long")
    ranked = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, ranks from 1.

    ``rows`` has whole numbers ``vec_id`` and ``label``, and vectors ``embedding``. A score is the inner product of two vectors
    of whole numbers ``floor(scale * x)``. Positives are the ``positives`` best other rows of the anchor's label; each one's
    negatives are the ``negatives`` best rows of other labels with at least ``percent`` and at most 100 % of its score. Ties
    go to the smaller id. Rows with a null id, label or vector, or with a component that is null or not finite,
    take no part. Shorter vectors count as if they ended in zeros, numbers beyond ``LARGEST`` as that. A positive without negatives has no row.

    The driver holds ``block`` anchors at a time, each of which gets the results of one pass for positives and
    one for negatives. Repeated ids are separate rows, but only rows with another id than the anchor count."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    data = usable.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), value.alias("vector"))
    chosen = usable.where(is_anchor).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), value.alias("vector"))
    blocks = 1 + chosen.select("id").distinct().count() // block
    result = None
    for b in range(blocks):
        table = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).dropDuplicates(["id"]).toArrow().combine_chunks()
        ids, labels = (table[c].to_numpy() for c in ("id", "label"))
        held = table["vector"].combine_chunks()
        anchors = Anchors(ids, labels, vectors(held, scale))
        found = saved(_best_by_slot(data, anchors, positives, scale), "positives")
        part = saved(_windows(found, data, anchors, positives, negatives, percent, scale), "negatives")
        result = part if result is None else result.union(part)
    return result


def _windows(found: DataFrame, data: DataFrame, anchors: Anchors, positives: int, negatives: int, percent: int, scale: int) -> DataFrame:
    """The negatives of each positive in ``found``, for one block of anchors."""
    order = np.argsort(anchors.ids)
    anchor, place, score = (c.to_numpy() for c in found.select("anchor", "place", "score").toArrow().columns)
    at = order[np.searchsorted(anchors.ids[order], anchor)]
    least = np.full(len(order), np.iinfo(np.int64).max)
    np.minimum.at(least, at, score)
    # anchors with fewer positives end in slots without rows
    anchors.limits = np.repeat(np.where(least == np.iinfo(np.int64).max, np.iinfo(np.int64).min + 1, least)[:, None], positives, axis=1)
    anchors.limits[at, place - 1] = score
    anchors.lowest = np.minimum(-(-percent * anchors.limits[:, -1] // 100), anchors.limits[:, -1] + 1)
    slots = _best_by_slot(data, anchors, negatives, scale)
    # slots follow each other downwards, so what lies from a slot on is in order of score
    merged = slots.groupBy("anchor").agg(F.sort_array(F.collect_list(
        F.struct("slot", (-F.col("score")).alias("down"), "id"))).alias("all"))  # at most positives * negatives rows
    below = F.slice(F.filter("all", lambda x: x.slot >= F.col("place") - 1), 1, negatives)
    window = F.filter(below, lambda x: -100 * x.down >= percent * F.col("score"))
    rows = found.withColumnRenamed("id", "positive").join(merged, "anchor").select(
        "anchor", "positive", "score", F.posexplode(window).alias("at", "negative"))
    return rows.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), (F.col("at") + 1).cast("int").alias("rank"),
                       F.col("negative.id").alias("negative_id"), F.col("score").alias("positive_score"),
                       (-F.col("negative.down")).alias("negative_score"))
