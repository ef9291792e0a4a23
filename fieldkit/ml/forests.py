"""Forests of classification trees, grown level by level, with out-of-bag votes.

Every row is stored once. Where a row stands in each tree follows from the splits found so far, and how often it is in a
tree's bootstrap sample from a hash of the row: Poisson(1), the large-sample form of drawing n rows with replacement.
A level takes two passes over the rows:

1. every open node gets its class totals and the range of each feature; it becomes a leaf, or draws
   ``max_features`` features that vary and thresholds inside their ranges;
2. class totals on both sides of each threshold give the split with the lowest weighted Gini impurity.

Extremely randomised trees (Geurts, Ernst & Wehenkel 2006) draw one random threshold for each feature; the trees of a
random forest compare ``GRID`` evenly spaced ones. Tasks send sums for their nodes, never rows.

:func:`forest_predictions` grows only the top of the trees in this way, down to nodes of ``CELL`` rows. The rows of such a
node then meet in one task, which grows the rest of the tree and lets it vote. No process holds the forest or a whole tree."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 15
CELL = 1 << 15  # rows of a node that one task grows further
CELL_SUMS = 1 << 21  # class totals that such a task compares at a time
PAIRS = 200_000  # rows times trees worked on at a time
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])  # further ones are below the precision


def _random(*parts: np.ndarray | int) -> np.ndarray:
    """Even numbers from 0 to below 1 that depend on all ``parts``."""
    x = np.uint64(0)
    with np.errstate(over="ignore"):
        for part in parts:
            x = (x ^ np.asarray(part).astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            x = x ^ (x >> np.uint64(31))
    return (x >> np.uint64(11)) / float(1 << 53)


@dataclass
class Forest:
    """``levels`` hold the nodes of all trees by depth: ``(ids, feature, threshold, label)``, feature -1 for leaves and -2
    for those that were not split only because they have fewer rows than asked for. The children of the i-th node of a level are 2 i (value up to the threshold) and 2 i + 1 in the next one."""
    trees: int
    classes: int
    seed: int
    levels: list[tuple[np.ndarray, ...]] = field(default_factory=list)

    def weights(self, rows: np.ndarray) -> np.ndarray:
        """How often each row (by its hash) is in the sample of each tree."""
        return np.searchsorted(POISSON, _random(self.seed, np.arange(self.trees)[None, :], rows[:, None]), side="right")

    def walk(self, x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``row``, ``tree`` and ``node`` of the chosen (row, tree) pairs that are in no leaf yet, and all leaves' labels, else -1."""
        row, tree = np.nonzero(chosen)
        node, labels = tree, np.full(chosen.shape, -1)
        for ids, feature, threshold, label in self.levels:
            at = np.minimum(np.searchsorted(ids, node), len(ids) - 1)
            grown = ids[at] == node  # a tree whose sample is empty has no nodes
            row, tree, node, at = row[grown], tree[grown], node[grown], at[grown]
            ended = feature[at] < 0
            labels[row[ended], tree[ended]] = label[at[ended]]
            row, tree, at = row[~ended], tree[~ended], at[~ended]
            node = 2 * at + (x[row, feature[at]] > threshold[at])
        return row, tree, node, labels


def _slices(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    step = max(1, PAIRS // trees)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            yield part, part["x"].flatten().to_numpy().reshape(part.num_rows, -1)


def _merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Class totals added up and ranges joined for each node id."""
    ids, totals, low, high = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(ids, kind="stable")
    ids, starts = np.unique(ids[order], return_index=True)
    return ids, np.add.reduceat(totals[order], starts), np.minimum.reduceat(low[order], starts), np.maximum.reduceat(high[order], starts)


def _lists(values: np.ndarray) -> pa.Array:
    flat = np.ascontiguousarray(values, np.float64).reshape(len(values), -1)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], pa.array(flat.ravel()))


def _splits(draw: Callable, low: np.ndarray, high: np.ndarray, m: int, grid: int, random_thresholds: bool) -> tuple[np.ndarray, np.ndarray]:
    """``m`` features that vary in each node and thresholds inside their ranges; ``draw(purpose, features)`` gives random numbers."""
    varies = high > low
    picked = np.argsort(np.where(varies, draw(1, np.arange(low.shape[1])), 2.0), axis=1, kind="stable")[:, :m]
    missing = ~np.take_along_axis(varies, picked, axis=1)
    low, high = (np.take_along_axis(v, picked, axis=1)[:, :, None] for v in (low, high))
    place = draw(2, picked)[:, :, None] if random_thresholds else np.arange(1, grid + 1) / (grid + 1)
    threshold = low + place * (high - low)
    threshold = np.where(threshold < high, threshold, low)  # so that both sides get a row
    threshold[missing] = np.inf
    return picked, threshold


def _purest(held: np.ndarray) -> np.ndarray:
    """Place of the threshold with the lowest weighted Gini impurity, from class totals by node, feature and bin."""
    left = held.cumsum(axis=2)[:, :, :-1]
    right = held.sum(axis=2, keepdims=True) - left
    impurity = 0
    for part in (left, right):
        n = part.sum(axis=3)
        impurity = impurity + np.where(n > 0, n - (part ** 2).sum(axis=3) / np.maximum(n, 1), np.inf)
    return impurity.reshape(len(held), -1).argmin(axis=1)


def _candidates(width: int, max_features: int | None) -> int:
    return min(width, max_features or max(1, int(math.sqrt(width))))


def grow_forest(rows: DataFrame, classes: int, trees: int = 200, seed: int = 42, random_thresholds: bool = False,
                max_features: int | None = None, min_split: int = 2, grid: int = GRID) -> Forest:
    """Trees of any depth on ``rows`` with ``row`` (a hash that tells rows apart), ``y`` (0 to ``classes`` - 1) and ``x`` (features,
    none null). Results depend on the rows and the seed only, not on how rows are ordered or dealt out.

    The forest is held by the driver and by every task, as any model that is applied; it has at most two nodes
    for each row in a tree's sample, and as a rule far fewer."""
    forest = Forest(trees, classes, seed)
    first = rows.select(F.size("x")).first()
    if first is None:
        return forest
    width = first[0]
    m = _candidates(width, max_features)
    grid = 1 if random_thresholds else grid
    bins = grid + 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for part, x in _slices(batches, trees):
            weights = forest.weights(part["row"].to_numpy())
            row, tree, node, _ = forest.walk(x, weights > 0)
            totals = np.zeros((len(row), classes + 1))
            totals[np.arange(len(row)), part["y"].to_numpy()[row]] = weights[row, tree]
            totals[:, -1] = 1
            if len(row):
                parts.append((node, totals, x[row], x[row]))
                parts = [_merged(parts)]
        for ids, totals, low, high in parts:
            yield pa.RecordBatch.from_arrays([pa.array(ids), _lists(np.concatenate([totals, low, high], axis=1))], ["id", "part"])

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        depth = len(forest.levels)
        for batch in batches:
            values = batch["parts"].flatten().flatten().to_numpy().reshape(-1, classes + 1 + 2 * width)
            ids = np.repeat(batch["id"].to_numpy(), np.diff(batch["parts"].offsets.to_numpy()))
            ids, totals, low, high = _merged([(ids, *np.split(values, [classes + 1, classes + 1 + width], axis=1))])
            leaf = ((totals[:, :-1] > 0).sum(axis=1) < 2) | ~(high > low).any(axis=1)
            leaf = np.where(leaf, 1, np.where(totals[:, -1] < min_split, 2, 0))
            picked, threshold = _splits(lambda purpose, features: _random(seed, purpose, depth, ids[:, None], features),
                                        low, high, m, grid, random_thresholds)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(leaf), pa.array(totals[:, :-1].argmax(axis=1)),
                                              _lists(picked), _lists(threshold)], ["id", "leaf", "label", "picked", "threshold"])

    while True:
        found = rows.mapInArrow(summed, "id long, part array<double>").groupBy("id").agg(F.collect_list("part").alias("parts"))
        level = found.mapInArrow(drawn, "id long, leaf long, label long, picked array<double>, threshold array<double>").toArrow()
        if not level.num_rows:
            return forest
        level = level.sort_by("id").combine_chunks()
        ids, leaf, label = (level[c].to_numpy() for c in ("id", "leaf", "label"))
        picked = level["picked"].combine_chunks().flatten().to_numpy().reshape(len(ids), m).astype(np.int64)
        threshold = level["threshold"].combine_chunks().flatten().to_numpy().reshape(len(ids), m, grid)
        open_ = leaf == 0
        feature, cut = -leaf, np.zeros(len(ids))
        if open_.any():
            def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for part, x in _slices(batches, trees):
                    weights = forest.weights(part["row"].to_numpy())
                    row, tree, node, _ = forest.walk(x, weights > 0)
                    at = np.searchsorted(ids, node)
                    row, tree, at = (v[open_[at]] for v in (row, tree, at))
                    side = (x[row[:, None], picked[at]][:, :, None] > threshold[at]).sum(axis=2)
                    slot = ((at[:, None] * m + np.arange(m)) * bins + side) * classes + part["y"].to_numpy()[row][:, None]
                    slots, back = np.unique(slot.ravel(), return_inverse=True)
                    total = np.bincount(back, np.repeat(weights[row, tree], m), len(slots))
                    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total)], ["slot", "total"])

            size = m * bins * classes

            def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    held = np.zeros((batch.num_rows, size))
                    cells = batch["cells"].flatten()
                    owner = np.repeat(np.arange(batch.num_rows), np.diff(batch["cells"].offsets.to_numpy()))
                    held[owner, cells.field("slot").to_numpy() % size] = cells.field("total").to_numpy()
                    best = _purest(held.reshape(-1, m, bins, classes))
                    yield pa.RecordBatch.from_arrays([batch["node"], pa.array(best)], ["node", "best"])

            cells = rows.mapInArrow(counted, "slot long, total double").groupBy("slot").agg(F.sum("total").alias("total"))
            nodes = cells.groupBy(F.floor(F.col("slot") / size).alias("node")).agg(F.collect_list(F.struct("slot", "total")).alias("cells"))
            node, best = (c.to_numpy() for c in nodes.mapInArrow(decided, "node long, best long").toArrow().columns)
            feature[node], cut[node] = picked[node, best // grid], threshold[node, best // grid, best % grid]
        forest.levels.append((ids, feature, cut, label))
        if not open_.any():
            return forest


def forest_votes(forest: Forest, rows: DataFrame, keep: Sequence[str | Column], out_of_bag: bool = False) -> DataFrame:
    """``keep``, ``trees_out`` and ``code``: how many trees vote on each row and their most frequent label (the lowest on a
    tie, null without votes). ``out_of_bag`` leaves out trees whose sample has the row. ``rows`` has ``row`` and ``x``."""
    kept = rows.select(F.struct(*keep).alias("kept"), "row", "x")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _slices(batches, forest.trees):
            chosen = forest.weights(part["row"].to_numpy()) == 0 if out_of_bag else np.ones((len(x), forest.trees), bool)
            labels = forest.walk(x, chosen)[3]
            votes = np.stack([(labels == c).sum(axis=1) for c in range(forest.classes)], axis=1)
            count = votes.sum(axis=1)
            yield pa.RecordBatch.from_arrays([part["kept"], pa.array(count), pa.array(votes.argmax(axis=1).astype(np.int32), mask=count == 0)],
                                             ["kept", "trees_out", "code"])

    voted = kept.mapInArrow(vote, f"kept {kept.schema['kept'].dataType.simpleString()}, trees_out long, code int")
    return voted.select("kept.*", "trees_out", "code")


def _grow_cell(cell: int, x: np.ndarray, y: np.ndarray, weight: np.ndarray, classes: int, seed: int, m: int, grid: int,
               random_thresholds: bool) -> Forest:
    """The rest of a tree below one node, as a forest of one tree."""
    forest = Forest(1, classes, seed)
    node = np.zeros(len(x), np.int64)
    step = max(1, CELL_SUMS // (m * (grid + 1) * classes))
    while len(node):
        order = np.argsort(node, kind="stable")
        x, y, weight = x[order], y[order], weight[order]
        ids, starts, at = np.unique(node[order], return_index=True, return_inverse=True)
        low, high = (f.reduceat(x, starts).astype(np.float64) for f in (np.minimum, np.maximum))
        totals = np.bincount(at * classes + y, weight, len(ids) * classes).reshape(-1, classes)
        open_ = ((totals > 0).sum(axis=1) > 1) & (high > low).any(axis=1)
        feature, cut = np.where(open_, 0, -1), np.zeros(len(ids))
        ends = np.append(starts, len(x))
        split = np.flatnonzero(open_)
        place = np.cumsum(open_) - 1
        for start in range(0, len(split), step):
            nodes = split[start:start + step]
            picked, threshold = _splits(lambda purpose, features: _random(seed, purpose, cell, len(forest.levels), ids[nodes][:, None], features),
                                        low[nodes], high[nodes], m, grid, random_thresholds)
            rows = np.arange(ends[nodes[0]], ends[nodes[-1] + 1])
            rows = rows[open_[at[rows]]]
            own = place[at[rows]] - start
            side = (x[rows[:, None], picked[own]][:, :, None] > threshold[own]).sum(axis=2)
            slot = ((own[:, None] * m + np.arange(m)) * (grid + 1) + side) * classes + y[rows][:, None]
            held = np.bincount(slot.ravel(), np.repeat(weight[rows], m), len(nodes) * m * (grid + 1) * classes)
            best = _purest(held.reshape(-1, m, grid + 1, classes))
            one = np.arange(len(nodes))
            feature[nodes], cut[nodes] = picked[one, best // grid], threshold[one, best // grid, best % grid]
        forest.levels.append((ids, feature, cut, totals.argmax(axis=1)))
        on = open_[at]
        x, y, weight, at = x[on], y[on], weight[on], at[on]
        node = 2 * at + (x[np.arange(len(x)), feature[at]] > cut[at])
    return forest


PAIR = "cell long, part long, asked boolean, row long, y int, weight int, x binary"


def forest_predictions(train: DataFrame, asked: DataFrame, keep: Sequence[str | Column], classes: int, trees: int = 200, seed: int = 42,
                       random_thresholds: bool = False, max_features: int | None = None, grid: int = GRID, out_of_bag: bool = False,
                       cell_rows: int = CELL) -> DataFrame:
    """What :func:`forest_votes` gives for the rows ``asked`` and a forest grown on ``train``, for any number of both.

    ``train`` is as in :func:`grow_forest`; in ``asked``, rows with the same ``row`` have the same features. Below nodes of
    ``cell_rows`` rows, features are compared in single precision."""
    top = grow_forest(train, classes, trees, seed, random_thresholds, max_features, cell_rows, grid)
    kept = asked.select(F.struct(*keep).alias("kept"), "row")
    if not top.levels:
        return kept.select("kept.*", F.lit(0).cast("long").alias("trees_out"), F.lit(None).cast("int").alias("code"))
    m, grid = _candidates(train.select(F.size("x")).first()[0], max_features), 1 if random_thresholds else grid
    asked = asked.select("row", "x").dropDuplicates(["row"])
    # many more rows to predict than to learn from are dealt out in parts, each with its own copy of the learnt rows
    parts = max(1, -(-asked.count() // max(train.count(), 1)))
    # leaves get numbers instead of labels: cells from 0 on, and -2 - label where the label is final
    cells, count = Forest(trees, classes, seed), 0
    for ids, feature, cut, label in top.levels:
        small = feature == -2
        cells.levels.append((ids, feature, cut, np.where(small, count + np.cumsum(small) - 1, -2 - label)))
        count += int(small.sum())

    def dealt(learnt: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, x in _slices(batches, trees):
                hashes = batch["row"].to_numpy()
                weights = cells.weights(hashes)
                chosen = weights > 0 if learnt else weights == 0 if out_of_bag else np.ones(weights.shape, bool)
                cell = cells.walk(x, chosen)[3]
                row, tree = np.nonzero(cell >= 0 if learnt else cell != -1)
                flat = np.ascontiguousarray(x[row], np.float32)
                size = flat.shape[1] * flat.itemsize
                packed = pa.Array.from_buffers(pa.binary(), len(row), [
                    None, pa.py_buffer(np.arange(len(row) + 1, dtype=np.int32) * np.int32(size)), pa.py_buffer(flat)])
                y = batch["y"].to_numpy()[row] if learnt else np.zeros(len(row))
                for part in range(parts if learnt else 1):
                    part = np.full(len(row), part) if learnt else hashes[row] % parts
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell[row, tree]), pa.array(part), pa.array(np.full(len(row), not learnt)), pa.array(hashes[row]),
                         pa.array(y.astype(np.int32)), pa.array(weights[row, tree].astype(np.int32)), packed],
                        ["cell", "part", "asked", "row", "y", "weight", "x"])
        return deal

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rows, grown = None, [], None  # rows come by cell and part, those to learn from first
        for batch in batches:
            cell, part, ask, row, y, weight = (batch[c].to_numpy(zero_copy_only=False) for c in ("cell", "part", "asked", "row", "y", "weight"))
            x = np.frombuffer(b"".join(batch["x"].to_pylist()), np.float32).reshape(len(cell), -1)
            cuts = np.flatnonzero((np.diff(cell) != 0) | (np.diff(part) != 0) | np.diff(ask)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cell)]):
                if own != (cell[start], part[start]):
                    own, rows, grown = (cell[start], part[start]), [], None
                points = x[start:end]
                if not ask[start]:
                    rows.append((points, y[start:end], weight[start:end]))
                    continue
                if grown is None:
                    grown = _grow_cell(int(own[0]), *map(np.concatenate, zip(*rows)), classes, seed, m, grid, random_thresholds)
                    rows = []
                labels = grown.walk(points, np.ones((len(points), 1), bool))[3][:, 0]
                yield pa.RecordBatch.from_arrays([pa.array(row[start:end]), pa.array(labels.astype(np.int32))], ["row", "code"])

    pairs = asked.mapInArrow(dealt(False), PAIR)
    votes = pairs.where("cell < -1").select("row", (-2 - F.col("cell")).cast("int").alias("code"))
    if count:
        tasks = max(4 * train.sparkSession.sparkContext.defaultParallelism, count * parts // 4)
        met = train.mapInArrow(dealt(True), PAIR).union(pairs.where("cell >= 0")).repartition(tasks, "cell", "part")
        grown = met.sortWithinPartitions("cell", "part", "asked").mapInArrow(vote, "row long, code int")
        votes = votes.union(grown) if any((f == -1).any() for _, f, _, _ in top.levels) else grown
    counted = votes.groupBy("row", "code").agg(F.count("*").alias("n")).groupBy("row").agg(
        F.sum("n").alias("trees_out"), F.min(F.struct(-F.col("n"), "code")).alias("first"))
    return kept.join(counted, "row", "left").select("kept.*", F.coalesce("trees_out", F.lit(0)).alias("trees_out"), F.col("first.code").alias("code"))
