"""Forests against plain Python: every split, every vote, and out-of-bag accuracy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldkit.ml import forests
from fieldkit.ml.forests import GRID, forest_predictions, forest_votes, grow_forest
from fieldkit.plans import climate

SCHEMA = "row long, y int, x array<double>"
CLASSES, TREES = 3, 12


@pytest.fixture(scope="module")
def rows():
    """Made-up points in three overlapping clouds; the last feature never varies."""
    rng = np.random.default_rng(6)
    return [(int(i * 7919), int(y), [*(rng.normal(size=3) + [2 * y, -y, 0]).round(2).tolist(), 1.0])
            for i, y in enumerate(rng.integers(0, CLASSES, 240))]


def gini(rows):
    n = sum(w for _, w in rows)
    totals = Counter()
    for (_, y, _), w in rows:
        totals[y] += w
    return n - sum(t * t for t in totals.values()) / n


def leaf(forest, tree, x):
    """Label of the leaf that ``x`` reaches, by looking up one node after the other."""
    node = tree
    for ids, feature, threshold, label in forest.levels:
        at = ids.tolist().index(node)
        if feature[at] < 0:
            return label[at]
        node = 2 * at + (x[feature[at]] > threshold[at])


@pytest.mark.parametrize("random_thresholds", [False, True])
def test_splits_and_votes(spark, rows, random_thresholds):
    df = spark.createDataFrame(rows, SCHEMA)
    forest = grow_forest(df.repartition(5), CLASSES, TREES, 3, random_thresholds, max_features=4)
    weights = forest.weights(np.array([r[0] for r in rows]))
    assert abs(weights.mean() - 1) < 0.1 and weights.max() > 2
    inside = {(0, t): [(r, w) for r, w in zip(rows, weights[:, t]) if w] for t in range(TREES)}
    for depth, (ids, feature, threshold, label) in enumerate(forest.levels):
        assert {(depth, i) for i in ids.tolist()} == {k for k in inside if k[0] == depth}
        for at, node in enumerate(ids.tolist()):
            own = inside[depth, node]
            if feature[at] < 0:
                assert len({r[1] for r, _ in own}) == 1 or len({tuple(r[2]) for r, _ in own}) == 1
                assert label[at] == min(Counter({y: sum(w for r, w in own if r[1] == y) for y in range(CLASSES)}).most_common(),
                                        key=lambda c: (-c[1], c[0]))[0]
                continue
            sides = [[x for x in own if (x[0][2][feature[at]] > threshold[at]) == right] for right in (False, True)]
            assert all(sides)
            inside[depth + 1, 2 * at], inside[depth + 1, 2 * at + 1] = sides
            if not random_thresholds:  # all features are looked at, so no other threshold of the grid is better
                found = sum(map(gini, sides))
                for j in range(3):
                    low, high = (f(r[2][j] for r, _ in own) for f in (min, max))
                    for cut in low + np.arange(1, GRID + 1) / (GRID + 1) * (high - low):
                        parts = [[x for x in own if (x[0][2][j] > cut) == right] for right in (False, True)]
                        assert not all(parts) or sum(map(gini, parts)) >= found - 1e-9
    for out_of_bag in (False, True):
        got = {r.row: r for r in forest_votes(forest, df, ["row"], out_of_bag).collect()}
        for r, own in zip(rows, weights):
            votes = Counter(leaf(forest, t, r[2]) for t in range(TREES) if not out_of_bag or own[t] == 0)
            best = min(votes, key=lambda c: (-votes[c], c)) if votes else None
            assert (got[r[0]].trees_out, got[r[0]].code) == (sum(votes.values()), best)


def test_forests_do_not_depend_on_the_order_of_rows(spark, rows):
    grown = [grow_forest(spark.createDataFrame(data, SCHEMA).repartition(n), CLASSES, 5, 1).levels for data, n in ((rows, 1), (rows[::-1], 6))]
    assert all(np.array_equal(a, b) for one, other in zip(*grown) for a, b in zip(one, other))


def test_forests_without_rows_or_with_one(spark, rows):
    empty = spark.createDataFrame([], SCHEMA)
    assert grow_forest(empty, CLASSES, 5).levels == []
    one = grow_forest(spark.createDataFrame(rows[:1], SCHEMA), CLASSES, 5)
    votes = forest_votes(one, spark.createDataFrame(rows[:3], SCHEMA), ["row"]).collect()
    assert {r.code for r in votes} == {rows[0][1]} and votes[0].trees_out < 5  # some samples are empty


def test_cities_from_climates(spark, monkeypatch):
    """Both forests and the voting ensemble, on made-up climates of four cities."""
    rng = np.random.default_rng(9)
    data = [(f"CA{s:03d}", 1990 + y, None if s % 5 == 4 else f"city {s % 4}", *(rng.normal(size=48) + 2 * (np.arange(48) % 4 == s % 4)).tolist())
            for s in range(40) for y in range(8)]
    table = spark.createDataFrame(data, ["station", "year", "city_label", *climate.FEATURES]).withColumn("year", F.col("year").cast("int"))
    monkeypatch.setattr(climate, "station_year_features", lambda spark, folder: table)
    truth = {(r[0], r[1]): f"city {int(r[0][2:]) % 4}" for r in data}
    found = climate.forest_out_of_bag(spark, {"climate_years": table.limit(0)}, trees=30)
    shares = {r.model: (r.n, r.accuracy) for r in climate.out_of_bag_accuracy(found).collect()}
    own = [r for r in found.collect() if r.trees_out]
    for model in ("random_forest", "extra_trees"):
        hits = [r.predicted_city == r.city_label for r in own if r.model == model]
        assert shares[model] == (len(hits), pytest.approx(np.mean(hits))) and len(hits) >= 250 and np.mean(hits) > 0.9
    held, unlabelled = climate.ensemble_predictions(table, trees=30)
    for part, least in ((held, 30), (unlabelled, 64)):
        part = part.collect()
        assert len(part) >= least and np.mean([truth[r.station, r.year] == r.predicted_city for r in part]) > 0.9


@pytest.mark.parametrize("cell_rows", [100, 1000])
def test_predictions_without_holding_the_forest(spark, rows, cell_rows):
    """Votes, also out of bag, wherever a task takes over; repeated rows get one row each."""
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).localCheckpoint()
    held = grow_forest(df, CLASSES, TREES, 3)
    counted = {r.row: r.trees_out for r in forest_votes(held, df, ["row"], out_of_bag=True).collect()}
    got = forest_predictions(df, df.union(df), ["row", "y"], CLASSES, TREES, 3, out_of_bag=True, cell_rows=cell_rows).collect()
    assert len(got) == 2 * len(rows) and all(r.trees_out == counted[r.row] and (r.code is None) == (r.trees_out == 0) for r in got)
    assert np.mean([r.code == r.y for r in got]) > 0.7
    few = df.where("row < 300000")  # more rows to predict than to learn from
    got = [forest_predictions(few.repartition(n), df, ["row", "y"], CLASSES, TREES, 3, cell_rows=cell_rows).collect() for n in (1, 4)]
    assert sorted(got[0]) == sorted(got[1]) and {r.trees_out for r in got[0]} == {TREES} and len(got[0]) == len(rows)
    assert np.mean([r.code == r.y for r in got[0]]) > 0.6


def test_no_process_holds_a_forest_of_many_rows(spark, rows, monkeypatch):
    """Nodes that reach the driver depend on the size of cells, not on the number of rows."""
    grown = []
    monkeypatch.setattr(forests, "grow_forest", lambda *a, **k: grown.append(grow_forest(*a, **k)) or grown[-1])
    df = spark.createDataFrame(rows, SCHEMA).localCheckpoint()
    forest_predictions(df, df, ["row"], CLASSES, TREES, 3, cell_rows=1000).collect()
    assert sum(len(ids) for ids, *_ in grown[0].levels) == TREES
