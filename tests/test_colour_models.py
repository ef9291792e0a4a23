"""Colour classifiers on made-up swatches."""

from __future__ import annotations

import numpy as np
from fieldkit.plans import colour


def swatches(spark, n=600):
    """Swatches named by their strongest channel, a tenth of them wrongly, so that trees grow deep."""
    rng = np.random.default_rng(2)
    rgb = rng.integers(0, 256, (n, 3))
    names = np.where(rng.random(n) < 0.1, rng.integers(0, 3, n), rgb.argmax(axis=1))
    rows = [(*map(int, c), ["red", "green", "blue"][k]) for c, k in zip(rgb, names)]
    return {"colour_samples": spark.createDataFrame(rows + rows[:20], "R int, G int, B int, Label string").coalesce(2)}


def test_forest_names_every_test_swatch(spark):
    tables = swatches(spark)
    test = colour.colour_train_test_split(spark, tables).where("split = 'test'").drop("split")
    found = colour.random_forest_colour(spark, tables).localCheckpoint()
    for name in ("rgb", "lab"):
        own = found.where(found.features == name)
        assert sorted(own.select("R", "G", "B", "Label").collect()) == sorted(test.collect())
        assert own.where("predicted = Label").count() / own.count() > 0.65
    assert sorted(found.collect()) == sorted(colour.random_forest_colour(spark, tables).collect())


def test_accuracy_of_every_model(spark):
    tables = swatches(spark)
    found = {r.model: r for r in colour.colour_models(spark, tables).collect()}
    assert set(found) == {"bayes_rgb", "bayes_lab", "bayes_hsv", "knn_rgb", "knn_lab", "forest_rgb", "forest_lab"}
    own = colour.random_forest_colour(spark, tables).where("features = 'rgb'").collect()
    assert found["forest_rgb"].n_test == len(own)
    assert abs(found["forest_rgb"].accuracy - np.mean([r.predicted == r.Label for r in own])) < 1e-12


def test_reading_accuracies_again_grows_no_forest(spark):
    found = colour.colour_models(spark, swatches(spark, 200))
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()
