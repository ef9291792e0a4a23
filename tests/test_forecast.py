"""Forecast, ranking, projection and sketches against NumPy and exact counts."""

from __future__ import annotations

import numpy as np
import pytest

from fieldkit.ml.projection import pca_columns
from fieldkit.plans import forum
from fieldkit.sources.tables import load


def test_projection_matches_eigenvectors(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(200, 4)) @ np.diag([5.0, 3.0, 1.0, 0.2]) @ np.linalg.qr(rng.normal(size=(4, 4)))[0]
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "i int, a double, b double, c double, d double")
    got = pca_columns(df, list("abcd")).orderBy("i").select("pc1", "pc2").toPandas().to_numpy()
    axes = np.linalg.eigh(np.cov(x.T))[1][:, ::-1][:, :2]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]])
    assert np.allclose(got, (x - x.mean(axis=0)) @ axes, atol=1e-8)


def test_sketches_are_near_exact_values(spark, sf001):
    rows = load(spark, sf001, "forum_comments", ["id", "subreddit", "author", "score"]).toPandas()
    exact = {r.subreddit: r.n_authors if "n_authors" in r else r[1] for r in forum.forum_distinct_authors(spark, sf001).collect()}
    for r in forum.approx_distinct_authors(spark, sf001).collect():
        assert abs(r.approx_authors - exact[r.subreddit]) <= max(1, 0.05 * exact[r.subreddit])
    scores = {s: np.sort(g["score"].dropna().to_numpy()) for s, g in rows.groupby("subreddit")}
    for r in forum.approx_score_quantiles(spark, sf001).collect():
        own = scores[r.subreddit]
        for value, q in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            low, high = np.searchsorted(own, value, "left") / len(own), np.searchsorted(own, value, "right") / len(own)
            assert low - 0.01 <= q <= high + 0.01
