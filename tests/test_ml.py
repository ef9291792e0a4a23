"""Learners against brute-force versions and accuracy floors on data built here."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from fieldkit.ml.naive_bayes import fit_gaussian_nb
from fieldkit.ml.split import hash_split


def _blobs(spark, n=300, seed=0, dims=3):
    rng = np.random.default_rng(seed)
    centres = {"blue": np.zeros(dims), "green": np.full(dims, 3.0), "red": np.r_[3.0, np.zeros(dims - 1)]}
    rows = []
    for i in range(n):
        lab = list(centres)[i % 3]
        x = centres[lab] + rng.normal(0, 1.0, dims)
        rows.append((i, lab, *[float(round(v, 1)) for v in x]))  # rounding creates distance ties
    cols = ["rid", "label"] + [f"f{j}" for j in range(dims)]
    pdf = pd.DataFrame(rows, columns=cols)
    return spark.createDataFrame(pdf), pdf


def test_gaussian_nb_matches_direct(spark):
    df, pdf = _blobs(spark, seed=3)
    feats = ["f0", "f1", "f2"]
    model = fit_gaussian_nb(df, feats, "label")
    got = df.select("rid", model.predict().alias("p")).toPandas().set_index("rid")["p"]
    eps = 1e-9 * pdf[feats].var(ddof=0).max()
    classes = sorted(pdf["label"].unique())
    stats = {c: (len(g) / len(pdf), g[feats].mean().to_numpy(), g[feats].var(ddof=0).to_numpy() + eps)
             for c, g in pdf.groupby("label")}
    for _, row in pdf.iterrows():
        x = row[feats].to_numpy(dtype=float)
        scores = {c: math.log(p) - 0.5 * np.log(2 * np.pi * v).sum() - ((x - m) ** 2 / (2 * v)).sum()
                  for c, (p, m, v) in stats.items()}
        best = max(classes, key=lambda c: (scores[c], [-ord(ch) for ch in c]))
        assert got[row["rid"]] == best


def test_split_is_deterministic_and_near_fraction(spark):
    df, _ = _blobs(spark, n=2000)
    a = hash_split(df, 0.25, 1, ["rid"]).where("split = 'test'").count()
    b = hash_split(df.repartition(7), 0.25, 1, ["rid"]).where("split = 'test'").count()
    c = hash_split(df, 0.25, 2, ["rid"]).where("split = 'test'").select("rid")
    assert a == b
    assert abs(a / 2000 - 0.25) <= 3 * math.sqrt(0.25 * 0.75 / 2000)
    assert c.subtract(hash_split(df, 0.25, 1, ["rid"]).where("split = 'test'").select("rid")).count() > 0
