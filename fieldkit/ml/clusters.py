"""k-means clusters that do not depend on the order or the partitions of the rows.

Many starts are tried on a bounded sample, chosen by a hash of the features. The best one is
then refined over all rows until no centre moves."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.ml.split import uniform_hash

SAMPLE = 10_000
STARTS = 64
PLACE = "cluster int, distance double"


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest centre, and the squared distance to it."""
    distance = np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(x)), best]


def _start(x: np.ndarray, weight: np.ndarray, k: int, random: np.random.Generator) -> tuple[float, np.ndarray]:
    """One k-means++ start, refined on ``x``: the weighted sum of squared distances, and the centres."""
    centres = x[random.choice(len(x), 1, p=weight / weight.sum())]
    while len(centres) < k:
        pull = weight * nearest_centre(x, centres)[1]
        centres = np.vstack([centres, x[random.choice(len(x), p=pull / pull.sum())]])
    while True:
        own, distance = nearest_centre(x, centres)
        moved = np.stack([np.average(x[own == j], axis=0, weights=weight[own == j]) if (own == j).any()
                          else x[(weight * distance).argmax()] for j in range(k)])
        if np.allclose(moved, centres, rtol=1e-12, atol=1e-12):
            return float((weight * distance).sum()), centres
        centres = moved


def kmeans_labels(df: DataFrame, features: Sequence[str], k: int = 8, seed: int = 42, out: str = "cluster",
                  sample: int = SAMPLE, starts: int = STARTS) -> DataFrame:
    """``df`` with the cluster of each row, numbered by its centre's features in their order.

    No feature may be NULL. With fewer than ``k`` different rows, each of these is a cluster."""
    rows = df.withColumn("__x", F.array(*[F.col(f).cast("double") for f in features]))
    chosen = rows.groupBy("__x").agg(F.count("*").alias("n")).orderBy(uniform_hash(seed, "__x"), "__x").limit(sample).collect()
    if not chosen:
        return df.withColumn(out, F.lit(None).cast("int"))
    x, weight = np.array([r["__x"] for r in chosen]), np.array([r["n"] for r in chosen], float)
    k = min(k, len(x))
    random = np.random.default_rng(seed)
    centres = min((_start(x, weight, k, random) for _ in range(starts)), key=lambda s: s[0])[1]

    def placed(at: np.ndarray) -> DataFrame:
        @F.pandas_udf(PLACE)
        def place(values: pd.Series) -> pd.DataFrame:
            own, distance = nearest_centre(np.stack(values.to_list()), at) if len(values) else ([], [])
            return pd.DataFrame({"cluster": own, "distance": distance})
        return rows.withColumn("__place", place("__x"))

    while True:
        found = placed(centres).groupBy("__place.cluster").agg(
            F.array(*[F.avg(F.col("__x")[j]) for j in range(len(features))]).alias("centre"),
            F.max(F.struct("__place.distance", "__x")).alias("far")).collect()
        moved = np.tile(np.array(max(r["far"] for r in found)["__x"]), (k, 1))  # a centre without rows goes to the farthest row
        for r in found:
            moved[r["cluster"]] = r["centre"]
        if np.allclose(moved, centres, rtol=1e-9, atol=1e-9):
            break
        centres = moved
    centres = centres[np.lexsort(centres.T[::-1])]
    return placed(centres).withColumn(out, F.col("__place.cluster")).drop("__x", "__place")
