"""Gaussian naive Bayes fitted with one grouped aggregate."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variance smoothing: this fraction of the largest feature variance is added to every
# per-class variance.
VAR_SMOOTHING = 1e-9


@dataclass
class GaussianNBModel:
    labels: list[str]
    priors: list[float]
    means: list[list[float]]
    variances: list[list[float]]
    features: list[str]

    def scores(self) -> list[Column]:
        out = []
        for c in range(len(self.labels)):
            s = F.lit(math.log(self.priors[c]))
            for j, f in enumerate(self.features):
                v = self.variances[c][j]
                s = s + F.lit(-0.5 * math.log(2 * math.pi * v)) - \
                    (F.col(f) - F.lit(self.means[c][j])) ** 2 / F.lit(2 * v)
            out.append(s)
        return out

    def predict(self) -> Column:
        """Label of the highest log posterior; ties go to the lowest label."""
        scores = self.scores()
        best = F.greatest(*scores) if len(scores) > 1 else scores[0]
        order = sorted(range(len(self.labels)), key=lambda c: self.labels[c].encode())
        return F.coalesce(*[F.when(scores[c] == best, F.lit(self.labels[c])) for c in order])


def fit_gaussian_nb(train: DataFrame, features: Sequence[str], label: str) -> GaussianNBModel:
    """Class priors, per-class means and population variances (plus smoothing) from one
    aggregate per class and one over all rows; only these parameters reach the driver."""
    features = list(features)
    per = train.groupBy(label).agg(F.count("*").alias("_n"),
                                   *[F.avg(f).alias(f"m_{f}") for f in features],
                                   *[F.var_pop(f).alias(f"v_{f}") for f in features]).collect()
    overall = train.agg(*[F.var_pop(f).alias(f) for f in features]).first()
    eps = VAR_SMOOTHING * max(float(overall[f] or 0.0) for f in features)
    per = sorted(per, key=lambda r: r[label].encode())
    total = sum(r["_n"] for r in per)
    return GaussianNBModel(
        labels=[r[label] for r in per], priors=[r["_n"] / total for r in per],
        means=[[float(r[f"m_{f}"]) for f in features] for r in per],
        variances=[[float(r[f"v_{f}"]) + eps for f in features] for r in per], features=features)
