"""Principal components of climate features (MLlib)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pca_columns(df: DataFrame, features: Sequence[str], k: int = 2, prefix: str = "pc") -> DataFrame:
    """Add ``pc1..pck``: projections of the mean-centred features on the top eigenvectors
    of their covariance, each eigenvector signed so its largest-magnitude entry is positive.

    The covariance is accumulated on the cluster by MLlib; only the d x k loadings reach the
    driver, and the projection is a native linear expression."""
    features = list(features)
    means = df.agg(*[F.avg(f).alias(f) for f in features]).first()
    centred = df.select(*[(F.col(f) - F.lit(means[f])).alias(f) for f in features])
    vec = VectorAssembler(inputCols=features, outputCol="_v").transform(centred)
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(vec)
    loadings = np.array(model.pc.toArray())
    out = df
    for j in range(k):
        col = loadings[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            col = -col
        expr = sum((F.col(f) - F.lit(means[f])) * F.lit(float(col[i])) for i, f in enumerate(features))
        out = out.withColumn(f"{prefix}{j + 1}", expr)
    return out
