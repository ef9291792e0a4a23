"""Feature scalers whose fitted parameters are small tables collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_standard(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature (one aggregate)."""
    row = df.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                 *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    return {f: (row[f"m_{f}"], row[f"s_{f}"]) for f in features}


def apply_standard(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / sd, or 0 where sd is 0."""
    cols = {}
    for f, (m, s) in params.items():
        cols[f] = F.lit(0.0) if not s else (F.col(f) - F.lit(m)) / F.lit(s)
    return df.withColumns(cols)


def fit_minmax(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[F.min(f).alias(f"lo_{f}") for f in features],
                 *[F.max(f).alias(f"hi_{f}") for f in features]).first()
    return {f: (row[f"lo_{f}"], row[f"hi_{f}"]) for f in features}


def apply_minmax(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - lo) / (hi - lo), or 0 where hi = lo."""
    cols = {}
    for f, (lo, hi) in params.items():
        cols[f] = F.lit(0.0) if hi == lo else (F.col(f) - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(cols)
