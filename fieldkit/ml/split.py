"""Seeded, row-determined train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(2 ** 53)


def uniform_hash(seed: int, *cols) -> Column:
    """A number in [0, 1) determined by the seed and the given column values."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_SCALE)


def hash_split(df: DataFrame, test_fraction: float = 0.25, seed: int = 42,
               columns: Sequence[str] | None = None, name: str = "split") -> DataFrame:
    """Add ``name`` = 'test' for about ``test_fraction`` of rows, else 'train'.

    The assignment is a hash of the seed and the row's values, so it does not depend on
    partitioning or row order and needs no extra pass; equal rows fall on the same side."""
    cols = list(columns or df.columns)
    u = uniform_hash(seed, *cols)
    return df.withColumn(name, F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))
