"""Group-level building blocks: group maxima with ties, join-backs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def rows_at_group_max(df: DataFrame, by: Sequence[str], value: str,
                      extra_aggs: Sequence = (), having=None) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group; ties and repeats all kept.

    Written as a partial/final aggregate of the maximum followed by an equi-join on
    ``(*by, value)``. Joining on the value as well spreads a hot group over many join
    partitions, and only rows that can match are carried. ``extra_aggs`` adds more group
    statistics (as named columns) to the joined rows; ``having`` filters groups on them.
    """
    best = df.groupBy(*by).agg(F.max(value).alias(value), *extra_aggs)
    if having is not None:
        best = best.where(having)
    return df.join(best, on=[*by, value], how="inner")
