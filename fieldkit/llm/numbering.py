"""Gapless row numbers inside groups, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str, cells: int = 64) -> DataFrame:
    """Add ``name``: numbers 0, 1, 2... within each ``by`` group.

    Every group is dealt over ``cells`` hash cells of its ``order`` columns. A table with one
    row per group and cell holds where the cell's numbers start; windows number the rows
    inside the cells. A group with a third of all rows thus spreads over many tasks. Rows
    equal in all ``order`` columns share a cell, so these columns should identify a row."""
    x = df.withColumn("__cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    keys = [*by, "__cell"]
    before = Window.partitionBy(*by).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (x.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
              .withColumn("__start", F.coalesce(F.sum("__rows").over(before), F.lit(0))).drop("__rows"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return x.join(starts, keys).withColumn(name, F.col("__start") + inside - 1).drop("__cell", "__start")
