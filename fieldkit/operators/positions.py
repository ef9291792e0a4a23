"""Ranks within groups without one task per group.

A window partitioned only by the group key sends a whole group to one task. Here rows are dealt into ranges of
(group, order), however large a group is and whether its values differ or not. Each range sums up its part of a
group; running totals over these few sums tell what comes before a range, and a window inside the range does the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.session import materialize


def totals_before(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``by`` group that come before in ``order``.

    ``order`` should tell all rows of a group apart, so that equal rows can be dealt out too. Groups with a null key count as well."""
    by = list(by)
    # the ranges are drawn from a sample, so they are kept: another attempt could cut them elsewhere
    dealt = materialize(df.repartitionByRange(*[F.col(c) for c in by], *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy(*by, "_range").agg(F.sum(value).alias("_sum")).select(
        *[F.col(c).alias(f"_{c}") for c in by], F.col("_range").alias("__range"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    joined = dealt.join(ranges, [F.col("_range") == F.col("__range"), *same])
    inside = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(*df.columns, (F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.col("_offset")).alias(name))


def positions(df: DataFrame, by: Sequence[str], order: str, descending: bool = False, name: str = "position") -> DataFrame:
    """Add ``name``: 0-based position of each row within its ``by`` group ordered by
    ``order`` (NULLs last). Rows tied on ``order`` get consecutive positions in an order
    fixed by their contents."""
    first = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_last()
    rest = [F.col(c) for c in df.columns if c != order and c not in by]
    counted = df.withColumns({"_one": F.lit(1), "_row": F.monotonically_increasing_id()})  # tells repeated rows apart
    return totals_before(counted, by, [first, *rest, F.col("_row")], "_one", name).drop("_one", "_row")
