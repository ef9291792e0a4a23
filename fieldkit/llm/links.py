"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """``links`` has columns ``a`` and ``b``. Returns ``(id, root)`` for every linked id but
    the roots themselves; ``root`` is the smallest id that can be reached.

    Alternates two steps until nothing changes: every node sends its larger neighbours, then
    its smaller ones, to the smallest node it knows. The number of steps grows with the
    logarithm of the links, and no node's neighbours are gathered into one row."""
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
        pairs = saved(small.select("p.*").where("a > b").distinct(), "links")
        # done when every id points to one root, and no root points on
        ends = pairs.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            pairs.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        if ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            break
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("root"))
