"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.session import scratch_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return it as read back.

    This cuts lineage, so that a lost executor costs one task's re-read and not the whole
    history, and gives adaptive execution real sizes to plan with."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id", cells: int = 1 << 20) -> DataFrame:
    """``docs`` without the rows whose id is in the one column of ``ids``.

    A broadcast table of at most ``cells`` hash cells lets most other rows pass where they are
    read; only rows that share a cell with an id are shuffled for the exact join."""
    own = F.pmod(F.xxhash64(F.col(id_column)), F.lit(cells)).cast("int")
    gone = ids.toDF("__gone")
    used = F.broadcast(gone.select(F.pmod(F.xxhash64("__gone"), F.lit(cells)).cast("int").alias("__cell")).distinct())
    near = docs.join(used, own == F.col("__cell"), "left_semi").join(gone, F.col(id_column) == F.col("__gone"), "left_anti")
    return docs.join(used, own == F.col("__cell"), "left_anti").union(near)
