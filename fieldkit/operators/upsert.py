"""A table keyed by id that keeps each key's most recently retrieved row.

Each merge writes a new version folder: the previous version plus the batch, reduced to
one row per key with the largest ``retrieved_on``. The merge is idempotent and order-free
(a maximum), so rerunning a batch changes nothing and a batch interrupted before its
version is committed is simply merged again. Readers use the newest committed version;
older versions stay in place for the operator's retention policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.sources.files import committed_versions, version_numbers, version_path


def latest(rows: DataFrame, key: str = "id", version_col: str = "retrieved_on") -> DataFrame:
    """One row per key: the one with the largest ``version_col`` (rows tied on it are
    copies, so any of them will do). Grouping on a unique id spreads evenly."""
    cols = rows.columns
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version_col)).alias("_r"))
    return best.select("_r.*")


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = committed_versions(spark, table_dir)
    return spark.read.parquet(version_path(table_dir, versions[-1])) if versions else None


def upsert_latest(spark: SparkSession, table_dir: str, batch: DataFrame, key: str = "id",
                  version_col: str = "retrieved_on", buckets: int = 64) -> int:
    """Merge ``batch`` into the table under ``table_dir``; returns the new version number.

    Rows are written clustered by a hash of the key, so no key is in two files of a version.
    They are dealt out once: the newest row of a key is found where it is written."""
    current = read_current(spark, table_dir)
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    merged = latest(rows.repartition(buckets, key), key, version_col)
    # a folder left uncommitted by an interrupted merge is skipped, not replaced
    existing = version_numbers(spark, table_dir)
    nxt = (existing[-1] + 1) if existing else 0
    merged.write.parquet(version_path(table_dir, nxt))
    return nxt
