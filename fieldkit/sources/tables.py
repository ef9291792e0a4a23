"""Access to the tables a job reads.

A plan receives either a folder holding one Parquet file or folder per table
(``<name>.parquet``), or a mapping from table name to a DataFrame that a command-line job
built from raw files. Either way the plan reads tables through :func:`load`.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Tables = str | Mapping[str, DataFrame]


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``name.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: Tables, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name``; selecting ``columns`` prunes the Parquet scan."""
    df = folder[name] if isinstance(folder, Mapping) else spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
