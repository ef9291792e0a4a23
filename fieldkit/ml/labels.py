"""Label codes in sorted order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_codes(df: DataFrame, label: str) -> DataFrame:
    """``label, code``: distinct non-NULL labels numbered 0..k-1 in ascending byte order.

    The distinct labels are few (a model-sized table), so one ordered window over them is
    cheap."""
    distinct = df.where(F.col(label).isNotNull()).select(label).distinct()
    w = Window.orderBy(F.col(label).cast("binary"))
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def sorted_labels(df: DataFrame, label: str) -> list[str]:
    """The distinct labels in code order (collected: one value per class)."""
    rows = label_codes(df, label).orderBy("code").collect()
    return [r[label] for r in rows]


def decode(codes_col, labels: list[str]):
    """Column mapping integer codes back to labels."""
    return F.element_at(F.array(*[F.lit(v) for v in labels]), codes_col.cast("int") + 1)
