"""Held-out rows and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id") -> Column:
    """True for the third of the ids that no model may learn from: crc32 of the id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(rows: DataFrame, limit: int, characters: int) -> list[tuple]:
    """At most ``limit`` rows ``(text, label)`` with whole texts of at most ``characters`` in all, for fitting models on
    the driver. A hash of the row gives the order in which they are chosen; a text that no longer fits is passed over.

    ``rows`` has ``text``, ``label`` and, best, an id that tells copies of a text apart. A count sets which share
    of the hashes is looked at, so tasks send about twice ``limit`` rows in all, however many tasks there are."""
    rows = rows.where("label is not null")
    share = min(1.0, 2 * limit / max(1, rows.select("label").count()))
    rows = rows.where(F.col("text").isNotNull()).withColumn("order", F.xxhash64(*rows.columns))
    rows = rows.where(F.pmod("order", F.lit(1 << 30)) <= int(share * (1 << 30)))
    chosen, left = [], characters
    for order, size in rows.select("order", F.char_length("text")).orderBy("order").limit(limit).collect():
        if size <= left:
            chosen.append(order)
            left -= size
    picked = rows.where(F.col("order").isin(chosen)).select("order", "text", "label")
    return [(r.text, r.label) for r in picked.dropDuplicates(["order"]).orderBy("order").collect()]
