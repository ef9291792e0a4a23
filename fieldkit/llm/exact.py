"""Exact copies of texts.

A few texts may make up most rows (licences, error pages, templates). Misra-Gries summaries
find such frequent digests in one pass. Their groups are settled by a map-side join with a
small broadcast table; only the remaining rows are shuffled, in groups of bounded share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkit.llm.scratch import saved
from fieldkit.sources.tables import load

COUNTERS = 1024
WHITE_SPACE = " \t\n\u000b\f\r"


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Candidates ``digest`` for every value with more than a ``1 / (counters + 1)`` share of the rows.

    Each task keeps at most ``counters`` counts; where more values meet, the largest count
    left over is taken off all of them (the mergeable form of Misra-Gries). Counts are low by
    at most that share, so no frequent value is lost; others among the candidates do no harm."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            for x in batch["digest"].value_counts().to_pylist():
                counts[x["values"]] = counts.get(x["values"], 0) + x["counts"]
            if len(counts) > counters:
                least = int(np.partition(np.fromiter(counts.values(), np.int64), -counters - 1)[-counters - 1])
                counts = {k: n - least for k, n in counts.items() if n > least}
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(list(counts), pa.binary()), "low": pa.array(list(counts.values()), pa.int64())})

    parts = digests.select("digest").mapInArrow(summarise, "digest binary, low long")
    return parts.groupBy("digest").agg(F.sum("low").alias("low")).orderBy(F.desc("low"), "digest").limit(counters).select("digest")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 counters: int = COUNTERS) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical without white space (space, tab to carriage
    return); null counts as empty. Of equal texts the longest original in code points stays,
    then the smallest id. A null id sorts last. Rows that repeat the id that stays are all
    marked as kept except where their text is shorter; an empty table gives no rows."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(docs.select(
        F.col(id_column).alias("doc_id"), F.char_length(text).alias("points"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest")), "digests")
    winner = F.min(F.struct(-F.col("points"), F.col("doc_id").isNull(), F.col("doc_id")))
    candidates = saved(frequent_digests(rows, counters), "frequent")  # at most `counters` rows of 32 bytes
    winners = saved(rows.join(F.broadcast(candidates), "digest", "left_semi").groupBy("digest").agg(
        winner.alias("best"), F.count(F.lit(1)).alias("group_size")), "winners")
    heavy = rows.join(F.broadcast(winners), "digest")
    rest = rows.join(F.broadcast(candidates), "digest", "left_anti")
    group = Window.partitionBy("digest")
    rest = rest.withColumn("best", winner.over(group)).withColumn("group_size", F.count(F.lit(1)).over(group))
    columns = ["doc_id", "points", "digest", "best", "group_size"]
    keep = F.col("best")["doc_id"]
    return heavy.select(columns).union(rest.select(columns)).select(
        "doc_id", keep.alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(keep) & (-F.col("points") == F.col("best").getField("col1"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Exact copies among all documents, with the row that stays for each."""
    return exact_copies(load(spark, tables, "documents", ["doc_id", "text"]))
