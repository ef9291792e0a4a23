"""Raw log lines that the parsers reject, kept for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.plans import accesslog, pagecounts
from fieldkit.sources.tables import load


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every page-count and access-log line that its parser drops: ``source, file_name, line`` as stored."""
    views = pagecounts.quarantined_pagecounts(load(spark, folder, pagecounts.TABLE, ["file_name", "line"]))
    requests = accesslog.invalid_access_lines(load(spark, folder, accesslog.TABLE, ["file_name", "line"]))
    return views.select(F.lit("pagecounts").alias("source"), "file_name", "line").union(
        requests.select(F.lit("access"), "file_name", "line"))


def lines_per_file(spark: SparkSession, folder: str, rejected: DataFrame) -> DataFrame:
    """``source, file_name, valid, invalid`` line counts, given the rows of :func:`quarantined_lines`."""
    counts = rejected.groupBy("source", "file_name").agg(F.count("*").alias("all"), F.count("*").alias("invalid"))
    for source, table in (("pagecounts", pagecounts.TABLE), ("access", accesslog.TABLE)):
        files = load(spark, folder, table, ["file_name"]).groupBy(F.lit(source).alias("source"), "file_name")
        counts = counts.union(files.agg(F.count("*").alias("all"), F.lit(0).cast("bigint").alias("invalid")))
    total = counts.groupBy("source", "file_name").agg(F.max("all").alias("all"), F.sum("invalid").alias("invalid"))
    return total.select("source", "file_name", (F.col("all") - F.col("invalid")).alias("valid"), "invalid")


QUARANTINED_LINES_SQL = """
WITH s AS (SELECT file_name, line, string_split(line, ' ') AS f FROM pagecount_lines)
SELECT 'pagecounts' AS source, file_name, line FROM s
WHERE NOT coalesce(len(f) = 4 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
                   AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false)
UNION ALL
SELECT 'access', file_name, line FROM access_lines
WHERE NOT regexp_matches(line, '^(\\S+) - - \\[\\S+ [+-]\\d+\\] "[A-Z]+ \\S+ HTTP/\\d\\.\\d" \\d+ (\\d+)\\z')
"""
