"""Incremental versions of the batch jobs on Structured Streaming.

Every job reads new files from a landing folder, keeps its progress and state in a
checkpoint folder (so a stopped job resumes without losing or recounting a file) and
publishes results as it goes:

* aggregates (forum averages, word counts, daily distinct comments, host totals) keep
  their running totals in the streaming state store and publish the complete table after
  each micro-batch into a new version folder ``out/v=<batch id>`` (rewriting the same
  folder when a batch is replayed after a failure);
* the popular-pages job publishes, per micro-batch, the candidate rows of the hours that
  batch touched; the answer is the rows at each hour's maximum over all candidates;
* the temperature cleaning job appends to a file sink, which commits each batch exactly
  once.

``available_now=True`` processes everything present and stops (the mode used by batch
schedulers and tests); otherwise the job keeps running with ``processing_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fieldkit.functions.temporal import integer_text, utc_date_from_seconds
from fieldkit.functions.text import words
from fieldkit.operators.groups import rows_at_group_max
from fieldkit.plans.accesslog import parse_access_lines
from fieldkit.plans.pagecounts import parse_pagecounts, popular_pages_of
from fieldkit.plans.weather import clean_tmax
from fieldkit.session import STATE_CONF
from fieldkit.sources.comments import COMMENT_SCHEMA
from fieldkit.sources.files import committed_versions, version_path
from fieldkit.sources.weather import OBSERVATION_SCHEMA


def _start(df: DataFrame, checkpoint: str, available_now: bool, processing_time: str,
           mode: str, sink) -> StreamingQuery:
    """Start the query; its state is kept on disk unless the session says otherwise."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    conf = df.sparkSession.conf
    missing = {k: v for k, v in STATE_CONF.items() if conf.get(k, None) is None}
    try:
        for k, v in missing.items():
            conf.set(k, v)
        return sink(w).start()  # a query keeps the settings that it started with
    finally:
        for k in missing:
            conf.unset(k)


def _publish_versions(out_dir: str, finalize=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        table = finalize(batch) if finalize else batch
        table.write.mode("overwrite").parquet(version_path(out_dir, batch_id))
    return write


def read_published(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The newest committed version a streaming aggregate has published."""
    versions = committed_versions(spark, out_dir)
    return spark.read.parquet(version_path(out_dir, versions[-1])) if versions else None


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """A stream reader; without ``files_per_batch`` a micro-batch takes all files that have arrived."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else spark.readStream


def _comments(spark: SparkSession, in_dir: str, files_per_batch: int | None) -> DataFrame:
    return _reader(spark, files_per_batch).schema(COMMENT_SCHEMA).json(in_dir)


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_group_averages(spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str,
                          available_now: bool = True, processing_time: str = "1 minute",
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Running mean score per forum over comment JSON-lines files."""
    agg = _comments(spark, in_dir, files_per_batch).groupBy("subreddit").agg(
        F.sum("score").alias("_sum"), F.count("score").alias("_n"))
    final = lambda b: b.select("subreddit", (F.col("_sum") / F.col("_n")).alias("avg_score"))
    return _start(agg, checkpoint, available_now, processing_time, "complete",
                  lambda w: w.foreachBatch(_publish_versions(out_dir, final)))


def stream_word_counts(spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str,
                       available_now: bool = True, processing_time: str = "1 minute",
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Running word frequencies of comment bodies."""
    c = _comments(spark, in_dir, files_per_batch)
    agg = c.select(F.explode(words("body")).alias("word")).groupBy("word").agg(F.count("*").alias("count"))
    return _start(agg, checkpoint, available_now, processing_time, "complete",
                  lambda w: w.foreachBatch(_publish_versions(out_dir)))


def stream_daily_comment_counts(spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str,
                                available_now: bool = True, processing_time: str = "1 minute",
                                files_per_batch: int | None = None) -> StreamingQuery:
    """Distinct comments per UTC day and forum; late rows of old days update their day.

    No watermark: rows of any age count, so the de-duplication state keeps every
    (date, forum, id) seen."""
    c = _comments(spark, in_dir, files_per_batch)
    keyed = c.select(utc_date_from_seconds(integer_text("created_utc")).alias("date"), "subreddit", "id")
    keyed = keyed.where(F.col("date").isNotNull()).dropDuplicates(["date", "subreddit", "id"])
    agg = keyed.groupBy("date", "subreddit").agg(F.count("*").alias("comment_count"))
    return _start(agg, checkpoint, available_now, processing_time, "complete",
                  lambda w: w.foreachBatch(_publish_versions(out_dir)))


def stream_host_totals(spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str,
                       available_now: bool = True, processing_time: str = "1 minute",
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Running request count and bytes per host over access-log text files."""
    lines = _reader(spark, files_per_batch).text(in_dir)
    parsed = parse_access_lines(lines, "value")
    agg = parsed.groupBy("hostname").agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    return _start(agg, checkpoint, available_now, processing_time, "complete",
                  lambda w: w.foreachBatch(_publish_versions(out_dir)))


def stream_popular_pages(spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str,
                         available_now: bool = True, processing_time: str = "1 minute",
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Per micro-batch, the rows at the maximum of each hour the batch touched."""
    lines = _reader(spark, files_per_batch).text(in_dir)
    lines = lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    parsed = parse_pagecounts(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        popular_pages_of(batch).write.mode("overwrite").parquet(version_path(out_dir, batch_id, "batch="))
    return _start(parsed, checkpoint, available_now, processing_time, "append", lambda w: w.foreachBatch(write))


def popular_pages_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows at each hour's maximum over every published batch's candidates."""
    cand = spark.read.parquet(out_dir).select("hour", "page", "requests")
    return rows_at_group_max(cand, ["hour"], "requests").select("hour", "page", "requests")


def stream_weather_etl(spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str,
                       available_now: bool = True, processing_time: str = "1 minute",
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Clean Canadian TMAX rows of observation CSV files as they land, appended as gzip
    JSON lines; the file sink's commit log makes each batch appear exactly once."""
    obs = _reader(spark, files_per_batch).schema(OBSERVATION_SCHEMA).csv(in_dir)
    return _start(clean_tmax(obs), checkpoint, available_now, processing_time, "append",
                  lambda w: w.format("json").option("compression", "gzip").option("path", out_dir))
