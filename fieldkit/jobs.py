"""Command-line jobs over raw files: each reads its inputs in their published formats,
runs the analysis and writes its outputs. Run ``python -m fieldkit --help``."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldkit.operators.histogram import auto_bin_histogram
from fieldkit.plans import accesslog, climate, colour, forum, metrics, pagecounts, rejected, search, tracks, weather
from fieldkit.session import materialize
from fieldkit.functions.text import rating
from fieldkit.sources.comments import read_comments_json, read_lines
from fieldkit.sources.files import read_csv_inferred, read_json_inferred
from fieldkit.sources.gpx import write_gpx
from fieldkit.sources.weather import read_observations_csv

SEARCH_SCHEMA = T.StructType([T.StructField("uid", T.LongType()), T.StructField("is_instructor", T.BooleanType()),
                              T.StructField("login_count", T.LongType()), T.StructField("search_count", T.LongType())])
DAILY_SCHEMA = "date date, subreddit string, comment_count long"
METRICS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Outputs are written with Spark's default mode, which refuses to replace an existing
# folder; only the temperature cleaning job replaces its output folder, as it is meant to.
OVERWRITE = "overwrite"


def _out(path: str, name: str) -> str:
    return os.path.join(path, name)


def _write_report(spark: SparkSession, out: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload, default=str),)], "value string").coalesce(1) \
        .write.text(out)


def group_averages(spark, in_dir, out_dir):
    """Mean score per forum, written ordered by forum and by mean descending.

    The averages are computed once; both writes read the checkpoint."""
    avg = materialize(forum.forum_averages(read_comments_json(spark, in_dir)))
    avg.orderBy("subreddit").write.csv(_out(out_dir, "by_subreddit"))
    avg.orderBy(F.col("avg_score").desc_nulls_last(), "subreddit").write.csv(_out(out_dir, "by_score"))


def best_relative(spark, in_dir, out_dir):
    """Best comment(s) per forum relative to the forum mean, as JSON lines."""
    forum.best_relative_of(read_comments_json(spark, in_dir)).write.json(out_dir)


def corpus_vocabulary(spark, in_dir, out_dir):
    """Word counts of text files (empty lines skipped), CSV with header by count then word."""
    lines = read_lines(spark, in_dir).where(F.col("value") != "")
    counts = forum.word_counts(lines, "value")
    counts.orderBy(F.col("count").desc(), "word").write.csv(out_dir, header=True)


def daily_comment_counts(spark, in_dir, out_dir):
    """Distinct comments per UTC day and forum, as JSON lines."""
    forum.daily_counts_of(read_comments_json(spark, in_dir)).write.json(out_dir)


def weekend_effect(spark, in_dir, out_dir):
    """Twelve weekday/weekend tests from daily-count JSON lines."""
    daily = spark.read.schema(DAILY_SCHEMA).json(in_dir)
    forum.weekend_effect_of(daily).coalesce(1).write.json(out_dir)


def rating_trend(spark, in_file, out_dir):
    """Posts CSV with header (id, created_at, text): trend, residuals and their histogram."""
    posts = spark.read.csv(in_file, header=True, inferSchema=False)
    created = F.coalesce(F.try_to_timestamp(F.col("created_at")), F.to_timestamp(F.col("created_at")))
    rated = posts.select("id", rating("text").alias("rating"), F.unix_seconds(created).alias("x"))
    rated = materialize(rated.where(F.col("rating").isNotNull() & (F.col("rating") < 26) & F.col("x").isNotNull()))
    forum.trend_of(rated).coalesce(1).write.json(_out(out_dir, "trend"))
    res = materialize(forum.residuals_of(rated))
    res.write.json(_out(out_dir, "residuals"))
    auto_bin_histogram(res, [], "residual").orderBy("bin").write.csv(
        _out(out_dir, "residual_histogram"), header=True)


def bucket_summary(spark, in_dir, out_dir):
    """Id-modulo-10 summary of user JSON lines, CSV in at most two files ordered by bin."""
    df = spark.read.schema(SEARCH_SCHEMA).json(in_dir)
    search.bucket_summary_of(df).orderBy("bin").coalesce(2).write.csv(out_dir)


def ab_test(spark, in_file, out_dir):
    """Chi-square and Mann-Whitney tests of a search A/B test from a JSON-lines file."""
    users = spark.read.schema(SEARCH_SCHEMA).json(in_file)
    search.ab_test_of(users).coalesce(1).write.json(out_dir)


def weather_etl(spark, in_dir, out_dir):
    """Clean Canadian TMAX rows of observation CSV files into gzip JSON lines."""
    weather.clean_tmax(read_observations_csv(spark, in_dir)).write.mode(OVERWRITE) \
        .json(out_dir, compression="gzip")


def _pagecounts(spark, in_dir) -> DataFrame:
    return pagecounts.parse_pagecounts(pagecounts.read_pagecount_files(spark, in_dir))


def popular_pages(spark, in_dir, out_dir):
    """Most requested English page(s) per hour of page-count files, CSV ordered by hour."""
    pagecounts.popular_pages_of(_pagecounts(spark, in_dir)).orderBy("hour", "page", "requests") \
        .write.csv(out_dir)


def pageview_comparison(spark, in_dir, out_dir, h1=pagecounts.FIRST_HOUR, h2=pagecounts.SECOND_HOUR):
    """Views of titles in two hours side by side, and the first hour's rank-size table."""
    parsed = materialize(_pagecounts(spark, in_dir))
    pagecounts.pageview_comparison_of(parsed, h1, h2).write.csv(_out(out_dir, "comparison"), header=True)
    pagecounts.rank_size_of(parsed.where(F.col("hour") == h1)).orderBy("rank") \
        .write.csv(_out(out_dir, "rank_size"), header=True)


def log_correlation(spark, in_dir, out_dir):
    """Correlation of per-host request counts and bytes from access-log files."""
    lines = read_lines(spark, in_dir)
    totals = accesslog.host_totals_of(accesslog.parse_access_lines(lines, "value"))
    row = accesslog.correlation_of(totals).first().asDict()
    _write_report(spark, out_dir, row)


def _metrics(spark, in_dir) -> dict:
    df = read_csv_inferred(spark, in_dir, {"timestamp": METRICS_TIME_FORMAT})
    if "machine" not in df.columns:
        df = df.withColumn("machine", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))
    return {metrics.TABLE: df}


def dataset_profiles(spark, in_dir, out_dir):
    """Per-machine profiles and histograms of metrics CSV files."""
    tables = _metrics(spark, in_dir)
    metrics.dataset_profiles(spark, tables).write.csv(_out(out_dir, "profiles"), header=True)
    metrics.metrics_histograms(spark, tables).orderBy("machine", "column", "bin") \
        .write.csv(_out(out_dir, "histograms"), header=True)


def next_step_forecast(spark, in_dir, out_dir):
    """Next-temperature regression, residual histogram and learned Kalman smoothing."""
    tables = _metrics(spark, in_dir)
    metrics.next_step_forecast(spark, tables).write.csv(_out(out_dir, "coefficients"), header=True)
    metrics.forecast_residual_histogram(spark, tables).orderBy("bin").write.csv(
        _out(out_dir, "residual_histogram"), header=True)
    metrics.kalman_learned(spark, tables).write.csv(_out(out_dir, "smoothed"), header=True)


def sensor_smoothing(spark, in_dir, out_dir):
    """Raw, LOWESS and Kalman temperature side by side, as CSV."""
    metrics.sensor_smoothing(spark, _metrics(spark, in_dir)).orderBy("machine", "timestamp") \
        .write.csv(out_dir, header=True)


def variant_ranking(spark, in_dir, out_dir):
    """Machines ranked by mean temperature with pairwise t tests, as CSV."""
    metrics.variant_ranking(spark, _metrics(spark, in_dir)).write.csv(out_dir, header=True)


def city_climate(spark, stations_json, cities_csv, out_dir):
    """Nearest station's mean maximum and density of each city, one CSV with header.

    Inputs: station means as JSON lines (station, latitude, longitude, avg_tmax) and
    cities as CSV with header."""
    st = spark.read.json(stations_json)
    cities = spark.read.csv(cities_csv, header=True, inferSchema=True)
    weather.city_climate_of(cities, st).coalesce(1).write.csv(out_dir, header=True)


def _weather_tables(spark, obs_dir, stations_json) -> dict:
    return {weather.OBS: read_observations_csv(spark, obs_dir), weather.STATIONS: spark.read.json(stations_json)}


def precipitation_report(spark, obs_dir, stations_json, out_dir):
    """Monthly precipitation report with wide tables, driest station, pooled averages and quarters."""
    t = _weather_tables(spark, obs_dir, stations_json)
    weather.precipitation_report(spark, t).write.csv(_out(out_dir, "monthly"), header=True)
    wide = weather.precipitation_pivot(spark, t)
    wide.write.csv(_out(out_dir, "monthly_totals_wide"), header=True)
    readings = weather.year_readings(spark, t).withColumn("mm", F.substring("date", 5, 2))
    counts = readings.groupBy("station").agg(*[F.count(F.when(F.col("mm") == f"{m:02d}", 1)).alias(f"m{m:02d}")
                                               for m in range(1, 13)])
    counts.write.csv(_out(out_dir, "monthly_counts_wide"), header=True)
    weather.driest_station(spark, t).write.csv(_out(out_dir, "driest"), header=True)
    weather.precipitation_margins(spark, t).write.csv(_out(out_dir, "pooled_averages"), header=True)
    weather.quarterly_precipitation(spark, t).write.csv(_out(out_dir, "quarterly"), header=True)


def city_classifier(spark, obs_dir, stations_json, out_dir):
    """Ensemble city predictions for unlabelled station-years and the hold-out accuracy."""
    t = _weather_tables(spark, obs_dir, stations_json)
    held, unlabelled = climate.ensemble_predictions(climate.complete_rows(spark, t))
    acc = held.agg(F.count("*").alias("n_holdout"),
                   F.avg((F.col("predicted_city") == F.col("city_label")).cast("double")).alias("accuracy")).first()
    _write_report(spark, _out(out_dir, "accuracy"), acc.asDict())
    unlabelled.select("station", "year", "predicted_city").write.csv(
        _out(out_dir, "predictions"), header=True)


def forest_out_of_bag(spark, obs_dir, stations_json, archive, out_dir):
    """Out-of-bag predictions of the city classifier's two forests and each one's accuracy.

    ``archive`` is a Parquet table of monthly climates of closed stations (station, year, city_label and features)."""
    t = _weather_tables(spark, obs_dir, stations_json) | {"climate_years": spark.read.parquet(archive)}
    found = materialize(climate.forest_out_of_bag(spark, t))
    climate.out_of_bag_accuracy(found).write.csv(_out(out_dir, "accuracy"), header=True)
    found.write.csv(_out(out_dir, "predictions"), header=True)


def colour_models(spark, in_csv, out_dir):
    """Hold-out accuracy of every colour model, printed and written as CSV."""
    tables = {colour.TABLE: spark.read.csv(in_csv, header=True, inferSchema=True)}
    rows = colour.colour_models(spark, tables).collect()
    for r in rows:
        print(f"{r['model']}: accuracy {r['accuracy']:.3f} on {r['n_test']} test rows")
    spark.createDataFrame(rows).coalesce(1).write.csv(out_dir, header=True)


def _walk_tables(spark, in_dir) -> dict:
    docs = spark.read.text(_out(in_dir, "gpx"), wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"(\d+)[^/]*$", 1).cast("bigint").alias("track_id"),
        F.col("value").alias("gpx"), F.col("_metadata.file_path").alias("file_name"))
    return {"gpx_tracks": docs,
            "accel_readings": read_json_inferred(spark, _out(in_dir, "accel"), ["timestamp"]),
            "phone_readings": spark.read.csv(_out(in_dir, "phone"), header=True, inferSchema=True)}


def sensor_fusion(spark, in_dir, out_dir):
    """Best phone clock offset per walk, with aligned compass CSV and track GPX.

    ``in_dir`` holds ``gpx/`` (one GPX file per walk, named by its track id),
    ``accel/`` (JSON lines: track_id, timestamp, x, y, z) and ``phone/`` (CSV with header:
    track_id, time, gFx, Bx, By, ...). Writes the best offsets, and per walk the aligned
    (bucket, Bx, By) as CSV and the aligned positions as GPX."""
    tables = _walk_tables(spark, in_dir)
    best = materialize(tracks.sensor_fusion(spark, tables))
    best.write.csv(_out(out_dir, "offsets"), header=True)
    aligned = materialize(tracks.time_bucket_join_of(spark, tables, best))
    aligned.select("track_id", "bucket", "Bx", "By").orderBy("track_id", "bucket") \
        .write.partitionBy("track_id").csv(_out(out_dir, "compass"), header=True)
    pts = aligned.select("track_id", F.lit(0).alias("segment"),
                         (F.row_number().over(Window.partitionBy("track_id").orderBy("bucket")) - 1).alias("seq"),
                         "lat", "lon", F.col("bucket").alias("time"))
    write_gpx(pts, _out(out_dir, "gpx"))


def track_cleanup(spark, in_dir, out_dir):
    """Walk lengths before and after Kalman smoothing, and the smoothed walks as GPX.

    ``in_dir`` is laid out as for ``sensor-fusion``."""
    summary, points = tracks.track_cleanup_parts(spark, _walk_tables(spark, in_dir))
    summary.write.csv(_out(out_dir, "lengths"), header=True)
    write_gpx(points, _out(out_dir, "gpx"))


def quarantine_lines(spark, pagecounts_dir, access_dir, out_dir):
    """Log lines that the parsers reject as Parquet, and valid and invalid lines per file as CSV."""
    access = spark.read.text(access_dir).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    tables = {pagecounts.TABLE: pagecounts.read_pagecount_files(spark, pagecounts_dir), accesslog.TABLE: access}
    rejected.quarantined_lines(spark, tables).write.parquet(_out(out_dir, "lines"))
    bad = spark.read.parquet(_out(out_dir, "lines"))
    rejected.lines_per_file(spark, tables, bad).write.csv(_out(out_dir, "counts"), header=True)


def ingest_comments(spark, in_dir, out_table, quarantine):
    """Comment JSON-lines files into Parquet, bad lines quarantined."""
    from fieldkit.sources.comments import ingest_comments_json
    print(ingest_comments_json(spark, in_dir, out_table, quarantine))


def ingest_observations(spark, in_dir, out_table, quarantine):
    """Observation CSV files into Parquet, malformed lines quarantined."""
    from fieldkit.sources.weather import ingest_observations as run
    print(run(spark, in_dir, out_table, quarantine))


JOBS = {
    "group-averages": (group_averages, ["input", "output"]),
    "best-relative": (best_relative, ["input", "output"]),
    "corpus-vocabulary": (corpus_vocabulary, ["input", "output"]),
    "daily-comment-counts": (daily_comment_counts, ["input", "output"]),
    "weekend-effect": (weekend_effect, ["input", "output"]),
    "rating-trend": (rating_trend, ["input", "output"]),
    "bucket-summary": (bucket_summary, ["input", "output"]),
    "ab-test": (ab_test, ["input", "output"]),
    "weather-etl": (weather_etl, ["input", "output"]),
    "popular-pages": (popular_pages, ["input", "output"]),
    "pageview-comparison": (pageview_comparison, ["input", "output"]),
    "log-correlation": (log_correlation, ["input", "output"]),
    "dataset-profiles": (dataset_profiles, ["input", "output"]),
    "next-step-forecast": (next_step_forecast, ["input", "output"]),
    "sensor-smoothing": (sensor_smoothing, ["input", "output"]),
    "variant-ranking": (variant_ranking, ["input", "output"]),
    "city-climate": (city_climate, ["stations", "cities", "output"]),
    "precipitation-report": (precipitation_report, ["observations", "stations", "output"]),
    "city-classifier": (city_classifier, ["observations", "stations", "output"]),
    "forest-out-of-bag": (forest_out_of_bag, ["observations", "stations", "archive", "output"]),
    "colour-models": (colour_models, ["input", "output"]),
    "sensor-fusion": (sensor_fusion, ["input", "output"]),
    "track-cleanup": (track_cleanup, ["input", "output"]),
    "quarantine-lines": (quarantine_lines, ["pagecounts", "access", "output"]),
    "ingest-comments": (ingest_comments, ["input", "table", "quarantine"]),
    "ingest-observations": (ingest_observations, ["input", "table", "quarantine"]),
}
