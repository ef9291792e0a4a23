"""Command-line jobs run on raw files written here from the sf0.001 tables give the same
rows as the table queries."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fieldkit import jobs
from fieldkit.plans import accesslog, forum, pagecounts, search, tracks, weather
from fieldkit.sources.comments import COMMENT_COLUMNS
from fieldkit.sources.tables import load
from fieldkit.sources.weather import OBSERVATION_COLUMNS


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_comment_jobs(spark, sf0001):
    work = tempfile.mkdtemp(prefix="fieldkit-jobs-")
    c = load(spark, sf0001, "forum_comments").select(*COMMENT_COLUMNS)
    c.write.json(os.path.join(work, "comments"), compression="gzip")
    jobs.group_averages(spark, os.path.join(work, "comments"), os.path.join(work, "avg"))
    got = spark.read.schema("subreddit string, avg_score double").csv(os.path.join(work, "avg", "by_subreddit"))
    assert got.count() == forum.group_averages(spark, sf0001).count()
    jobs.best_relative(spark, os.path.join(work, "comments"), os.path.join(work, "best"))
    best = spark.read.schema("subreddit string, author string, rel_score double").json(os.path.join(work, "best"))
    assert _same(best, forum.best_relative(spark, sf0001))
    c.select("body").where(F.col("body").isNotNull()).write.text(os.path.join(work, "bodies"))
    jobs.corpus_vocabulary(spark, os.path.join(work, "bodies"), os.path.join(work, "vocab"))
    vocab = spark.read.schema("word string, count long").csv(os.path.join(work, "vocab"), header=True)
    assert _same(vocab, forum.corpus_vocabulary(spark, sf0001))


def test_text_and_csv_jobs(spark, sf0001):
    work = tempfile.mkdtemp(prefix="fieldkit-jobs-")
    load(spark, sf0001, "weather_obs").select(*OBSERVATION_COLUMNS).write.csv(os.path.join(work, "obs"))
    jobs.weather_etl(spark, os.path.join(work, "obs"), os.path.join(work, "etl"))
    etl = spark.read.schema("station string, date string, tmax double").json(os.path.join(work, "etl"))
    assert _same(etl, weather.weather_etl(spark, sf0001))
    lines = load(spark, sf0001, "pagecount_lines")
    lines.select(F.col("line").alias("value"), "file_name").write.partitionBy("file_name").text(os.path.join(work, "pc"))
    jobs.popular_pages(spark, os.path.join(work, "pc"), os.path.join(work, "popular"))
    pop = spark.read.schema("hour string, page string, requests long").csv(os.path.join(work, "popular"))
    assert _same(pop, pagecounts.popular_pages(spark, sf0001))
    load(spark, sf0001, "access_lines").select("line").write.text(os.path.join(work, "logs"))
    jobs.log_correlation(spark, os.path.join(work, "logs"), os.path.join(work, "corr"))
    assert spark.read.json(os.path.join(work, "corr")).first()["n_hosts"] == \
        accesslog.log_correlation(spark, sf0001).first()["n_hosts"]
    load(spark, sf0001, "search_users").write.json(os.path.join(work, "users"))
    jobs.bucket_summary(spark, os.path.join(work, "users"), os.path.join(work, "buckets"))
    out = spark.read.schema("bin long, sum_x long, avg_y double, n long").csv(os.path.join(work, "buckets"))
    assert len(os.listdir(os.path.join(work, "buckets"))) <= 2 + 2 * 2  # data files, checksums, marker
    assert _same(out, search.bucket_summary(spark, sf0001))


def test_walk_jobs(spark, sf0001):
    work = tempfile.mkdtemp(prefix="fieldkit-walks-")
    gpx = load(spark, sf0001, "gpx_tracks")
    for r in gpx.collect():
        with open(os.path.join(work, f"walk-{r.track_id}.gpx"), "w") as fh:
            fh.write(r.gpx)
    src = os.path.join(work, "in")
    os.makedirs(os.path.join(src, "gpx"))
    for name in os.listdir(work):
        if name.endswith(".gpx"):
            with open(os.path.join(work, name)) as fh, open(os.path.join(src, "gpx", name), "w") as out:
                out.write(fh.read())
    iso = F.date_format(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    load(spark, sf0001, "accel_readings").withColumn("timestamp", iso).write.json(os.path.join(src, "accel"))
    load(spark, sf0001, "phone_readings").write.csv(os.path.join(src, "phone"), header=True)
    jobs.sensor_fusion(spark, src, os.path.join(work, "fusion"))
    offsets = spark.read.csv(os.path.join(work, "fusion", "offsets"), header=True, inferSchema=True)
    want = tracks.sensor_fusion(spark, sf0001)
    assert sorted((r.track_id, round(r.best_offset, 9)) for r in offsets.collect()) == \
        sorted((r.track_id, round(r.best_offset, 9)) for r in want.collect())
    jobs.track_cleanup(spark, src, os.path.join(work, "cleanup"))
    back = spark.read.text(os.path.join(work, "cleanup", "gpx"), wholetext=True)
    assert back.count() == gpx.count()
