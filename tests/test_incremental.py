"""Keyed upserts and streaming jobs: restarts and replays neither lose nor double rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fieldkit.operators.upsert import read_current, upsert_latest
from fieldkit.plans.forum import forum_averages
from fieldkit.session import STATE_CONF
from fieldkit.sources.comments import COMMENT_COLUMNS
from fieldkit.sources.tables import load
from fieldkit.streaming import jobs


def _scratch(label):
    return tempfile.mkdtemp(prefix=f"fieldkit-{label}-")


def test_upsert_is_idempotent_and_order_free(spark, sf0001):
    c = load(spark, sf0001, "forum_comments").select(*COMMENT_COLUMNS)
    parts = c.withColumn("_b", F.pmod(F.xxhash64("id", "retrieved_on"), F.lit(3)))
    t1, t2 = _scratch("up1"), _scratch("up2")
    for b in (0, 1, 2):
        upsert_latest(spark, t1, parts.where(F.col("_b") == b).drop("_b"))
    for b in (2, 1, 1, 0, 2):
        upsert_latest(spark, t2, parts.where(F.col("_b") == b).drop("_b"))
    a, b = read_current(spark, t1), read_current(spark, t2)
    assert a.count() == c.select("id").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    newest = c.groupBy("id").agg(F.max("retrieved_on").alias("retrieved_on"))
    assert a.select("id", "retrieved_on").exceptAll(newest).count() == 0


def test_stream_group_averages_survives_restart(spark, sf0001):
    c = load(spark, sf0001, "forum_comments").select(*COMMENT_COLUMNS)
    staged = c.withColumn("arrival", F.pmod(F.xxhash64("id", "score", "retrieved_on"), F.lit(4)))
    landing, out, ckpt = _scratch("landing"), _scratch("out"), _scratch("ckpt")
    for phase in ((0, 1), (2, 3)):
        for b in phase:
            staged.where(F.col("arrival") == b).write.mode("append").partitionBy("arrival").json(landing)
        jobs.run(jobs.stream_group_averages(spark, landing, out, ckpt, files_per_batch=3))
    # running again with nothing new changes nothing
    jobs.run(jobs.stream_group_averages(spark, landing, out, ckpt))
    got = jobs.read_published(spark, out)
    want = forum_averages(c)
    joined = got.join(want.withColumnRenamed("avg_score", "w"), "subreddit", "full")
    assert joined.count() == want.count()
    assert joined.where(~((F.col("avg_score").isNull() & F.col("w").isNull())
                          | (F.abs(F.col("avg_score") - F.col("w")) < 1e-9))).count() == 0
    assert os.path.isdir(ckpt)


def test_stream_state_is_kept_on_disk(spark):
    key, memory = next(iter(STATE_CONF)), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    kept = []
    for begun_in_memory in (False, True):
        landing, out, ckpt = _scratch("landing"), _scratch("out"), _scratch("ckpt")
        for arrival in (0, 1):  # comments made up for the test; five of them come twice
            spark.range(5 * arrival, 5 * arrival + 10).select(
                F.col("id").cast("string").alias("id"), F.lit("1400000000").alias("created_utc"), F.lit("made-up").alias("subreddit")
            ).write.mode("append").json(landing)
            if begun_in_memory and not arrival:
                spark.conf.set(key, memory)
            query = jobs.stream_daily_comment_counts(spark, landing, out, ckpt)
            jobs.run(query)
            spark.conf.unset(key)
            kept.append(all(any("rocksdb" in m for m in s.customMetrics) for s in query.lastProgress.stateOperators))
        assert [r.comment_count for r in jobs.read_published(spark, out).collect()] == [15]
    assert kept == [True, True, False, False]  # a stream goes on with the kind of state that it began with
    assert not [k for k in STATE_CONF if spark.conf.get(k, None)]
