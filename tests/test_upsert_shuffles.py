"""The keyed table moves each row once for every merge."""

from __future__ import annotations

from fieldkit.operators.upsert import read_current, upsert_latest


def test_rows_are_dealt_out_once(spark, tmp_path):
    rows = spark.createDataFrame([(str(i % 50), i, "x") for i in range(200)], "id string, retrieved_on long, body string").localCheckpoint()
    context = spark.sparkContext
    context.setJobGroup("merge", "merge")
    upsert_latest(spark, str(tmp_path / "t"), rows, buckets=3)
    context.setJobGroup("other", "other")
    assert len(context.statusTracker().getJobIdsForGroup("merge")) == 2  # one for the shuffle, one for writing
    assert {(r.id, r.retrieved_on) for r in read_current(spark, str(tmp_path / "t")).collect()} == {(str(i % 50), i) for i in range(150, 200)}
