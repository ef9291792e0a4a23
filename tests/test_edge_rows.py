"""Rows that once stopped a job or went missing: short series, one-sided forums, empty segments, wild times."""

from __future__ import annotations

import datetime as dt

import numpy as np

from fieldkit.plans import colour, forum, search
from fieldkit.functions.text import words
from fieldkit.functions.temporal import utc_date_from_seconds


def test_forum_without_weekend_comments_gets_all_twelve_tests(spark):
    days = [dt.date(2012, 3, 5) + dt.timedelta(days=i) for i in range(40)]
    daily = spark.createDataFrame([(d, "work", 5 + i % 4) for i, d in enumerate(days) if d.weekday() < 5],
                                  "date date, subreddit string, comment_count long")
    got = forum.weekend_tests(daily, ["subreddit"]).collect()
    assert len({(r.variant, r.test) for r in got}) == len(got) == 12
    assert all(r.statistic is None for r in got if r.test == "normal_weekend")


def test_ab_test_without_instructors(spark):
    users = spark.createDataFrame([(i, False, 3, i % 3) for i in range(20)],
                                  "uid long, is_instructor boolean, login_count long, search_count long")
    got = {(r.segment, r.test): r for r in search.ab_test_of(users).collect()}
    assert len(got) == 4 and got["instructors", "chi2"].p_value is None and got["instructors", "mannwhitney"].n == 0
    assert got["all", "chi2"].n == 20


def test_time_outside_the_calendar_is_null(spark):
    df = spark.createDataFrame([(10 ** 18,), (86400,)], "s long").select(utc_date_from_seconds("s").alias("d"))
    assert [r.d for r in df.collect()] == [None, dt.date(1970, 1, 2)]


def test_words_are_split_before_lower_casing(spark):
    df = spark.createDataFrame([("ΟΔΟΣ.ΑΒ",)], "t string").select(words("t").alias("w"))
    assert df.first().w == ["οδος", "αβ"]


def test_colour_features_can_be_written(spark, tmp_path):
    table = spark.createDataFrame([(255, 0, 0, "red")], "R int, G int, B int, Label string")
    colour.colour_features(spark, {"colour_samples": table}).write.parquet(str(tmp_path / "out"))
    assert abs(spark.read.parquet(str(tmp_path / "out")).first().lab_l - 53.2406) < 1e-3


def test_rating_posted_outside_the_calendar_keeps_its_residual(spark):
    rows = [("a", forum.RATING_FORUM, "12/10", "1325376000"), ("b", forum.RATING_FORUM, "13/10", "1325462400"),
            ("c", forum.RATING_FORUM, "11/10", "9000000000000000000")]  # made up
    table = spark.createDataFrame(rows, "id string, subreddit string, body string, created_utc string")
    got = {r.id: r for r in forum.rating_residuals(spark, {"forum_comments": table}).collect()}
    assert got["c"].created is None and got["c"].residual is not None
    assert got["a"].created is not None
    assert forum.rating_residual_histogram(spark, {"forum_comments": table}).agg({"count": "sum"}).first()[0] == 3
