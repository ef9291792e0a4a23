"""Queries whose result SQL can state are compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from fieldkit.plans import  colour, forum, search


def test_rating_trend_matches_sql(spark, sf001):
    from compare import duck
    got = forum.rating_trend(spark, sf001).first()
    want = duck(sf001, forum.RATING_TREND_SQL).iloc[0]
    assert got["n"] == want["n"]
    for c in ("slope", "intercept", "r"):
        assert abs(got[c] - want[c]) <= 1e-9 * max(1.0, abs(want[c]))
    assert 0 <= got["p_value"] <= 1


def test_colour_features_match_sql(spark, sf001):
    """DuckDB, like Spark, treats R and r as one name, so the SQL result's second set of
    channel columns is renamed; values are compared by position."""
    from compare import duck, rows_of
    got = colour.colour_features(spark, sf001).toPandas()
    want = duck(sf001, colour.COLOUR_FEATURES_SQL)
    want.columns = list(got.columns)
    g, w = rows_of(got, list(got.columns)), rows_of(want, list(want.columns))
    assert len(g) == len(w)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            assert (abs(x - y) <= 1e-9 * max(1.0, abs(y))) if isinstance(x, float) else x == y, (a, b)
