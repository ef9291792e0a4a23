"""Operators compared with brute-force or closed-form versions on small inputs built here,
including odd rows (NULLs, repeats, constant groups, a group holding most rows)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from fieldkit.functions.temporal import round_micros_half_even
from fieldkit.operators.groups import rows_at_group_max
from fieldkit.operators.histogram import auto_bin_histogram, fixed_bin_histogram
from fieldkit.operators.nearest import nearest_on_sphere
from fieldkit.operators.positions import positions, totals_before
from fieldkit.operators.stats import  normality_test


def _groups(spark, seed=1):
    rng = np.random.default_rng(seed)
    rows = [("hot", float(v)) for v in rng.normal(10, 3, 3000).round(1)]
    rows += [("small", float(v)) for v in rng.integers(0, 5, 15)]
    rows += [("one", 7.0), ("const", 2.0), ("const", 2.0), ("const", 2.0), ("nulls", None), ("hot", None)]
    return spark.createDataFrame(rows, "g string, v double"), pd.DataFrame(rows, columns=["g", "v"])


def test_fixed_and_auto_histograms_match_numpy(spark):
    df, pdf = _groups(spark)
    got = fixed_bin_histogram(df, ["g"], "v", 10).toPandas()
    for g, part in pdf.dropna().groupby("g"):
        h = got[got.g == g].sort_values("bin")
        if part["v"].nunique() == 1:
            assert list(h["count"]) == [len(part)]
            continue
        counts, edges = np.histogram(part["v"], bins=10, range=(part["v"].min(), part["v"].max()))
        assert list(h["count"]) == list(counts)
        assert np.allclose(h["lower"], edges[:-1])
    auto = auto_bin_histogram(df, ["g"], "v").toPandas()
    for g, part in pdf.dropna().groupby("g"):
        h = auto[auto.g == g]
        assert h["count"].sum() == len(part)
        assert list(h.sort_values("bin")["bin"]) == list(range(len(h)))


def test_normality_matches_numpy_moments(spark):
    rng = np.random.default_rng(9)
    x = rng.gamma(2.0, 1.0, 200)
    df = spark.createDataFrame([("g", float(v)) for v in x] + [("tiny", 1.0)] * 5 + [("flat", 3.0)] * 20,
                               "g string, v double")
    got = normality_test(df, ["g"], "v").toPandas().set_index("g")
    n = len(x)
    d = x - x.mean()
    g1 = (d ** 3).mean() / (d ** 2).mean() ** 1.5
    g2 = (d ** 4).mean() / (d ** 2).mean() ** 2 - 3
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    z1 = delta * math.asinh(y / alpha)
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xx = (g2 + 3 - e) / math.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    aa = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    term2 = np.cbrt((1 - 2.0 / aa) / (1 + xx * math.sqrt(2 / (aa - 4.0))))
    z2 = (1 - 2 / (9.0 * aa) - term2) / math.sqrt(2 / (9.0 * aa))
    k2 = z1 ** 2 + z2 ** 2
    assert math.isclose(got.loc["g", "statistic"], k2, rel_tol=1e-9)
    assert math.isclose(got.loc["g", "p_value"], math.exp(-k2 / 2), rel_tol=1e-9)
    assert pd.isna(got.loc["tiny", "statistic"]) and pd.isna(got.loc["flat", "statistic"])


def test_rows_at_group_max_keeps_ties_and_repeats(spark):
    rows = [("a", 1, "x"), ("a", 5, "y"), ("a", 5, "z"), ("a", 5, "z"), ("b", None, "n"), ("b", 2, "m")]
    df = spark.createDataFrame(rows, "k string, v long, w string")
    got = sorted(tuple(r) for r in rows_at_group_max(df, ["k"], "v").select("k", "v", "w").collect())
    assert got == [("a", 5, "y"), ("a", 5, "z"), ("a", 5, "z"), ("b", 2, "m")]


def test_positions_are_a_permutation_in_order(spark):
    rng = np.random.default_rng(2)
    rows = [("hot", int(v)) for v in rng.integers(0, 4, 2000)] + [("cold", 7), ("cold", 7), ("cold", 1)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = positions(df, ["g"], "v", descending=True).toPandas()
    for g, part in got.groupby("g"):
        part = part.sort_values("position")
        assert list(part["position"]) == list(range(len(part)))
        assert list(part["v"]) == sorted(part["v"], reverse=True)


def test_totals_before_rows_of_large_groups(spark):
    """Every range sees a part of a group only, whether its values differ or not."""
    pick = np.random.default_rng(8)
    rows = [(g, float(v), int(w)) for g, n in ((None, 900), ("a", 3000), ("b", 1)) for v, w in zip(pick.normal(size=n), pick.integers(0, 9, n))]
    df = spark.createDataFrame(rows, "g string, v double, w long").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = totals_before(df, ["g"], [F.col("v")], "w", "before").withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(rows) and got[got.g == "a"].task.nunique() > 2
    for _, part in got.groupby("g", dropna=False):
        part = part.sort_values("v")
        assert list(part.before) == [0, *part.w.cumsum()[:-1]]


def test_nearest_on_sphere_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    probes = [(i, float(rng.uniform(-89, 89)), float(rng.uniform(-180, 180))) for i in range(60)]
    probes += [(100, 89.9, 10.0), (101, -0.1, 179.99), (102, None, 3.0)]
    refs = [(f"s{j:03d}", float(rng.uniform(-60, 60)), float(rng.uniform(-180, 180))) for j in range(25)]
    refs += [("s900", refs[0][1], refs[0][2])]  # exact tie with s000
    refs += [(f"t{j}", 48.0 + j / 1e5, 11.0) for j in range(12)]  # a few metres apart
    probes += [(200, 48.00003, 11.00001), (201, 50.0, 12.0)]
    p = spark.createDataFrame(probes, "id long, lat double, lon double")
    r = spark.createDataFrame(refs, "sid string, lat double, lon double")
    # one cell for all points, and cells that are split many times where points crowd
    got, split = (nearest_on_sphere(p, "id", "lat", "lon", r, "sid", "lat", "lon", crowded).toPandas().set_index("id").sort_index() for crowded in (32, 2))
    assert got.equals(split)
    radius = 6_367_000.0

    def hav(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * radius * math.asin(min(1.0, math.sqrt(h)))
    for pid, lat, lon in probes:
        if lat is None:
            assert pid not in got.index
            continue
        best = min(refs, key=lambda s: (hav((lat, lon), (s[1], s[2])), s[0]))
        assert got.loc[pid, "sid"] == best[0]
        assert math.isclose(got.loc[pid, "distance_m"], hav((lat, lon), (best[1], best[2])), rel_tol=1e-9)


def test_round_half_even_buckets(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1_999_999, 2_000_000, 6_000_000, 10_000_000, -2_000_000, -6_000_000)],
                               "us long")
    got = [r[0] for r in df.select(round_micros_half_even(F.col("us"), 4_000_000)).collect()]
    assert got == [0, 0, 0, 8_000_000, 8_000_000, 0, -8_000_000]
