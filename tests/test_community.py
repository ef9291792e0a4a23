"""Threads, clusters, saved models and caller-supplied readers on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from fieldkit.ml.clusters import kmeans_labels, nearest_centre
from fieldkit.plans import accesslog, climate, colour, community, rejected


def test_threads_with_circles_and_a_long_chain(spark):
    parents = {"a": "t3_post", "b": "t1_a", "c": "t1_gone", "x": "t1_y", "y": "t1_x", "z": "t1_x", "self": "t1_self"}
    parents |= {f"n{i}": f"t1_n{i - 1}" if i else "t1_b" for i in range(70)}
    rows = [(i, p, 5) for i, p in parents.items()] + [("b", "t1_c", 1), ("a", "t3_post", 5)]
    got = {r.id: tuple(r)[1:] for r in community.comment_threads_of(
        spark.createDataFrame(rows, "id string, parent_id string, retrieved_on long")).collect()}
    assert len(got) == len(parents)
    assert got["a"] == ("a", 0, 1, 72) and got["c"] == ("c", 0, 0, 1) and got["n69"] == ("a", 71, 0, 72)
    assert got["x"] == (None, None, 2, None) and got["z"] == (None, None, 0, None) and got["self"] == (None, None, 1, None)


def test_visits_run_across_midnight(spark):
    at = [86_400 - 1_800, 86_400, 86_400 + 1_801, 86_400 - 1_800]
    rows = spark.createDataFrame([("h", t, 10) for t in at], "hostname string, at long, bytes long")
    got = accesslog.visits_of(rows.withColumn("at", F.timestamp_seconds("at"))).orderBy("session").collect()
    assert [(r.session, r.requests, r.bytes) for r in got] == [(1, 3, 30), (2, 1, 10)]


def test_valid_and_invalid_lines_add_up(spark, sf001):
    bad = rejected.quarantined_lines(spark, sf001)
    counts = rejected.lines_per_file(spark, sf001, bad).agg(F.sum("valid"), F.sum("invalid")).first()
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet").count() for t in ("pagecount_lines", "access_lines")]
    assert tuple(counts) == (sum(tables) - bad.count(), bad.count())


def test_traffic_with_other_functions(spark):
    lines = spark.createDataFrame([("f", "one.x 5"), ("f", "two 6"), ("f", "bad")], "file_name string, line string")
    parse = lambda r: dict(file_name=r["file_name"], path=r["line"].split()[0], bytes=int(r["line"].split()[1])) if " " in r["line"] else None
    got = accesslog.traffic_of(lines, parse, lambda path: path[-1], lambda rows, side: rows.assign(kind=rows["extension"].map(side)), {"x": "X", "o": "O"})
    assert {tuple(r) for r in got.collect()} == {("f", "X", 1, 5), ("f", "O", 1, 6)}


def test_saved_colour_model_matches_numpy(spark, sf001):
    got = colour.saved_colour_model(spark, sf001).toPandas()
    x = colour.lab_features(spark.read.parquet(f"{sf001}/colour_samples.parquet")).toPandas()
    f, y = x[["lab_l", "lab_a", "lab_b"]].to_numpy(), x["Label"].to_numpy()
    names = sorted(set(y))
    score = np.stack([np.log(np.mean(y == n)) - 0.5 * sum(
        np.log(2 * np.pi * v) + (f[:, j] - f[y == n, j].mean()) ** 2 / v
        for j in range(3) for v in [f[y == n, j].var() + 1e-9 * f.var(axis=0).max()]) for n in names], axis=1)
    want = sorted(zip(x.R, x.G, x.B, y, (names[i] for i in score.argmax(axis=1))))
    assert sorted(got.itertuples(index=False, name=None)) == want


def test_clusters_are_a_settled_optimum(spark, sf001):
    rows = climate.archived_and_current(spark, sf001)
    got = kmeans_labels(rows, climate.FEATURES).toPandas()
    again = kmeans_labels(rows.orderBy(F.desc("year")).repartition(5), climate.FEATURES).toPandas()
    assert got.sort_values(["station", "year"])["cluster"].tolist() == again.sort_values(["station", "year"])["cluster"].tolist()
    x, own = got[climate.FEATURES].to_numpy(), got["cluster"].to_numpy()
    centres = np.stack([x[own == j].mean(axis=0) for j in range(8)])
    near, distance = nearest_centre(x, centres)
    assert (near == own).all() and (np.diff(centres[:, 0]) > 0).all()
    best, random = np.inf, np.random.default_rng(3)
    for _ in range(50):
        c = x[random.choice(len(x), 8, replace=False)]
        for _ in range(60):
            a = nearest_centre(x, c)[0]
            c = np.stack([x[a == j].mean(axis=0) if (a == j).any() else c[j] for j in range(8)])
        best = min(best, nearest_centre(x, c)[1].sum())
    assert distance.sum() <= 1.05 * best


def test_clusters_of_few_and_no_rows(spark):
    rows = spark.createDataFrame([(3.0, 1.0), (1.0, 2.0), (1.0, 2.0), (1.0, 1.0)], "a double, b double")
    got = {(r.a, r.b): r.cluster for r in kmeans_labels(rows, ["a", "b"]).collect()}
    assert got == {(1.0, 1.0): 0, (1.0, 2.0): 1, (3.0, 1.0): 2}
    assert kmeans_labels(rows.limit(0), ["a", "b"]).count() == 0


def test_related_forums_with_busy_authors(spark):
    """Few forums are enough to be busy here, so most pairs come from sets of busy authors."""
    pick = random.Random(8)
    rows = [(f"f{pick.randint(0, 39)}", f"a{int(pick.paretovariate(0.6)) % 60}") for _ in range(500)]
    rows += [(f"f{i}", "bot") for i in range(0, 60, 2)] + [("f1", None), ("f2", "[deleted]"), ("alone", "hermit")]
    authors: dict[str, set] = {}
    for forum, author in rows:
        if author not in (None, "[deleted]"):
            authors.setdefault(forum, set()).add(author)
    want = set()
    for a in authors:
        alike = sorted((-len(authors[a] & authors[b]) / len(authors[a] | authors[b]), b) for b in authors if b != a and authors[a] & authors[b])
        want |= {(a, i + 1, b, len(authors[a] & authors[b]), -s) for i, (s, b) in enumerate(alike[:3])}
    table = spark.createDataFrame(rows, "subreddit string, author string")
    for busy in (0, 3, 25, 1000):
        assert {tuple(r) for r in community.related_forums_of(table, 3, busy).collect()} == want


def test_related_forums_keep_no_lists_of_authors(spark, monkeypatch):
    """A forum's row stays small, however many busy authors it has."""
    kept = []
    monkeypatch.setattr(community, "materialize", lambda df: kept.append(df.schema) or df.localCheckpoint())
    table = spark.createDataFrame([(f"f{f}", f"a{a}") for f in range(4) for a in range(30)], "subreddit string, author string")
    found = community.related_forums_of(table, 3, 2).collect()
    assert len(found) == 12 and {(r.shared, r.similarity) for r in found} == {(30, 1.0)}
    assert kept and not any("array" in schema.simpleString() for schema in kept)
