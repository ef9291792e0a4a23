"""Walk analyses on recordings made up here, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from statistics import fmean

import numpy as np
import pytest

from fieldkit.plans import tracks

START = datetime(2024, 3, 1, 12, 0, 0, 250_000, tzinfo=timezone.utc)
SHIFT = {1: 2.3, 2: -3.1}  # seconds by which each phone's clock is behind


def _bucket(micros: int) -> int:
    return round(Fraction(micros, 4_000_000)) * 4  # halves go to the even multiple


def _micros(t: datetime) -> int:
    return (t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def _means(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return {key: [fmean(v) for v in zip(*values)] for key, values in groups.items()}


@pytest.fixture(scope="module")
def walks(spark):
    rng = np.random.default_rng(5)
    accel, phone, gps = [], [], []
    for track, shift in SHIFT.items():
        level = rng.normal(0, 1, 100)  # the same movement is felt by both devices
        for i in range(240):
            t = START + timedelta(seconds=0.5 * i)
            accel.append((track, t, float(level[_bucket(_micros(t)) // 4 % 100]), 0.0, 1.0))
            u = START + timedelta(seconds=0.5 * i + 0.013)
            felt = float(level[_bucket(_micros(u)) // 4 % 100])
            phone.append((track, 0.5 * i + 0.013 - shift, felt, 0.0, 0.0, *map(float, rng.normal(0, 9, 3))))
        for i in range(100):
            t = START.replace(microsecond=500_000 if i % 10 == 3 else 0) + timedelta(seconds=i)
            gps.append((track, i, 49.0 + track + i * 1e-4, -123.0, t))
    docs = []
    for track in SHIFT:
        points = "".join(f'<trkpt lat="{lat!r}" lon="{lon!r}"><time>{t.isoformat().replace("+00:00", "Z")}</time></trkpt>'
                         for k, _, lat, lon, t in gps if k == track)
        docs.append((track, f'<gpx xmlns="http://www.topografix.com/GPX/1/0"><trk><trkseg>{points}</trkseg></trk></gpx>'))
    tables = {
        "accel_readings": spark.createDataFrame(accel, "track_id long, timestamp timestamp, x double, y double, z double"),
        "phone_readings": spark.createDataFrame(
            phone, "track_id long, time double, gFx double, gFy double, gFz double, Bx double, By double, Bz double"),
        "gpx_tracks": spark.createDataFrame(docs, "track_id long, gpx string")}
    return tables, accel, phone, gps


def _phone_micros(time: float, offset: float = 0.0) -> int:
    return _micros(START) + math.floor((time + offset) * 1e6 + 0.5)


def _joined(accel, phone, gps, offset=0.0):
    """(track, bucket) -> lat, lon, x, gFx, Bx, By."""
    a = _means(((r[0], _bucket(_micros(r[1]))), r[2:3]) for r in accel)
    p = _means(((r[0], _bucket(_phone_micros(r[1], offset))), (r[2], r[5], r[6])) for r in phone)
    g = _means(((r[0], _bucket(_micros(r[4]))), r[2:4]) for r in gps)
    return {key: [*g[key], *a[key], *p[key]] for key in a.keys() & p.keys() & g.keys()}


def test_buckets_of_three_devices(spark, walks):
    tables, *rows = walks
    want = _joined(*rows)
    got = {(r.track_id, int(r.bucket.timestamp())): [r.lat, r.lon, r.x, r.gFx, r.Bx, r.By]
           for r in tracks.time_bucket_join(spark, tables).collect()}
    assert got.keys() == want.keys() and len(want) > 40
    assert all(np.allclose(got[key], want[key]) for key in want)


def test_clock_offset_is_found(spark, walks):
    tables, *rows = walks
    offsets = [-5 + 10 * j / 99 for j in range(100)]
    scores = defaultdict(list)
    for offset in offsets:
        joined = _joined(*rows, offset)
        for track in SHIFT:
            scores[track].append(sum(v[3] * v[2] for (t, _), v in joined.items() if t == track))
    for r in tracks.sensor_fusion(spark, tables).collect():
        best = max(scores[r.track_id])
        first = next(o for o, s in zip(offsets, scores[r.track_id]) if s > best - 1e-9)
        assert r.best_offset == pytest.approx(first) and r.score == pytest.approx(best)
        assert abs(r.best_offset - SHIFT[r.track_id]) < 0.6


def test_compass_of_the_same_second(spark, walks):
    tables, _, phone, gps = walks
    seconds = defaultdict(list)
    for r in phone:
        seconds[r[0], _phone_micros(r[1]) // 1_000_000].append(r[5:7])
    got = {(r.track_id, r.seq): r for r in tracks.attach_compass(spark, tables).collect()}
    assert len(got) == len(gps)
    first = min(seq for _, seq in got)
    for track, i, _, _, t in gps:
        r, found = got[track, i + first], seconds.get((track, int(t.timestamp())), []) if not t.microsecond else []
        assert r.n_readings == len(found)
        assert np.allclose([r.Bx, r.By], np.mean(found, axis=0)) if found else r.Bx is None and r.By is None


def test_length_of_a_walk_due_north(spark, walks):
    got = {r.track_id: (r.n_points, r.length_m) for r in tracks.track_length(spark, walks[0]).collect()}
    arc = math.radians(99e-4) * 6_367_000
    assert got == {track: (100, pytest.approx(arc, rel=1e-6)) for track in SHIFT}


def test_cleanup_smooths_points_with_a_compass(spark, walks):
    tables = walks[0]
    usable = {r.track_id: r.n for r in tracks.attach_compass(spark, tables).where("n_readings > 0").groupBy("track_id").agg(
        {"*": "count"}).toDF("track_id", "n").collect()}
    for r in tracks.track_cleanup(spark, tables).collect():
        assert (r.n_points, r.n_smoothed) == (100, usable[r.track_id])
        assert r.raw_length_m > 0 and r.smoothed_length_m > 0
