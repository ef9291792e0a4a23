"""Exact nearest-neighbour join on the sphere without pairing every row with every row.

Points become 3-D unit vectors, so poles and the date line need no special cases. The reference points lie in a
cube that is split into eight cells again and again, but only where a cell holds more than ``CROWDED`` points. Probe
rows go down these levels together: each keeps the cells that may hold its nearest point, because their
boxes begin no further away than the box that surely has a point within reach ends. In the end a probe is compared
with the points of a few small cells, however dense or remote the points are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.functions.geo import haversine_m, unit_vector
from fieldkit.session import materialize

CROWDED = 32
DEEPEST = 24  # cells are then less than a metre wide
SMALL_LEVELS = 4  # with at most 8 ** 4 cells, which can be broadcast
AXES = "xyz"
ROUNDING = 1e-9


def _points(df: DataFrame, key: str, lat: str, lon: str) -> DataFrame:
    rows = df.select(F.col(key).alias("key"), F.col(lat).alias("lat"), F.col(lon).alias("lon")).where("lat is not null and lon is not null")
    return rows.withColumns(dict(zip(AXES, unit_vector("lat", "lon"))))


def _cell(level: int) -> list[Column]:
    last = (1 << level) - 1
    return [F.least(F.floor((F.col(a) + 1) * 2.0 ** (level - 1)), F.lit(last)).alias(f"c{a}") for a in AXES]


def _reach(farthest: bool) -> Column:
    """Distance (as a chord) from a probe to the nearest or the farthest corner or side of a cell's box."""
    parts = []
    for a in AXES:
        below, above = F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}")
        parts.append(F.greatest(F.abs(below), F.abs(above)) if farthest else F.greatest(below, above, F.lit(0.0)))
    return F.sqrt(sum(p * p for p in parts))


def nearest_on_sphere(probe: DataFrame, probe_key: str, probe_lat: str, probe_lon: str,
                      ref: DataFrame, ref_key: str, ref_lat: str, ref_lon: str, crowded: int = CROWDED) -> DataFrame:
    """For each probe row, the reference row at the smallest haversine distance; on an exact
    tie the smallest ``ref_key`` wins. Returns ``probe_key, ref_key, distance_m``.

    Probe keys must be unique; probes with NULL coordinates get no row."""
    # of points in one place, only the smallest key can win
    left = materialize(_points(ref, ref_key, ref_lat, ref_lon).groupBy("lat", "lon", *AXES).agg(F.min("key").alias("ref")))
    cell = [f"c{a}" for a in AXES]
    searching = _points(probe, probe_key, probe_lat, probe_lon).withColumns({**{c: F.lit(0).cast("long") for c in cell}, "bound": F.lit(4.0)})
    compared = []
    for level in range(DEEPEST + 1):
        here = left.select("*", *_cell(level))
        boxes = here.groupBy(*cell).agg(F.count("*").alias("n"), *[f(a).alias(f"{side}_{a}") for a in AXES for side, f in (("low", F.min), ("high", F.max))])
        boxes = materialize(boxes.withColumn("split", (F.col("n") > crowded) & F.lit(level < DEEPEST)))
        near = boxes.select(*cell, "split", *[c for c in boxes.columns if c[:3] in ("low", "hig")])
        if level:  # a cell's eight parts are found by the cell
            near = near.select(*[F.floor(F.col(c) / 2).alias(f"up_{c}") for c in cell], *near.columns)
            searching = searching.withColumnsRenamed({c: f"up_{c}" for c in cell})
        near = F.broadcast(near) if level <= SMALL_LEVELS else near
        on = [f"up_{c}" if level else c for c in cell]
        found = searching.join(near, on).withColumn("bound", F.least("bound", F.min(_reach(True)).over(Window.partitionBy("key"))))
        found = materialize(found.where(_reach(False) <= F.col("bound") + ROUNDING).select("key", "lat", "lon", *AXES, *cell, "bound", "split"))
        points = here.join(boxes.where("not split").select(*cell), cell).select(*cell, "ref", F.col("lat").alias("ref_lat"), F.col("lon").alias("ref_lon"))
        pairs = found.where("not split").join(points, cell).withColumn("distance", haversine_m("lat", "lon", "ref_lat", "ref_lon"))
        compared.append(pairs.groupBy("key").agg(F.min(F.struct("distance", "ref")).alias("best")))
        searching = found.where("split").drop("split")
        if boxes.where("split").isEmpty():
            break
        left = here.join(boxes.where("split").select(*cell), cell, "left_semi").drop(*cell)
    best = reduce(DataFrame.union, compared).groupBy("key").agg(F.min("best").alias("best"))
    return best.select(F.col("key").alias(probe_key), F.col("best.ref").alias(ref_key), F.col("best.distance").alias("distance_m"))
