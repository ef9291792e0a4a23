"""Walk recordings: GPX points, track lengths, sensor buckets, clock-offset search, Kalman
smoothing of positions and compass readings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkit.functions.geo import haversine_m
from fieldkit.functions.temporal import MICROS_PER_SECOND, round_micros_half_even, ts_micros
from fieldkit.operators.kalman import StateSpaceModel, kalman_smooth
from fieldkit.operators.series import series_positions
from fieldkit.session import materialize, scratch_path
from fieldkit.sources.gpx import parse_gpx, read_gpx_folder, write_gpx
from fieldkit.sources.tables import load

BUCKET_MICROS = 4 * MICROS_PER_SECOND
# Candidate phone clock offsets in seconds: -5 + 10 j / 99 for j = 0..99.
OFFSET_COUNT = 100
GPS_STATE = ["lat", "lon", "Bx", "By"]
GPS_MODEL = StateSpaceModel(
    transition=np.array([[1.0, 0.0, 6e-7, 29e-7],
                         [0.0, 1.0, -43e-7, 12e-7],
                         [0.0, 0.0, 1.0, 0.0],
                         [0.0, 0.0, 0.0, 1.0]]),
    observation_sd=np.array([0.5, 0.5, 0.8, 0.8]),
    transition_sd=np.array([0.4, 0.4, 0.8, 0.8]),
)


def candidate_offset(j) -> F.Column:
    return F.lit(-5.0) + F.lit(10.0) * j / F.lit(99.0)


# ---------------------------------------------------------------- points and lengths

def gpx_points(spark: SparkSession, folder: str) -> DataFrame:
    return parse_gpx(load(spark, folder, "gpx_tracks", ["track_id", "gpx"]))


def gpx_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One row per GPX track point with coordinates and the point's own time."""
    return gpx_points(spark, folder)


def track_length_of(points: DataFrame) -> DataFrame:
    """Sum of haversine legs between consecutive points (by seq) of each track. A track is
    one document, so its points are bounded and a window per track is safe."""
    w = Window.partitionBy("track_id").orderBy("seq")
    legs = points.withColumns({"_lat2": F.lead("lat").over(w), "_lon2": F.lead("lon").over(w)})
    leg = F.when(F.col("_lat2").isNotNull(), haversine_m("lat", "lon", "_lat2", "_lon2"))
    return legs.groupBy("track_id").agg(F.count("*").alias("n_points"),
                                        F.coalesce(F.sum(leg), F.lit(0.0)).alias("length_m"))


def track_length(spark: SparkSession, folder: str) -> DataFrame:
    """Length in metres of each walk."""
    return track_length_of(gpx_points(spark, folder))


def gpx_export_to(points: DataFrame, out_dir: str) -> DataFrame:
    """Write one GPX document per track and return the documents parsed back."""
    write_gpx(points, out_dir)
    docs = read_gpx_folder(points.sparkSession, out_dir)
    return parse_gpx(docs.select(F.col("track_id").cast("bigint"), F.col("value").alias("gpx")))


def gpx_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export every track as GPX into a fresh folder under the checkpoint folder and read
    it back."""
    return gpx_export_to(gpx_points(spark, folder), scratch_path(spark, "gpx-export"))


# ---------------------------------------------------------------- sensor buckets

def bucket_of(micros) -> F.Column:
    return F.timestamp_micros(round_micros_half_even(micros, BUCKET_MICROS))


def accel_buckets(accel: DataFrame) -> DataFrame:
    return (accel.withColumn("bucket", bucket_of(ts_micros("timestamp")))
                 .groupBy("track_id", "bucket")
                 .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.avg("z").alias("z"),
                      F.count("*").alias("n")))


def accel_resample_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean accelerometer reading per walk and nearest 4-second bucket."""
    return accel_buckets(load(spark, folder, "accel_readings"))


ACCEL_RESAMPLE_MEAN_SQL = """
WITH a AS (SELECT *, epoch_us(timestamp) AS us FROM accel_readings),
b AS (SELECT *, CASE WHEN us - (us // 4000000) * 4000000 > 2000000
                       OR (us - (us // 4000000) * 4000000 = 2000000 AND (us // 4000000) % 2 = 1)
                     THEN us // 4000000 + 1 ELSE us // 4000000 END * 4000000 AS bus FROM a)
SELECT track_id, to_timestamp(bus // 1000000) AS bucket, AVG(x) AS x, AVG(y) AS y, AVG(z) AS z, COUNT(*)::BIGINT AS n
FROM b GROUP BY track_id, bus
"""


def phone_micros(spark: SparkSession, folder: str) -> DataFrame:
    """Phone readings with the clock anchored at the walk's first accelerometer reading:
    ``_base`` (micros) + ``time`` seconds."""
    first = load(spark, folder, "accel_readings", ["track_id", "timestamp"]).groupBy("track_id").agg(
        F.min(ts_micros("timestamp")).alias("_base"))
    phone = load(spark, folder, "phone_readings", ["track_id", "time", "gFx", "Bx", "By"])
    return phone.join(first, "track_id", "inner")


def gps_buckets(points: DataFrame) -> DataFrame:
    return (points.where(F.col("time").isNotNull())
                  .withColumn("bucket", bucket_of(ts_micros("time")))
                  .groupBy("track_id", "bucket").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")))


def time_bucket_join_of(spark: SparkSession, folder: str, offsets: DataFrame | None = None) -> DataFrame:
    """Bucket means of all devices. ``offsets`` has the phone's clock offset (``best_offset``) of each walk; without
    it, offset 0 holds for all."""
    phone = phone_micros(spark, folder)
    phone = phone.withColumn("best_offset", F.lit(0.0)) if offsets is None else phone.join(offsets.select("track_id", "best_offset"), "track_id")
    pb = (phone.withColumn("bucket", phone_bucket(F.col("best_offset"))).groupBy("track_id", "bucket")
               .agg(F.avg("gFx").alias("gFx"), F.avg("Bx").alias("Bx"), F.avg("By").alias("By")))
    ab = accel_buckets(load(spark, folder, "accel_readings")).select("track_id", "bucket", "x")
    gb = gps_buckets(gpx_points(spark, folder))
    j = gb.join(ab, ["track_id", "bucket"]).join(pb, ["track_id", "bucket"])
    return j.select("track_id", "bucket", "lat", "lon", "x", "gFx", "Bx", "By")


def time_bucket_join(spark: SparkSession, folder: str) -> DataFrame:
    """GPS, accelerometer and phone means on shared 4-second buckets (offset 0)."""
    return time_bucket_join_of(spark, folder)


EXACT = "decimal(38,15)"


def exact_mean(col: str) -> F.Column:
    """Mean whose value does not depend on the order rows are added in (decimal sums), so
    equal sets of rows give equal means, bit for bit."""
    return (F.sum(F.col(col).cast(EXACT)) / F.count(col)).cast("double")


def phone_bucket(offset) -> F.Column:
    """Bucket of a phone reading if the phone's clock is ``offset`` seconds behind."""
    return bucket_of(F.col("_base") + F.round((F.col("time") + offset) * MICROS_PER_SECOND).cast("long"))


def offset_ranges(phone: DataFrame) -> DataFrame:
    """Phone readings with each ``bucket`` that they can fall into, and the candidate offsets ``first`` to before
    ``upto`` that put them there. Ten seconds of offsets reach three or four buckets."""
    low, high = (ts_micros(phone_bucket(candidate_offset(F.lit(j)))) for j in (0, OFFSET_COUNT - 1))
    reached = phone.withColumn("_us", F.explode(F.sequence(low, high, F.lit(BUCKET_MICROS).cast("long"))))

    def first_in(bucket):
        """The smallest candidate in ``bucket`` or a later one: near where its edge lies, give or take rounding."""
        edge = (bucket - BUCKET_MICROS / 2 - F.col("_base")) / MICROS_PER_SECOND - F.col("time")
        guess = F.ceil((edge + 5) * 99 / 10).cast("int")
        there = [(guess + d, ts_micros(phone_bucket(candidate_offset(guess + d))) >= bucket) for d in (-1, 0)]
        found = F.when(there[0][1], there[0][0]).when(there[1][1], there[1][0]).otherwise(guess + 1)
        return F.greatest(F.lit(0), F.least(F.lit(OFFSET_COUNT), found))

    return reached.withColumns({"bucket": F.timestamp_micros("_us"), "first": first_in(F.col("_us")),
                                "upto": first_in(F.col("_us") + BUCKET_MICROS)}).drop("_us")


def steps(df: DataFrame, by: list[str], first: F.Column, upto: F.Column, values: dict[str, F.Column]) -> DataFrame:
    """Sums of ``values`` at every candidate offset, for rows that count from offset ``first`` to before ``upto``.

    Each row adds at one end of its range and subtracts at the other. A result row holds from offset ``at`` to before
    ``next``; there are at most as many as candidates for each ``by`` key."""
    ends = F.explode(F.array(F.struct(first.alias("at"), F.lit(1).alias("sign")), F.struct(upto.alias("at"), F.lit(-1).alias("sign"))))
    edges = df.select(*by, *[v.alias(c) for c, v in values.items()], ends.alias("end"))
    signed = {c: F.when(F.col("end.sign") > 0, F.col(c)).otherwise(-F.col(c)) for c in values}
    changes = edges.groupBy(*by, F.col("end.at").alias("at")).agg(*[F.sum(v).alias(c) for c, v in signed.items()])
    in_order = Window.partitionBy(*by).orderBy("at")
    upto_here = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(*by, "at", F.lead("at", 1, OFFSET_COUNT).over(in_order).alias("next"),
                          *[F.sum(c).over(upto_here).alias(c) for c in values]).where(F.col("at") < OFFSET_COUNT)


def sensor_fusion_of(spark: SparkSession, folder: str) -> DataFrame:
    """Best offset per walk by the score sum(gFx x) over the buckets that all devices share.

    Bucket means, and with them the scores, only change at a few offsets, so readings and buckets
    count as ranges of offsets and none is repeated for every candidate."""
    accel = load(spark, folder, "accel_readings").withColumn("bucket", bucket_of(ts_micros("timestamp")))
    ab = accel.groupBy("track_id", "bucket").agg(exact_mean("x").alias("x"))
    fixed = ab.join(gps_buckets(gpx_points(spark, folder)).select("track_id", "bucket"), ["track_id", "bucket"])
    phone = offset_ranges(phone_micros(spark, folder))
    one = F.lit(1).cast("long")
    sums = steps(phone, ["track_id", "bucket"], F.col("first"), F.col("upto"), {
        "total": F.coalesce(F.col("gFx").cast(EXACT), F.lit(0).cast(EXACT)), "values": F.col("gFx").isNotNull().cast("long"), "rows": one})
    means = sums.where("rows > 0").withColumn("gFx", F.try_divide("total", "values").cast("double")).join(fixed, ["track_id", "bucket"])
    # exact sums make candidates that join the same buckets tie exactly, whatever the
    # partitioning, so the smaller-offset rule decides between them
    product = F.coalesce((F.col("gFx") * F.col("x")).cast(EXACT), F.lit(0).cast(EXACT))
    scores = steps(means, ["track_id"], F.col("at"), F.col("next"), {"score": product, "n_buckets": one}).where("n_buckets > 0")
    best = scores.groupBy("track_id").agg(F.max(F.struct("score", (-F.col("at")).alias("_nj"), "n_buckets")).alias("_b"))
    return best.select("track_id", candidate_offset(-F.col("_b._nj")).alias("best_offset"),
                       F.col("_b.score").cast("double").alias("score"), F.col("_b.n_buckets").alias("n_buckets"))


def sensor_fusion(spark: SparkSession, folder: str) -> DataFrame:
    """Best phone clock offset of each walk by the gFx-x alignment score."""
    return sensor_fusion_of(spark, folder)


# ---------------------------------------------------------------- smoothing and compass

def gps_kalman_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """Kalman-smoothed bucket means of position and compass per walk (offset 0)."""
    rows = time_bucket_join(spark, folder).where(" AND ".join(f"{c} IS NOT NULL" for c in GPS_STATE))
    series = series_positions(rows.select("track_id", "bucket", *GPS_STATE), ["track_id"], ts_micros("bucket"))
    sm = kalman_smooth(series, ["track_id"], GPS_STATE, GPS_MODEL)
    return sm.select("track_id", "bucket", *GPS_STATE)


def attach_compass_of(spark: SparkSession, folder: str, points: DataFrame | None = None) -> DataFrame:
    pts = points if points is not None else gpx_points(spark, folder)
    phone = phone_micros(spark, folder)
    sec = F.floor((F.col("_base") + F.round(F.col("time") * MICROS_PER_SECOND).cast("long")) / MICROS_PER_SECOND)
    per_sec = phone.withColumn("_sec", sec).groupBy("track_id", "_sec").agg(
        F.avg("Bx").alias("Bx"), F.avg("By").alias("By"), F.count("*").alias("n_readings"))
    # a point matches only when its own time is a whole second
    whole = F.pmod(ts_micros("time"), F.lit(MICROS_PER_SECOND)) == 0
    p = pts.withColumn("_sec", F.when(F.col("time").isNotNull() & whole, F.floor(ts_micros("time") / MICROS_PER_SECOND)))
    j = p.join(per_sec, ["track_id", "_sec"], "left")
    return j.select("track_id", "seq", "time", "lat", "lon", "Bx", "By",
                    F.coalesce("n_readings", F.lit(0).cast("bigint")).alias("n_readings"))


def attach_compass(spark: SparkSession, folder: str) -> DataFrame:
    """Compass readings of the matching whole second attached to each GPS point."""
    return attach_compass_of(spark, folder)


def track_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each walk before and after Kalman smoothing of its points joined with
    compass readings (points lacking a compass reading are left out of the smoothing)."""
    return track_cleanup_parts(spark, folder)[0]


def track_cleanup_parts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(per-walk lengths, smoothed points ``track_id, segment, seq, lat, lon, time``)."""
    pts = materialize(attach_compass_of(spark, folder))
    raw = track_length_of(pts.select("track_id", "seq", "lat", "lon"))
    usable = pts.where(" AND ".join(f"{c} IS NOT NULL" for c in GPS_STATE))
    series = series_positions(usable.select("track_id", "seq", *GPS_STATE), ["track_id"], F.col("seq").cast("long"))
    sm = materialize(kalman_smooth(series, ["track_id"], GPS_STATE, GPS_MODEL))
    smoothed = track_length_of(sm.select("track_id", "seq", "lat", "lon")).select(
        "track_id", F.col("n_points").alias("n_smoothed"), F.col("length_m").alias("smoothed_length_m"))
    summary = (raw.join(smoothed, "track_id", "left")
                  .select("track_id", "n_points", F.col("length_m").alias("raw_length_m"), "n_smoothed",
                          "smoothed_length_m"))
    points = sm.join(pts.select("track_id", "seq", "time"), ["track_id", "seq"]).select(
        "track_id", F.lit(0).alias("segment"), "seq", "lat", "lon", "time")
    return summary, points
