"""Spells of days that were unusually warm for their station and time of year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkit.functions.temporal import calendar_date, leap_year_day
from fieldkit.plans.weather import OBS, distinct_readings
from fieldkit.session import materialize
from fieldkit.sources.tables import load

YEAR = 366  # calendar days, 29 February included
REACH = 15  # days before and after a date that count as the same time of year
SHORTEST = 3  # days in a spell


def warm_thresholds(readings: DataFrame, reach: int = REACH) -> DataFrame:
    """``station, day, threshold``: the smallest value that at least 90 % of the readings (``station, day, value``)
    around each calendar day do not exceed.

    The values of a day are gathered once. Days near the turn of the year also stand before or after it, so
    that one window of neighbouring days serves every date. A task holds one station's record at most."""
    daily = readings.groupBy("station", "day").agg(F.collect_list("value").alias("values"))
    day = F.col("day")
    places = F.array_compact(F.array(day, F.when(day > YEAR - reach, day - YEAR), F.when(day <= reach, day + YEAR)))
    around = Window.partitionBy("station").orderBy("place").rangeBetween(-reach, reach)
    near = daily.withColumn("place", F.explode(places)).withColumn("near", F.flatten(F.collect_list("values").over(around)))
    rank = F.floor((F.size("near") * 9 + 9) / 10).cast("int")
    return near.where(F.col("place") == day).select("station", "day", F.element_at(F.array_sort("near"), rank).alias("threshold"))


def warm_spells_of(obs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Runs of at least ``shortest`` consecutive dates whose daily maximum is above the threshold of the time of year."""
    date = calendar_date("date")
    readings = distinct_readings(obs, "TMAX").select("station", date.alias("date"), "value").where("date is not null")
    readings = materialize(readings.withColumn("day", leap_year_day("date")))
    warm = readings.join(warm_thresholds(readings), ["station", "day"]).where("value > threshold")
    # consecutive dates keep the same distance from their number
    number = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    runs = warm.withColumn("run", F.unix_date("date") - number).groupBy("station", "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("days"),
        (F.max("value") / 10.0).cast("double").alias("peak_tmax"),
        (F.sum(F.col("value") - F.col("threshold")) / 10.0).cast("double").alias("excess"))
    return runs.where(F.col("days") >= shortest).drop("run")


def warm_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of three or more unusually warm days at every station."""
    return warm_spells_of(load(spark, folder, OBS, ["station", "date", "observation", "value", "qflag"]))


WARM_SPELLS_SQL = """
WITH r AS (SELECT DISTINCT ON (station, date) station, try_strptime(date, '%Y%m%d')::DATE AS date, value FROM weather_obs
           WHERE observation = 'TMAX' AND qflag IS NULL AND value <> -9999 AND try_strptime(date, '%Y%m%d') IS NOT NULL),
d AS (SELECT *, dayofyear(make_date(2000, month(date), day(date))) AS place FROM r),
c AS (SELECT DISTINCT station, place FROM d),
n AS (SELECT c.station, c.place, d.value FROM c JOIN d ON c.station = d.station
      AND least(abs(c.place - d.place), 366 - abs(c.place - d.place)) <= 15),
t AS (SELECT station, place, list_sort(list(value))[(count(*) * 9 + 9) // 10] AS threshold FROM n GROUP BY ALL),
w AS (SELECT d.*, threshold, date - row_number() OVER (PARTITION BY station ORDER BY date)::INTEGER AS run
      FROM d JOIN t USING (station, place) WHERE value > threshold)
SELECT station, min(date) AS first_day, max(date) AS last_day, count(*)::BIGINT AS days, max(value) / 10.0 AS peak_tmax,
       (sum(value - threshold) / 10.0)::DOUBLE AS excess
FROM w GROUP BY station, run HAVING count(*) >= 3
"""
