"""Weather station analyses: temperature cleaning, station means, nearest station of each
city, precipitation totals, pivots, margins and the monthly climate features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.functions.temporal import month_key
from fieldkit.operators.nearest import nearest_on_sphere
from fieldkit.session import materialize
from fieldkit.sources.tables import load

OBS = "weather_obs"
STATIONS = "stations"
CITIES = "cities"
MISSING_VALUE = -9999  # sentinel for a missing measurement
REPORT_YEAR = "2013"
# Largest city area kept by the climate comparison, in m² (10,000 km²).
MAX_CITY_AREA_M2 = 10_000 * 1_000_000


# ---------------------------------------------------------------- temperature cleaning

def clean_tmax(obs: DataFrame) -> DataFrame:
    """Canadian daily maxima in degrees: no quality flag, station prefix 'CA', element TMAX."""
    keep = F.col("qflag").isNull() & F.col("station").startswith("CA") & (F.col("observation") == "TMAX")
    return obs.where(keep).select("station", "date", (F.col("value") / 10.0).alias("tmax"))


def weather_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Clean Canadian TMAX readings."""
    return clean_tmax(load(spark, folder, OBS, ["station", "date", "observation", "value", "qflag"]))


WEATHER_ETL_SQL = """
SELECT station, date, value / 10.0 AS tmax FROM weather_obs
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""


def distinct_readings(obs: DataFrame, element: str | None = None, quality_checked: bool = True) -> DataFrame:
    """Readings with a value, one per (station, date, observation): repeats are copies."""
    ok = F.col("value").isNotNull() & (F.col("value") != MISSING_VALUE)
    if quality_checked:
        ok = ok & F.col("qflag").isNull()
    if element:
        ok = ok & (F.col("observation") == element)
    return (obs.where(ok).select("station", "date", "observation", "value")
               .dropDuplicates(["station", "date", "observation"]))


def station_means_of(obs: DataFrame) -> DataFrame:
    t = distinct_readings(obs, "TMAX")
    return t.groupBy("station").agg(F.count("date").alias("n_days"), F.avg(F.col("value") / 10.0).alias("avg_tmax"))


def station_tmax(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily maximum temperature per station with its coordinates."""
    means = station_means_of(load(spark, folder, OBS, ["station", "date", "observation", "value", "qflag"]))
    st = load(spark, folder, STATIONS, ["station", "latitude", "longitude"])
    return means.join(st, "station", "inner").select("station", "latitude", "longitude", "n_days", "avg_tmax")


STATION_TMAX_SQL = """
WITH t AS (SELECT DISTINCT ON (station, date, observation) station, date, value FROM weather_obs
           WHERE observation = 'TMAX' AND qflag IS NULL AND value IS NOT NULL AND value <> -9999)
SELECT t.station, s.latitude, s.longitude, COUNT(*)::BIGINT AS n_days, AVG(value / 10.0)::DOUBLE AS avg_tmax
FROM t JOIN stations s USING (station) GROUP BY ALL
"""


def city_climate_of(cities: DataFrame, station_means: DataFrame) -> DataFrame:
    """Density of each small enough city and its nearest station's mean maximum."""
    kept = cities.where(F.col("population").isNotNull() & F.col("area").isNotNull()
                        & (F.col("area") <= MAX_CITY_AREA_M2))
    kept = kept.withColumn("density", F.try_divide(F.col("population"), F.col("area") / 1_000_000.0))
    near = nearest_on_sphere(kept, "city_id", "latitude", "longitude",
                             station_means, "station", "latitude", "longitude")
    out = kept.select("city_id", "name", "density").join(near, "city_id", "inner")
    out = out.join(station_means.select("station", "avg_tmax"), "station", "inner")
    return out.select("city_id", "name", "density", "station", "distance_m", "avg_tmax")


def city_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Population density and nearest station's temperature of each city."""
    return city_climate_of(load(spark, folder, CITIES), materialize(station_tmax(spark, folder)))


CITY_CLIMATE_SQL = """
WITH t AS (SELECT DISTINCT ON (station, date, observation) station, date, value FROM weather_obs
           WHERE observation = 'TMAX' AND qflag IS NULL AND value IS NOT NULL AND value <> -9999),
m AS (SELECT t.station, s.latitude, s.longitude, AVG(value / 10.0) AS avg_tmax
      FROM t JOIN stations s USING (station) GROUP BY ALL),
c AS (SELECT * FROM cities WHERE population IS NOT NULL AND area IS NOT NULL AND area <= 10000000000),
d AS (SELECT c.city_id, c.name, CASE WHEN c.area <> 0 THEN c.population / (c.area / 1000000.0) END AS density,
             m.station, m.avg_tmax,
             2 * 6367000.0 * asin(least(1.0, sqrt(pow(sin(radians(m.latitude - c.latitude) / 2), 2)
               + cos(radians(c.latitude)) * cos(radians(m.latitude)) * pow(sin(radians(m.longitude - c.longitude) / 2), 2)))) AS distance_m
      FROM c, m)
SELECT city_id, name, density::DOUBLE AS density, arg_min(station, (distance_m, station)) AS station,
       MIN(distance_m) AS distance_m, arg_min(avg_tmax, (distance_m, station))::DOUBLE AS avg_tmax
FROM d GROUP BY city_id, name, density
"""


# ---------------------------------------------------------------- precipitation

def precipitation_readings(obs: DataFrame) -> DataFrame:
    """PRCP readings with a value (quality flags ignored), one per station and date,
    with ``month`` ('yyyy-MM')."""
    return distinct_readings(obs, "PRCP", quality_checked=False).withColumn("month", month_key("date"))


def _obs(spark, folder):
    return load(spark, folder, OBS, ["station", "date", "observation", "value", "qflag"])


def monthly_precipitation_of(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station", "month").agg(F.sum("value").cast("bigint").alias("total"),
                                                     F.count("*").alias("n"))


def monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation total and reading count per station and month, all years."""
    return monthly_precipitation_of(precipitation_readings(_obs(spark, folder)))


PRCP_SQL = """
SELECT DISTINCT ON (station, date, observation) station, date, value,
       substr(date, 1, 4) || '-' || substr(date, 5, 2) AS month
FROM weather_obs WHERE observation = 'PRCP' AND value IS NOT NULL AND value <> -9999
"""
MONTHLY_PRECIPITATION_SQL = """
WITH p AS (""" + PRCP_SQL + """)
SELECT station, month, SUM(value)::BIGINT AS total, COUNT(*)::BIGINT AS n FROM p GROUP BY ALL
"""


def year_readings(spark: SparkSession, folder: str, year: str = REPORT_YEAR) -> DataFrame:
    return precipitation_readings(_obs(spark, folder).where(F.col("date").startswith(year)))


def precipitation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals and counts per station for the report year, with station names."""
    names = load(spark, folder, STATIONS, ["station", "name"])
    m = monthly_precipitation_of(year_readings(spark, folder))
    return m.join(names, "station", "left").select("station", "name", "month", "total", "n")


PRECIPITATION_REPORT_SQL = """
WITH p AS (""" + PRCP_SQL + """)
SELECT p.station, s.name, month, SUM(value)::BIGINT AS total, COUNT(*)::BIGINT AS n
FROM p LEFT JOIN stations s USING (station) WHERE starts_with(date, '2013') GROUP BY ALL
"""


def precipitation_pivot(spark: SparkSession, folder: str, year: str = REPORT_YEAR) -> DataFrame:
    """One row per station, one column per month of the year (NULL without readings).

    The month columns are fixed, so the pivot is one conditional aggregate and needs no
    extra job to discover its values."""
    r = year_readings(spark, folder, year).withColumn("mm", F.substring("date", 5, 2))
    aggs = [F.sum(F.when(F.col("mm") == f"{m:02d}", F.col("value"))).cast("bigint").alias(f"m{m:02d}")
            for m in range(1, 13)]
    wide = r.groupBy("station").agg(*aggs)
    names = load(spark, folder, STATIONS, ["station", "name"])
    return wide.join(names, "station", "left").select("station", "name", *[f"m{m:02d}" for m in range(1, 13)])


PRECIPITATION_PIVOT_SQL = """
WITH p AS (""" + PRCP_SQL + """)
SELECT p.station, s.name, """ + ", ".join(
    f"SUM(CASE WHEN substr(date, 5, 2) = '{m:02d}' THEN value END)::BIGINT AS m{m:02d}" for m in range(1, 13)) + """
FROM p LEFT JOIN stations s USING (station) WHERE starts_with(date, '2013') GROUP BY p.station, s.name
"""


def driest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Station with the smallest total precipitation in the report year (smallest id on a tie)."""
    totals = year_readings(spark, folder).groupBy("station").agg(F.sum("value").cast("bigint").alias("total"))
    best = totals.agg(F.min(F.struct("total", "station")).alias("_b")).select("_b.station", "_b.total")
    names = load(spark, folder, STATIONS, ["station", "name"])
    return best.join(names, "station", "left").select("station", "name", "total")


DRIEST_STATION_SQL = """
WITH p AS (""" + PRCP_SQL + """), t AS (SELECT station, SUM(value)::BIGINT AS total FROM p
  WHERE starts_with(date, '2013') GROUP BY station)
SELECT t.station, s.name, t.total FROM t LEFT JOIN stations s USING (station)
ORDER BY total, t.station LIMIT 1
"""


def precipitation_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled average per month across stations and per station across months: one
    grouping-sets aggregate over the readings."""
    r = year_readings(spark, folder)
    g = r.groupingSets([["month"], ["station"]], "month", "station").agg(
        F.sum("value").cast("bigint").alias("total"), F.count("*").alias("n"))
    margin = F.when(F.col("month").isNotNull(), F.lit("month")).otherwise(F.lit("station"))
    key = F.coalesce("month", "station")
    return g.select(margin.alias("margin"), key.alias("key"), "total", "n",
                    (F.col("total") / F.col("n")).alias("avg"))


PRECIPITATION_MARGINS_SQL = """
WITH p AS (""" + PRCP_SQL + """), y AS (SELECT * FROM p WHERE starts_with(date, '2013'))
SELECT 'month' AS margin, month AS key, SUM(value)::BIGINT AS total, COUNT(*)::BIGINT AS n, SUM(value) / COUNT(*) AS avg
FROM y GROUP BY month
UNION ALL
SELECT 'station', station, SUM(value)::BIGINT, COUNT(*)::BIGINT, SUM(value) / COUNT(*) FROM y GROUP BY station
"""


def quarterly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation totals per station, year and calendar quarter."""
    r = precipitation_readings(_obs(spark, folder))
    year = F.substring("date", 1, 4).cast("int")
    quarter = ((F.substring("date", 5, 2).cast("int") - 1) / 3).cast("int") + 1
    return (r.groupBy("station", year.alias("year"), quarter.alias("quarter"))
             .agg(F.sum("value").cast("bigint").alias("total"), F.count("*").alias("n")))


QUARTERLY_PRECIPITATION_SQL = """
WITH p AS (""" + PRCP_SQL + """)
SELECT station, CAST(substr(date, 1, 4) AS INTEGER) AS year,
       CAST((CAST(substr(date, 5, 2) AS INTEGER) - 1) // 3 + 1 AS INTEGER) AS quarter,
       SUM(value)::BIGINT AS total, COUNT(*)::BIGINT AS n FROM p GROUP BY ALL
"""


# ---------------------------------------------------------------- monthly climate features

FEATURE_ELEMENTS = ("tmax", "tmin", "prcp", "snwd")
FEATURES = [f"{e}_{m:02d}" for e in FEATURE_ELEMENTS for m in range(1, 13)]


def station_year_features_of(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """48 monthly features per station and year: mean TMAX and TMIN (°C), total PRCP (mm)
    and mean SNWD (mm) of each month's valid readings; NULL for a month without any.

    Two aggregates: per (station, year, month, element), then one conditional aggregate
    per (station, year) spreading the months into columns."""
    r = distinct_readings(obs.where(F.col("observation").isin("TMAX", "TMIN", "PRCP", "SNWD")))
    r = r.withColumns({"year": F.substring("date", 1, 4).cast("int"), "mm": F.substring("date", 5, 2).cast("int")})
    cell = r.groupBy("station", "year", "observation", "mm").agg(
        F.sum("value").alias("_sum"), F.count("value").alias("_n"))
    value = (F.when(F.col("observation") == "TMAX", F.col("_sum") / F.col("_n") / 10.0)
              .when(F.col("observation") == "TMIN", F.col("_sum") / F.col("_n") / 10.0)
              .when(F.col("observation") == "PRCP", F.col("_sum") / 10.0)
              .otherwise(F.col("_sum") / F.col("_n")))
    cell = cell.withColumn("_v", value.cast("double"))
    aggs = [F.max(F.when((F.col("observation") == e.upper()) & (F.col("mm") == m), F.col("_v"))).alias(f"{e}_{m:02d}")
            for e in FEATURE_ELEMENTS for m in range(1, 13)]
    wide = cell.groupBy("station", "year").agg(*aggs)
    labels = stations.select("station", "city_label")
    return wide.join(labels, "station", "left").select("station", "year", "city_label", *FEATURES)


def station_year_features(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly climate features per station and year."""
    return station_year_features_of(_obs(spark, folder), load(spark, folder, STATIONS, ["station", "city_label"]))


STATION_YEAR_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT ON (station, date, observation) station, date, observation, value FROM weather_obs
           WHERE qflag IS NULL AND value IS NOT NULL AND value <> -9999 AND observation IN ('TMAX', 'TMIN', 'PRCP', 'SNWD')),
a AS (SELECT station, CAST(substr(date, 1, 4) AS INTEGER) AS year, observation, CAST(substr(date, 5, 2) AS INTEGER) AS mm,
             AVG(value) AS av, SUM(value) AS sv FROM r GROUP BY ALL),
c AS (SELECT station, year, observation, mm, CASE WHEN observation IN ('TMAX', 'TMIN') THEN av / 10.0
             WHEN observation = 'PRCP' THEN sv / 10.0 ELSE av END AS v FROM a)
SELECT c.station, c.year, s.city_label, """ + ", ".join(
    f"MAX(CASE WHEN observation = '{e.upper()}' AND mm = {m} THEN v END)::DOUBLE AS {e}_{m:02d}"
    for e in FEATURE_ELEMENTS for m in range(1, 13)) + """
FROM c LEFT JOIN stations s USING (station) GROUP BY c.station, c.year, s.city_label
"""
