"""Web-server access logs: parsing, per-host totals and the requests-bytes correlation."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldkit.functions.udf import apply_rows, apply_scalar, map_filter
from fieldkit.operators.stats import pearson
from fieldkit.sources.tables import load

TABLE = "access_lines"
# Whole-line grammar of an access-log line: host, '- - [time zone]', a quoted request with
# an upper-case method and HTTP/d.d, the status and the byte count (digits only). The
# pattern ends with \z (end of text): '$' would also accept a trailing line terminator.
LOG_PATTERN = r'^(\S+) - - \[\S+ [+-]\d+\] "[A-Z]+ \S+ HTTP/\d\.\d" \d+ (\d+)\z'
# The bracketed instant of a valid line, such as 01/Aug/2026:00:07:33 +0530.
TIME_PATTERN = r"\[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]"
VISIT_GAP_SECONDS = 1800


def _bytes(col: str) -> Column:
    """Byte count of a valid line, NULL for lines that don't fit the grammar or BIGINT."""
    return F.when(F.col(col).rlike(LOG_PATTERN), F.regexp_extract(col, LOG_PATTERN, 2).try_cast("bigint"))


def parse_access_lines(lines: DataFrame, col: str = "line", *extra: Column) -> DataFrame:
    """``hostname, bytes`` (and ``extra``) of every line that matches the grammar; others are dropped."""
    return lines.where(F.col(col).rlike(LOG_PATTERN)).select(
        F.regexp_extract(col, LOG_PATTERN, 1).alias("hostname"), _bytes(col).alias("bytes"), *extra).where("bytes is not null")


def invalid_access_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """The lines that :func:`parse_access_lines` drops."""
    return lines.where(_bytes(col).isNull())


def access_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Host and byte count of each valid log line."""
    return parse_access_lines(load(spark, folder, TABLE, ["line"]))


ACCESS_LOG_PARSE_SQL = """
SELECT regexp_extract(line, '^(\\S+) - - \\[\\S+ [+-]\\d+\\] "[A-Z]+ \\S+ HTTP/\\d\\.\\d" \\d+ (\\d+)\\z', 1) AS hostname,
       TRY_CAST(regexp_extract(line, '^(\\S+) - - \\[\\S+ [+-]\\d+\\] "[A-Z]+ \\S+ HTTP/\\d\\.\\d" \\d+ (\\d+)\\z', 2) AS BIGINT) AS bytes
FROM access_lines WHERE regexp_matches(line, '^(\\S+) - - \\[\\S+ [+-]\\d+\\] "[A-Z]+ \\S+ HTTP/\\d\\.\\d" \\d+ (\\d+)\\z')
"""


def host_totals_of(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("hostname").agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))


def host_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid request count and total bytes per host."""
    return host_totals_of(access_log_parse(spark, folder))


HOST_TOTALS_SQL = """
WITH p AS (""" + ACCESS_LOG_PARSE_SQL + """)
SELECT hostname, COUNT(*)::BIGINT AS requests, SUM(bytes)::BIGINT AS bytes FROM p GROUP BY hostname
"""


def correlation_of(totals: DataFrame) -> DataFrame:
    """Pearson r of requests and bytes over hosts, in one aggregate."""
    x, y = F.col("requests").cast("double"), F.col("bytes").cast("double")
    r = pearson(x, y)
    return totals.agg(F.count("*").alias("n_hosts"), r.alias("r")).select(
        "n_hosts", "r", (F.col("r") * F.col("r")).alias("r2"))


def log_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation between each host's request count and its bytes."""
    return correlation_of(host_totals(spark, folder))


LOG_CORRELATION_SQL = """
WITH t AS (""" + HOST_TOTALS_SQL + """),
s AS (SELECT COUNT(*)::BIGINT AS n_hosts, regr_sxy(bytes::DOUBLE, requests::DOUBLE) AS sxy,
      regr_sxx(bytes::DOUBLE, requests::DOUBLE) AS sxx, regr_syy(bytes::DOUBLE, requests::DOUBLE) AS syy FROM t)
SELECT n_hosts, CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
       CASE WHEN sxx > 0 AND syy > 0 THEN (sxy / sqrt(sxx * syy)) ^ 2 END AS r2 FROM s
"""


# ---------------------------------------------------------------- visits

def visits_of(requests: DataFrame, gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of each host from ``hostname, at, bytes``: requests no more than ``gap`` seconds apart.

    Requests are first joined into parts within each host and day, then parts into visits, so
    that a host with most of the traffic is spread over its days."""
    second = requests.withColumn("at", F.unix_seconds("at")).withColumn("__day", F.floor(F.col("at") / 86400))

    def joined(parts: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("first", "last")
        new = F.col("first") - F.lag("last").over(order) > gap
        numbered = parts.withColumn("__new", F.coalesce(new, F.lit(True)).cast("int")).withColumn("__part", F.sum("__new").over(order))
        return numbered.groupBy(*keys, "__part").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                                     F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))

    single = second.groupBy("hostname", "__day", "at").agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    daily = joined(single.withColumnsRenamed({"at": "first"}).withColumn("last", F.col("first")), ["hostname", "__day"])
    return joined(daily.drop("__day", "__part"), ["hostname"]).select(
        "hostname", F.col("__part").alias("session"), F.timestamp_seconds("first").alias("started"),
        F.timestamp_seconds("last").alias("ended"), "requests", "bytes")


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each host, numbered in order of time."""
    at = F.try_to_timestamp(F.regexp_extract("line", TIME_PATTERN, 1), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    return visits_of(parse_access_lines(load(spark, folder, TABLE, ["line"]), "line", at.alias("at")).where("at is not null"))


VISITOR_SESSIONS_SQL = """
WITH p AS (SELECT regexp_extract(line, '^\\S+') AS hostname, CAST(regexp_extract(line, '(\\d+)$', 1) AS BIGINT) AS bytes,
                  epoch(try_strptime(regexp_extract(line, '\\[(.*?)\\]', 1), '%d/%b/%Y:%H:%M:%S %z'))::BIGINT AS sec
           FROM access_lines WHERE regexp_matches(line, '^(\\S+) - - \\[\\S+ [+-]\\d+\\] "[A-Z]+ \\S+ HTTP/\\d\\.\\d" \\d+ (\\d+)\\z')),
n AS (SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY hostname ORDER BY sec) <= 1800 THEN 0 ELSE 1 END AS new
      FROM p WHERE sec IS NOT NULL),
s AS (SELECT *, SUM(new) OVER (PARTITION BY hostname ORDER BY sec, new DESC ROWS UNBOUNDED PRECEDING)::BIGINT AS session FROM n)
SELECT hostname, session, to_timestamp(MIN(sec)) AS started, to_timestamp(MAX(sec)) AS ended, COUNT(*)::BIGINT AS requests,
       SUM(bytes)::BIGINT AS bytes
FROM s GROUP BY hostname, session
"""


def peak_visitors_of(visits: DataFrame) -> DataFrame:
    """Most visits (``started, ended``) open at the same second of each UTC hour, and the earliest such second.

    Starts and ends are added up per second before they meet, so an hour has at most 3,600 rows however busy it is."""
    hour = 3600
    first, last = F.unix_seconds("started"), F.unix_seconds("ended")
    touched = visits.select(first.alias("first"), last.alias("last"), F.explode(F.sequence(
        F.floor(first / hour), F.floor(last / hour))).alias("hour"))
    change = F.explode(F.array(
        F.struct(F.greatest("first", F.col("hour") * hour).alias("second"), F.lit(1).alias("open"), F.lit(1).alias("visits")),
        F.struct((F.col("last") + 1).alias("second"), F.lit(-1).alias("open"), F.lit(0).alias("visits"))))
    changes = touched.select("hour", change.alias("c")).where(F.col("c.second") < (F.col("hour") + 1) * hour).groupBy(
        "hour", "c.second").agg(F.sum("c.open").alias("open"), F.sum("c.visits").alias("visits"))
    so_far = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    peaks = changes.withColumn("open", F.sum("open").over(so_far)).groupBy("hour").agg(
        F.sum("visits").alias("visits"), F.max(F.struct("open", (-F.col("second")).alias("at"))).alias("top"))
    return peaks.select(F.timestamp_seconds(F.col("hour") * hour).alias("hour"), "visits", F.col("top.open").alias("peak"),
                        F.timestamp_seconds(-F.col("top.at")).alias("peak_at"))


def peak_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """The largest number of visits open at once in each hour, for planning the server's capacity."""
    return peak_visitors_of(visitor_sessions(spark, folder))


PEAK_VISITORS_SQL = "WITH v AS (" + VISITOR_SESSIONS_SQL + """),
s AS (SELECT epoch(started)::BIGINT AS first, epoch(ended)::BIGINT AS last FROM v),
h AS (SELECT *, unnest(range(first // 3600, last // 3600 + 1)) AS hour FROM s),
t AS (SELECT hour, unnest(range(greatest(first, hour * 3600), least(last, hour * 3600 + 3599) + 1)) AS second FROM h),
o AS (SELECT hour, second, COUNT(*) AS open FROM t GROUP BY ALL),
n AS (SELECT hour, COUNT(*)::BIGINT AS visits FROM h GROUP BY hour)
SELECT to_timestamp(hour * 3600) AS hour, visits, open::BIGINT AS peak, to_timestamp(second) AS peak_at
FROM o JOIN n USING (hour) QUALIFY row_number() OVER (PARTITION BY hour ORDER BY open DESC, second) = 1
"""


# ---------------------------------------------------------------- traffic by content

REQUEST = re.compile(r'\S+ - - \[\S+ [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)', re.ASCII)
KINDS = {"html": "page", "htm": "page", "txt": "page", "gif": "image", "jpg": "image", "png": "image",
         "css": "asset", "js": "asset", "": "folder"}


def request_of(row: dict) -> dict | None:
    """File name, path and bytes of a valid log line."""
    found = REQUEST.fullmatch(row["line"])
    if not found or int(found[2]) >= 1 << 63:
        return None
    return {"file_name": row["file_name"], "path": found[1], "bytes": int(found[2])}


def extension_of(path: str) -> str:
    """Lower-case ending of a path's last part, '' without one."""
    name = path.split("?")[0].rpartition("/")[2]
    return name.rpartition(".")[2].lower() if "." in name else ""


def kind_of(rows, kinds: dict):
    """Rows with the ``kind`` that ``kinds`` gives to their extension."""
    return rows.assign(kind=rows["extension"].map(kinds).fillna("other"))


def traffic_of(lines: DataFrame, parse=request_of, extension=extension_of, kind=kind_of, kinds=KINDS) -> DataFrame:
    """Requests and bytes per file and kind of content, read with the caller's own functions.

    ``parse`` turns a row with ``file_name`` and ``line`` into a record with ``file_name``, ``path`` and
    ``bytes``, or None; ``extension`` works on one path; ``kind`` adds ``kind`` to a batch of records, given ``kinds``."""
    record = T.StructType.fromDDL("file_name string, path string, bytes long")
    found = apply_scalar(map_filter(lines, parse, record), "path", extension, T.StringType(), "extension")
    labelled = apply_rows(found, kind, T.StructType([*found.schema.fields, T.StructField("kind", T.StringType())]), kinds)
    return labelled.groupBy("file_name", "kind").agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))


def traffic_by_content(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per log file and kind of content."""
    return traffic_of(load(spark, folder, TABLE, ["file_name", "line"]))


TRAFFIC_BY_CONTENT_SQL = """
WITH p AS (SELECT file_name, regexp_extract(line, '" \\d+ (\\d+)\\z', 1)::BIGINT AS bytes,
                  string_split(string_split(regexp_extract(line, '"[A-Z]+ (\\S+) HTTP', 1), '?')[1], '/')[-1] AS name
           FROM access_lines WHERE regexp_matches(line, '^(\\S+) - - \\[\\S+ [+-]\\d+\\] "[A-Z]+ \\S+ HTTP/\\d\\.\\d" \\d+ (\\d+)\\z')),
e AS (SELECT *, CASE WHEN contains(name, '.') THEN lower(string_split(name, '.')[-1]) ELSE '' END AS extension FROM p)
SELECT file_name, CASE WHEN extension IN ('html', 'htm', 'txt') THEN 'page' WHEN extension IN ('gif', 'jpg', 'png') THEN 'image'
                       WHEN extension IN ('css', 'js') THEN 'asset' WHEN extension = '' THEN 'folder' ELSE 'other' END AS kind,
       COUNT(*)::BIGINT AS requests, SUM(bytes)::BIGINT AS bytes
FROM e GROUP BY ALL
"""
