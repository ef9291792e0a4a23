"""Hourly page-view files: parsing, most popular pages, two-hour comparison, rank-size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkit.operators.groups import rows_at_group_max
from fieldkit.operators.positions import positions
from fieldkit.sources.tables import load

TABLE = "pagecount_lines"
# Hour key from a file name such as 'pagecounts-20160801-130000.gz': all eight date digits
# and the hour.
HOUR_PATTERN = r"pagecounts-(\d{8})-(\d{2})\d{4}"
# Excluded title prefixes of the popular-pages report (case-sensitive).
EXCLUDED_PREFIXES = ("Special:", "Main_Page")


def _fields():
    return F.split(F.col("line"), " ", -1)


def _valid(fields):
    return (F.size(fields) == 4) & (fields[0] != "") & (fields[1] != "") \
        & fields[2].rlike(r"^[0-9]+\z") & fields[3].rlike(r"^[0-9]+\z") \
        & fields[2].try_cast("bigint").isNotNull() & fields[3].try_cast("bigint").isNotNull()


def parse_pagecounts(lines: DataFrame) -> DataFrame:
    """Typed rows of valid lines: ``hour, language, page, requests, bytes, file_name``.

    A line is valid with exactly four single-space-separated fields, the first two
    non-empty and the last two unsigned integers that fit BIGINT; quotes are literal. A file
    name without an hour gives a NULL ``hour``."""
    f = _fields()
    hour = F.when(F.col("file_name").rlike(HOUR_PATTERN), F.concat(
        F.regexp_extract("file_name", HOUR_PATTERN, 1), F.lit("-"), F.regexp_extract("file_name", HOUR_PATTERN, 2)))
    return lines.where(_valid(f)).select(
        hour.alias("hour"), f[0].alias("language"), f[1].alias("page"),
        f[2].cast("bigint").alias("requests"), f[3].cast("bigint").alias("bytes"), "file_name")


def quarantined_pagecounts(lines: DataFrame) -> DataFrame:
    """Invalid lines with their file names."""
    return lines.where(~F.coalesce(_valid(_fields()), F.lit(False))).select("file_name", "line")


def read_pagecount_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw page-count text files as ``file_name, line``; ``file_name`` is the file's full
    path, in which the hour pattern is found wherever it appears (file or folder name)."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def pagecount_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the hourly page-count lines into typed rows."""
    return parse_pagecounts(load(spark, folder, TABLE))


PAGECOUNT_PARSE_SQL = """
WITH s AS (SELECT file_name, line, string_split(line, ' ') AS f FROM pagecount_lines)
SELECT nullif(regexp_extract(file_name, 'pagecounts-(\\d{8})-(\\d{2})\\d{4}', 1) || '-' ||
              regexp_extract(file_name, 'pagecounts-(\\d{8})-(\\d{2})\\d{4}', 2), '-') AS hour,
       f[1] AS language, f[2] AS page, CAST(f[3] AS BIGINT) AS requests, CAST(f[4] AS BIGINT) AS bytes, file_name
FROM s WHERE len(f) = 4 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+')
  AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""


def english_articles(parsed: DataFrame) -> DataFrame:
    """``hour, page, requests`` of English pages but special and main ones."""
    keep = (F.col("language") == "en")
    for prefix in EXCLUDED_PREFIXES:
        keep = keep & ~F.col("page").startswith(prefix)
    return parsed.where(keep).select("hour", "page", "requests")


def popular_pages_of(parsed: DataFrame) -> DataFrame:
    """English, non-special, non-main pages with their hour's maximal requests (ties kept)."""
    rows = english_articles(parsed)
    return rows_at_group_max(rows, ["hour"], "requests").select("hour", "page", "requests")


def popular_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Most requested English page(s) in each hour."""
    return popular_pages_of(pagecount_parse(spark, folder))


POPULAR_PAGES_SQL = """
WITH p AS (""" + PAGECOUNT_PARSE_SQL + """),
k AS (SELECT hour, page, requests FROM p WHERE language = 'en' AND NOT starts_with(page, 'Special:')
      AND NOT starts_with(page, 'Main_Page'))
SELECT hour, page, requests FROM k WHERE requests = (SELECT MAX(requests) FROM k k2 WHERE k2.hour = k.hour)
"""

# Hours compared by default.
FIRST_HOUR, SECOND_HOUR = "20160801-12", "20160801-13"


def pageview_comparison_of(parsed: DataFrame, h1: str = FIRST_HOUR, h2: str = SECOND_HOUR) -> DataFrame:
    """Views of the same titles in two hours, joined on title only (projects mix)."""
    a = parsed.where(F.col("hour") == h1).select("page", F.col("language").alias("lang1"),
                                                 F.col("requests").alias("views1"))
    b = parsed.where(F.col("hour") == h2).select("page", F.col("language").alias("lang2"),
                                                 F.col("requests").alias("views2"))
    return a.join(b, on="page", how="inner").select("page", "lang1", "views1", "lang2", "views2")


def pageview_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Side-by-side views of titles present in both chosen hours."""
    return pageview_comparison_of(pagecount_parse(spark, folder))


PAGEVIEW_COMPARISON_SQL = """
WITH p AS (""" + PAGECOUNT_PARSE_SQL + """)
SELECT a.page, a.language AS lang1, a.requests AS views1, b.language AS lang2, b.requests AS views2
FROM p a JOIN p b ON a.page = b.page WHERE a.hour = '20160801-12' AND b.hour = '20160801-13'
"""


def rank_size_of(parsed: DataFrame) -> DataFrame:
    """Zero-based rank of each line by requests, descending, within its hour."""
    ranked = positions(parsed.select("hour", "requests", "page", "language"), ["hour"], "requests",
                       descending=True, name="rank")
    return ranked.select("hour", F.col("rank").cast("bigint"), "requests", "page", "language")


def pageview_rank_size(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-size table of every hour."""
    return rank_size_of(pagecount_parse(spark, folder))


# ---------------------------------------------------------------- trending pages

TRENDING_PAGES = 20


def trending_pages_of(parsed: DataFrame, top: int = TRENDING_PAGES) -> DataFrame:
    """The ``top`` English pages of each day whose views rose most over the day before.

    A page's views count once for their own day and once as the next day's comparison, so one
    aggregate pairs both days. Days whose day before has no data are left out."""
    day = F.to_date(F.try_to_timestamp(F.substring("hour", 1, 8), F.lit("yyyyMMdd")))
    rows = english_articles(parsed).select(day.alias("day"), "page", "requests").where("day is not null")
    both = rows.select(F.explode(F.array(
        F.struct("day", "page", F.col("requests").alias("views"), F.lit(0).cast("bigint").alias("previous_views")),
        F.struct(F.date_add("day", 1).alias("day"), "page", F.lit(0).cast("bigint").alias("views"),
                 F.col("requests").alias("previous_views")))).alias("r")).select("r.*")
    pages = both.groupBy("day", "page").agg(F.sum("views").alias("views"), F.sum("previous_views").alias("previous_views"))
    pages = pages.withColumn("rise", F.col("views") - F.col("previous_views")).where("rise > 0")
    comparable = rows.select(F.date_add("day", 1).alias("day")).distinct()
    first = Window.partitionBy("day").orderBy(F.desc("rise"), "page")
    ranked = pages.join(comparable, "day", "left_semi").withColumn("rank", F.row_number().over(first))
    return ranked.where(F.col("rank") <= top).select("day", "rank", "page", "views", "previous_views", "rise")


def trending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """English pages whose daily views rose most."""
    return trending_pages_of(pagecount_parse(spark, folder))


TRENDING_PAGES_SQL = """
WITH p AS (""" + PAGECOUNT_PARSE_SQL + """),
d AS (SELECT strptime(hour[:8], '%Y%m%d')::DATE AS day, page, SUM(requests) AS views FROM p
      WHERE language = 'en' AND NOT starts_with(page, 'Special:') AND NOT starts_with(page, 'Main_Page') GROUP BY ALL),
r AS (SELECT t.day, t.page, t.views::BIGINT AS views, coalesce(y.views, 0)::BIGINT AS previous_views
      FROM d t LEFT JOIN d y ON y.page = t.page AND y.day = t.day - 1 WHERE t.day - 1 IN (SELECT day FROM d))
SELECT day, row_number() OVER (PARTITION BY day ORDER BY views - previous_views DESC, page)::INTEGER AS rank, page, views,
       previous_views, views - previous_views AS rise
FROM r WHERE views > previous_views QUALIFY rank <= 20
"""
