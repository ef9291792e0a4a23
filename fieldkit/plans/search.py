"""A/B test of a search box and the id-bucket summary of the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.functions import pvalues as pv
from fieldkit.operators.stats import mann_whitney
from fieldkit.sources.tables import load

TABLE = "search_users"
SEGMENTS = ("all", "instructors")
COHORTS = ("control", "treatment")


def with_cohorts(users: DataFrame) -> DataFrame:
    """Add ``cohort`` (odd uid: treatment), ``searched`` (search_count != 0) and one row
    per segment the user belongs to ('all', and 'instructors' for instructors)."""
    cohort = F.when(F.pmod(F.col("uid"), F.lit(2)) == 1, F.lit("treatment")).otherwise(F.lit("control"))
    segs = F.filter(F.array(F.lit("all"), F.when(F.col("is_instructor"), F.lit("instructors"))),
                    lambda s: s.isNotNull())
    return users.select("uid", "search_count", cohort.alias("cohort"),
                        (F.col("search_count") != 0).alias("searched"),
                        F.explode(segs).alias("segment"))


def _grid(spark: SparkSession) -> DataFrame:
    cells = [(s, c, b) for s in SEGMENTS for c in COHORTS for b in (False, True)]
    return spark.createDataFrame(cells, "segment string, cohort string, searched boolean")


def crosstab_of(users: DataFrame) -> DataFrame:
    """Counts per (segment, cohort, searched), the empty combinations included as 0."""
    counts = with_cohorts(users).groupBy("segment", "cohort", "searched").agg(F.count("*").alias("n"))
    grid = _grid(users.sparkSession)
    out = grid.join(F.broadcast(counts), on=["segment", "cohort", "searched"], how="left")
    return out.select("segment", "cohort", "searched", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"))


def search_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled cohort by searched counts, overall and for instructors."""
    return crosstab_of(load(spark, folder, TABLE))


SEARCH_CROSSTAB_SQL = """
WITH u AS (SELECT CASE WHEN uid % 2 = 1 THEN 'treatment' ELSE 'control' END AS cohort,
                  search_count <> 0 AS searched, is_instructor FROM search_users),
s AS (SELECT 'all' AS segment, cohort, searched FROM u
      UNION ALL SELECT 'instructors', cohort, searched FROM u WHERE is_instructor),
g AS (SELECT * FROM (VALUES ('all'), ('instructors')) a(segment), (VALUES ('control'), ('treatment')) b(cohort),
      (VALUES (false), (true)) c(searched))
SELECT g.segment, g.cohort, g.searched, COUNT(s.segment)::BIGINT AS n
FROM g LEFT JOIN s ON g.segment = s.segment AND g.cohort = s.cohort AND g.searched = s.searched
GROUP BY ALL
"""


def chi_square_2x2(table: DataFrame) -> DataFrame:
    """Yates-corrected chi-square test of independence per segment from the full 2 x 2
    table ``segment, cohort, searched, n``; NULL when a margin is 0."""
    cells = [(c, s) for c in ("control", "treatment") for s in (False, True)]
    out = table.groupBy("segment").agg(F.sum("n").alias("n"), *[
        F.sum(F.when((F.col("cohort") == c) & (F.col("searched") == s), F.col("n")).otherwise(0)).alias(f"_{c}_{s}")
        for c, s in cells])
    stat, smallest = F.lit(0.0), F.col("n")
    for c, s in cells:
        row, col = F.col(f"_{c}_False") + F.col(f"_{c}_True"), F.col(f"_control_{s}") + F.col(f"_treatment_{s}")
        expected = F.try_divide(row * col, F.col("n"))
        dev = F.greatest(F.abs(F.col(f"_{c}_{s}") - expected) - 0.5, F.lit(0.0))
        stat, smallest = stat + F.try_divide(dev * dev, expected), F.least(smallest, row, col)
    stat = F.when(smallest > 0, stat)
    return out.select("segment", F.lit("chi2").alias("test"), "n", stat.alias("statistic"),
                      F.lit(pv.CHI2_UPPER).alias("_kind"), F.lit(1.0).alias("_a"))


def ab_test_of(users: DataFrame) -> DataFrame:
    """Chi-square on 'searched at all' and Mann-Whitney U on search counts (U of the
    treatment sample), for all users and for instructors."""
    tagged = with_cohorts(users)
    chi = chi_square_2x2(crosstab_of(users))
    mw = mann_whitney(tagged, ["segment"], "cohort", "search_count", "treatment", "control", with_p=False)
    mw = chi.select("segment", "n").join(mw, "segment", "left").select(
        "segment", F.lit("mannwhitney").alias("test"), "n", "statistic",
        F.lit(pv.NORMAL_TWO_SIDED).alias("_kind"), F.col("_z").alias("_a"))
    both = chi.unionByName(mw)
    stat = F.when(F.col("_kind") == pv.NORMAL_TWO_SIDED, F.col("_a")).otherwise(F.col("statistic"))
    # one Python stage computes both tests' p-values
    return both.select("segment", "test", "n", "statistic",
                       pv.p_value(F.col("_kind"), stat, F.col("_a"), F.lit(None)).alias("p_value"))


def ab_test(spark: SparkSession, folder: str) -> DataFrame:
    """Did treatment users search at all more often, and search more?"""
    return ab_test_of(load(spark, folder, TABLE))


def bucket_summary_of(df: DataFrame, key: str = "uid", x: str = "search_count",
                      y: str = "login_count", buckets: int = 10) -> DataFrame:
    """Per remainder of ``key`` modulo ``buckets`` (sign of the dividend): sum of x, mean of
    y and row count."""
    return (df.groupBy((F.col(key) % F.lit(buckets)).cast("bigint").alias("bin"))
              .agg(F.sum(x).cast("bigint").alias("sum_x"), F.avg(y).alias("avg_y"), F.count("*").alias("n")))


def bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Id-bucket summary of the search users."""
    return bucket_summary_of(load(spark, folder, TABLE, ["uid", "search_count", "login_count"]))


BUCKET_SUMMARY_SQL = """
SELECT (uid % 10)::BIGINT AS bin, SUM(search_count)::BIGINT AS sum_x, AVG(login_count)::DOUBLE AS avg_y,
       COUNT(*)::BIGINT AS n FROM search_users GROUP BY 1
"""
