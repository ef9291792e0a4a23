"""Forum comment analyses: averages, best comments, vocabulary, daily activity, weekday
effects, rating trends, score summaries and author counts.

Each query is a function of ``(spark, folder)`` reading the ``forum_comments`` table from
``folder``; the work itself is a function of DataFrames so the command-line jobs that
read raw JSON-lines dumps share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.functions.pvalues import t_two_sided_p
from fieldkit.functions.temporal import (instant_from_seconds, integer_text, is_weekday, iso_week, iso_year,
                                         utc_date_from_seconds)
from fieldkit.functions.text import rating, words
from fieldkit.operators.groups import rows_at_group_max
from fieldkit.operators.histogram import auto_bin_histogram
from fieldkit.operators.quantiles import exact_quantiles
from fieldkit.functions import pvalues as pv
from fieldkit.operators.stats import k2_columns, mann_whitney, pooled_t
from fieldkit.session import materialize
from fieldkit.sources.tables import load

TABLE = "forum_comments"
# Forum whose posts carry ratings such as '12/10'.
RATING_FORUM = "good_boy_ratings"
# Forum studied by the weekday/weekend comparison.
WEEKEND_FORUM = "daily_chatter"


def comments(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return load(spark, folder, TABLE, list(columns) or None)


# ---------------------------------------------------------------- averages and best comments

def forum_averages(df: DataFrame) -> DataFrame:
    """Mean of non-NULL scores per exact forum name (every row counted as read)."""
    return df.groupBy("subreddit").agg(F.avg("score").alias("avg_score"))


def group_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean comment score per forum."""
    return forum_averages(comments(spark, folder, "subreddit", "score"))


GROUP_AVERAGES_SQL = """
SELECT subreddit, AVG(score)::DOUBLE AS avg_score FROM forum_comments GROUP BY subreddit
"""


def best_relative_of(df: DataFrame) -> DataFrame:
    """Comments whose score over their forum's (positive) mean is the forum's largest.

    With a positive mean m, score / m is largest exactly where score is largest, so the
    rows are the forum maxima of the score (ties and repeats kept)."""
    rows = rows_at_group_max(df.select("subreddit", "author", "score").where(F.col("score").isNotNull()),
                             ["subreddit"], "score", extra_aggs=[F.avg("score").alias("_m")],
                             having=F.col("_m") > 0)
    return rows.select("subreddit", "author", (F.col("score") / F.col("_m")).alias("rel_score"))


def best_relative(spark: SparkSession, folder: str) -> DataFrame:
    """Best comment(s) of each forum relative to the forum's mean score."""
    return best_relative_of(comments(spark, folder, "subreddit", "author", "score"))


BEST_RELATIVE_SQL = """
WITH m AS (SELECT subreddit, AVG(score) AS m FROM forum_comments GROUP BY subreddit HAVING AVG(score) > 0),
r AS (SELECT c.subreddit, c.author, c.score / m.m AS rel_score
      FROM forum_comments c JOIN m USING (subreddit) WHERE c.score IS NOT NULL)
SELECT subreddit, author, rel_score::DOUBLE AS rel_score FROM r
WHERE rel_score = (SELECT MAX(rel_score) FROM r r2 WHERE r2.subreddit = r.subreddit)
"""


def relative_scores_of(df: DataFrame) -> DataFrame:
    """Every comment of a forum with positive mean score, with score / forum mean."""
    means = df.groupBy("subreddit").agg(F.avg("score").alias("forum_mean")).where("forum_mean > 0")
    j = df.join(means, on="subreddit", how="inner")
    return j.select("id", "subreddit", "author", "score", "forum_mean",
                    (F.col("score") / F.col("forum_mean")).alias("rel_score"))


def relative_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment's score relative to its forum's mean."""
    return relative_scores_of(comments(spark, folder, "id", "subreddit", "author", "score"))


RELATIVE_SCORES_SQL = """
WITH m AS (SELECT subreddit, AVG(score) AS forum_mean FROM forum_comments GROUP BY subreddit HAVING AVG(score) > 0)
SELECT c.id, c.subreddit, c.author, c.score, m.forum_mean::DOUBLE AS forum_mean,
       (c.score / m.forum_mean)::DOUBLE AS rel_score
FROM forum_comments c JOIN m USING (subreddit)
"""


# ---------------------------------------------------------------- vocabulary

def word_counts(text: DataFrame, col: str) -> DataFrame:
    """Occurrences of each lower-cased word of a text column (map-side combined)."""
    return (text.select(F.explode(words(col)).alias("word"))
                .groupBy("word").agg(F.count("*").alias("count")))


def corpus_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies over all comment bodies."""
    return word_counts(comments(spark, folder, "body"), "body")


CORPUS_VOCABULARY_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(lower(body), '[!-/:-@\\[-`{-~[:space:]]+')) AS word
           FROM forum_comments WHERE body IS NOT NULL)
SELECT word, COUNT(*)::BIGINT AS count FROM w WHERE word <> '' GROUP BY word
"""


# ---------------------------------------------------------------- daily activity

def daily_counts_of(df: DataFrame) -> DataFrame:
    """Distinct comment ids per UTC date and forum; rows whose creation time is not a
    whole number of epoch seconds are skipped."""
    secs = integer_text("created_utc")
    return (df.select(utc_date_from_seconds(secs).alias("date"), "subreddit", "id")
              .where(F.col("date").isNotNull())
              .groupBy("date", "subreddit")
              .agg(F.count_distinct("id").alias("comment_count")))


def daily_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct comments per UTC day and forum."""
    return daily_counts_of(comments(spark, folder, "created_utc", "subreddit", "id"))


DAILY_COMMENT_COUNTS_SQL = """
SELECT CAST(to_timestamp(TRY_CAST(created_utc AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS date,
       subreddit, COUNT(DISTINCT id)::BIGINT AS comment_count
FROM forum_comments WHERE regexp_full_match(created_utc, '[+-]?[0-9]+')
GROUP BY 1, 2
"""


def with_iso_calendar(daily: DataFrame) -> DataFrame:
    return daily.withColumns({"iso_year": iso_year("date"), "iso_week": iso_week("date"),
                              "is_weekday": is_weekday("date")})


def forum_weekly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily comment count per forum, ISO week and weekday-or-weekend."""
    daily = with_iso_calendar(daily_comment_counts(spark, folder))
    return (daily.groupBy("subreddit", "iso_year", "iso_week", "is_weekday")
                 .agg(F.count("*").alias("n_days"), F.avg("comment_count").alias("mean_count")))


FORUM_WEEKLY_MEANS_SQL = """
WITH d AS (""" + DAILY_COMMENT_COUNTS_SQL + """)
SELECT subreddit, CAST(yearweek(date) // 100 AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       isodow(date) <= 5 AS is_weekday, COUNT(*)::BIGINT AS n_days, AVG(comment_count)::DOUBLE AS mean_count
FROM d GROUP BY ALL
"""


# ---------------------------------------------------------------- weekday / weekend tests

def weekend_tests(daily: DataFrame, by: list[str]) -> DataFrame:
    """The twelve weekday-against-weekend tests for each group of daily counts.

    ``daily`` has ``*by, date, comment_count``. Dates outside ISO years 2012-2013 are
    dropped. Returns ``*by, variant, test, statistic, p_value``.

    A test is NULL when undefined: fewer than 8 values for a normality test, fewer than 2
    in either sample of a two-sample test, zero pooled variance (t) or zero spread of the
    absolute deviations (Brown-Forsythe).

    The three variants (raw counts, their logs, weekly means) are stacked into one long
    table and checkpointed. One aggregate gives every sample's moments and median (a sample
    holds at most one value per calendar day, which bounds the median's buffer), one more
    gives the Brown-Forsythe deviations, and Mann-Whitney ranks come from counts per
    distinct value. All p-values are computed in one final step."""
    d = with_iso_calendar(daily).where(F.col("iso_year").isin(2012, 2013))
    d = d.withColumn("day", F.when(F.col("is_weekday"), F.lit("weekday")).otherwise(F.lit("weekend")))
    d = d.withColumn("count", F.col("comment_count").cast("double"))
    weekly = (d.groupBy(*by, "iso_year", "iso_week", "day").agg(F.avg("count").alias("value"))
               .select(*by, F.lit("weekly").alias("variant"), "day", "value"))
    long = (d.select(*by, F.lit("raw").alias("variant"), "day", F.col("count").alias("value"))
             .unionByName(d.select(*by, F.lit("log").alias("variant"), "day", F.log("count").alias("value")))
             .unionByName(weekly))
    long = materialize(long)
    keys = [*by, "variant"]
    m = long.groupBy(*keys, "day").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var"),
        F.var_pop("value").alias("var_pop"), F.skewness("value").alias("g1"), F.kurtosis("value").alias("g2"),
        F.percentile("value", 0.5).alias("med"))
    # every sample has a row, also the empty one of a forum without weekend (or weekday) comments
    grid = (long.select(*by, F.lit(1).alias("_one")).distinct()
            .withColumn("variant", F.explode(F.array(*map(F.lit, ("raw", "log", "weekly")))))
            .withColumn("day", F.explode(F.array(F.lit("weekday"), F.lit("weekend")))).drop("_one"))
    m = materialize(grid.join(m, [*keys, "day"], "left").withColumn("n", F.coalesce("n", F.lit(0))))

    rows = []
    # normality of each sample
    k2, _ = k2_columns(F.col("n"), F.col("g1"), F.col("g2"), F.col("var_pop"))
    rows.append(m.select(*keys, F.concat(F.lit("normal_"), F.col("day")).alias("test"), k2.alias("statistic"),
                         F.lit(pv.CHI2_UPPER).alias("kind"), F.lit(2.0).alias("a"), F.lit(None).cast("double").alias("b")))
    # t tests: raw is weekend minus weekday, weekly is weekday minus weekend; no t for logs
    side = lambda day, c: F.max(F.when(F.col("day") == day, F.col(c)))
    wide = m.groupBy(*keys).agg(*[side(day, c).alias(f"{c}_{day}") for day in ("weekday", "weekend")
                                  for c in ("n", "mean", "var")])
    first = F.when(F.col("variant") == "raw", F.lit("weekend")).otherwise(F.lit("weekday"))
    pick = lambda c, first_side: F.when(first_side, F.col(f"{c}_weekend")).otherwise(F.col(f"{c}_weekday"))
    is_we = first == "weekend"
    t, dof = pooled_t(F.coalesce(pick("n", is_we), F.lit(0)), pick("mean", is_we), pick("var", is_we),
                      F.coalesce(pick("n", ~is_we), F.lit(0)), pick("mean", ~is_we), pick("var", ~is_we))
    rows.append(wide.where(F.col("variant") != "log").select(
        *keys, F.lit("t").alias("test"), t.alias("statistic"), F.lit(pv.T_TWO_SIDED).alias("kind"),
        dof.alias("a"), F.lit(None).cast("double").alias("b")))
    # Brown-Forsythe on absolute deviations from each sample's median
    z = long.join(m.select(*keys, "day", "med"), [*keys, "day"]).withColumn("z", F.abs(F.col("value") - F.col("med")))
    zs = z.groupBy(*keys, "day").agg(F.count("z").alias("zn"), F.avg("z").alias("zbar"),
                                     (F.var_pop("z") * F.count("z")).alias("ss"))
    zw = zs.groupBy(*keys).agg(F.sum("zn").alias("N"), F.count("*").alias("k"), F.sum("ss").alias("within"),
                               F.min("zn").alias("min_n"),
                               (F.sum(F.col("zn") * F.col("zbar")) / F.sum("zn")).alias("grand"),
                               F.collect_list(F.struct("zn", "zbar")).alias("parts"))
    between = F.aggregate("parts", F.lit(0.0), lambda acc, s: acc + s["zn"] * F.pow(s["zbar"] - F.col("grand"), 2))
    d1, d2 = (F.col("k") - 1).cast("double"), (F.col("N") - F.col("k")).cast("double")
    fstat = F.when((F.col("k") == 2) & (F.col("min_n") >= 2) & (F.col("within") > 0),
                   (between / d1) / (F.col("within") / d2))
    rows.append(zw.select(*keys, F.lit("levene").alias("test"), fstat.alias("statistic"),
                          F.lit(pv.F_UPPER).alias("kind"), d1.alias("a"), d2.alias("b")))
    # Mann-Whitney U of the weekday sample on raw counts
    mw = mann_whitney(long.where(F.col("variant") == "raw"), by, "day", "value", "weekday", "weekend",
                      with_p=False, min_size=2, small_groups=True)
    rows.append(mw.select(*by, F.lit("raw").alias("variant"), F.lit("mannwhitney").alias("test"), "statistic",
                          F.lit(pv.NORMAL_TWO_SIDED).alias("kind"), F.col("_z").alias("a"),
                          F.lit(None).cast("double").alias("b")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    stat_for_p = F.when(F.col("kind") == pv.NORMAL_TWO_SIDED, F.col("a")).otherwise(F.col("statistic"))
    p = F.when(F.col("kind") == pv.CHI2_UPPER, F.exp(-F.col("statistic") / 2)).otherwise(
        pv.p_value(F.col("kind"), stat_for_p, F.col("a"), F.col("b")))
    return out.select(*keys, "test", F.col("statistic").cast("double"), p.alias("p_value"))


def weekend_effect_of(daily: DataFrame, forum: str = WEEKEND_FORUM) -> DataFrame:
    """Twelve tests for one forum from daily counts ``date, subreddit, comment_count``."""
    one = daily.where(F.col("subreddit") == forum).select("date", "comment_count")
    return weekend_tests(one, [])


def weekend_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday against weekend comment counts of one forum, twelve tests."""
    return weekend_effect_of(daily_comment_counts(spark, folder))


def weekend_effect_all_forums(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve weekday/weekend tests for every forum in one job."""
    return weekend_tests(daily_comment_counts(spark, folder), ["subreddit"])


# ---------------------------------------------------------------- ratings

def rated_posts(df: DataFrame, forum: str = RATING_FORUM) -> DataFrame:
    """Posts of the rating forum with a rating below 26 and a creation time."""
    r = df.where(F.col("subreddit") == forum).select(
        "id", rating("body").alias("rating"), integer_text("created_utc").alias("x"))
    return r.where(F.col("rating").isNotNull() & (F.col("rating") < 26) & F.col("x").isNotNull())


def trend_of(posts: DataFrame) -> DataFrame:
    """Least-squares line of rating on epoch seconds, with r and the slope's p-value."""
    y, x = F.col("rating"), F.col("x").cast("double")
    fit = posts.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                    F.regr_sxy(y, x).alias("_sxy"), F.regr_sxx(y, x).alias("_sxx"),
                    F.regr_syy(y, x).alias("_syy"), F.count("*").alias("n"))
    r = F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0),
               F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    fit = fit.withColumn("r", r)
    dof = (F.col("n") - 2).cast("double")
    t = F.when((dof > 0) & (F.abs(F.col("r")) < 1), F.col("r") * F.sqrt(dof / (1 - F.col("r") * F.col("r"))))
    t = F.when((dof > 0) & (F.abs(F.col("r")) >= 1), F.lit(float("inf"))).otherwise(t)
    return fit.select("slope", "intercept", "r", t_two_sided_p(t, dof).alias("p_value"), "n")


def rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Linear trend of extracted ratings against posting time."""
    return trend_of(rated_posts(comments(spark, folder, "id", "subreddit", "body", "created_utc")))


RATED_POSTS_SQL = """
SELECT id, TRY_CAST(regexp_extract(body, '(\\d+(\\.\\d+)?)/10', 1) AS DOUBLE) AS rating,
       TRY_CAST(created_utc AS BIGINT) AS x
FROM forum_comments WHERE subreddit = 'good_boy_ratings'
"""
RATING_TREND_SQL = """
WITH p AS (""" + RATED_POSTS_SQL + """), k AS (SELECT * FROM p WHERE rating < 26 AND x IS NOT NULL)
SELECT regr_slope(rating, x) AS slope, regr_intercept(rating, x) AS intercept,
       regr_sxy(rating, x) / sqrt(regr_sxx(rating, x) * regr_syy(rating, x)) AS r,
       COUNT(*)::BIGINT AS n FROM k
"""


def residuals_of(posts: DataFrame) -> DataFrame:
    """Each rated post with its fitted trend value and residual."""
    y, x = F.col("rating"), F.col("x").cast("double")
    fit = posts.agg(F.regr_slope(y, x).alias("_b"), F.regr_intercept(y, x).alias("_a"),
                    F.lit(0).alias("_one"))
    j = posts.withColumn("_one", F.lit(0)).join(F.broadcast(fit), on="_one", how="inner")
    fitted = F.col("_a") + F.col("_b") * F.col("x").cast("double")
    return j.select("id", instant_from_seconds("x").alias("created"), "rating",
                    fitted.alias("fitted"), (F.col("rating") - fitted).alias("residual"))


def rating_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Rated posts with their fitted trend value and residual."""
    return residuals_of(rated_posts(comments(spark, folder, "id", "subreddit", "body", "created_utc")))


RATING_RESIDUALS_SQL = """
WITH p AS (""" + RATED_POSTS_SQL + """), k AS (SELECT * FROM p WHERE rating < 26 AND x IS NOT NULL),
f AS (SELECT regr_slope(rating, x) AS b, regr_intercept(rating, x) AS a FROM k)
SELECT id, to_timestamp(x) AS created, rating, a + b * x AS fitted, rating - (a + b * x) AS residual FROM k, f
"""


def rating_residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of the rating trend residuals with automatic bin width."""
    return auto_bin_histogram(rating_residuals(spark, folder), [], "residual")


# ---------------------------------------------------------------- score summaries and authors

def comment_score_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of scores per forum."""
    df = comments(spark, folder, "subreddit", "score")
    basic = df.groupBy("subreddit").agg(
        F.count("score").alias("n"), F.avg("score").alias("mean"),
        F.stddev_samp("score").alias("std"), F.min("score").alias("min"), F.max("score").alias("max"))
    q = exact_quantiles(df, "score", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["subreddit"]).drop("n")
    out = basic.join(q, on="subreddit", how="left")
    std = F.when(F.col("n") >= 2, F.col("std"))
    return out.select("subreddit", "n", "mean", std.alias("std"), "min", "q1", "median", "q3", "max")


COMMENT_SCORE_DESCRIBE_SQL = """
SELECT subreddit, COUNT(score)::BIGINT AS n, AVG(score)::DOUBLE AS mean,
       CASE WHEN COUNT(score) >= 2 THEN stddev_samp(score) END::DOUBLE AS std,
       MIN(score) AS min, quantile_cont(score, 0.25)::DOUBLE AS q1, quantile_cont(score, 0.5)::DOUBLE AS median,
       quantile_cont(score, 0.75)::DOUBLE AS q3, MAX(score) AS max
FROM forum_comments GROUP BY subreddit
"""


def forum_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct authors and distinct comment ids per forum."""
    df = comments(spark, folder, "subreddit", "author", "id")
    return df.groupBy("subreddit").agg(F.count_distinct("author").alias("n_authors"),
                                       F.count_distinct("id").alias("n_comments"))


FORUM_DISTINCT_AUTHORS_SQL = """
SELECT subreddit, COUNT(DISTINCT author)::BIGINT AS n_authors, COUNT(DISTINCT id)::BIGINT AS n_comments
FROM forum_comments GROUP BY subreddit
"""


def approx_distinct_authors(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per forum (mergeable sketches, so the
    hot forum is combined map-side like any other aggregate)."""
    df = comments(spark, folder, "subreddit", "author")
    return df.groupBy("subreddit").agg(F.approx_count_distinct("author", rsd).alias("approx_authors"))


def approx_score_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quartiles of score per forum (rank error at most n / accuracy)."""
    df = comments(spark, folder, "subreddit", "score")
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    out = df.where(F.col("score").isNotNull()).groupBy("subreddit").agg(q.alias("_q"))
    return out.select("subreddit", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))
