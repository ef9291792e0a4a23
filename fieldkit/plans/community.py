"""Forums as communities: reply threads, the words that set a forum apart, forums alike, and how long authors stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkit.functions.temporal import CALENDAR_SECONDS, integer_text, utc_date_from_seconds
from fieldkit.functions.text import words
from fieldkit.operators.upsert import latest
from fieldkit.plans.forum import comments
from fieldkit.session import materialize

REPLY_PREFIX = "t1_"  # parent ids of replies to comments; others name posts
KEYWORDS = 10
NO_AUTHOR = "[deleted]"
RELATED = 10
BUSY_FORUMS = 200  # an author of comments in more forums counts as busy


def roots(nodes: DataFrame) -> DataFrame:
    """``id, root_id, depth`` for every node of ``nodes`` (``id, parent``; NULL parent: a root).

    Every step doubles the distance that a node looks up, so a chain of any length takes
    logarithmically many joins. A step that reaches no further root proves that the nodes left
    over run in circles; they get no row."""
    done = materialize(nodes.where("parent is null").select("id", F.col("id").alias("up"), F.lit(0).cast("bigint").alias("steps")))
    left = materialize(nodes.where("parent is not null").select("id", F.col("parent").alias("up"), F.lit(1).cast("bigint").alias("steps")))
    while not left.isEmpty():
        known = done.withColumn("ended", F.lit(True)).union(left.withColumn("ended", F.lit(False)))
        known = known.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), "ended")
        moved = materialize(left.join(known, "up").select(
            "id", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), "ended"))
        reached = moved.where("ended").drop("ended")
        if reached.isEmpty():
            break
        done, left = done.union(reached), moved.where("not ended").drop("ended")
    return done.select("id", F.col("up").alias("root_id"), F.col("steps").alias("depth"))


def comment_threads_of(rows: DataFrame) -> DataFrame:
    """Root, depth, direct replies and thread size of each comment (``id, parent_id, retrieved_on``)."""
    own = latest(rows.select("id", "parent_id", "retrieved_on"))
    parent = F.when(F.col("parent_id").startswith(REPLY_PREFIX), F.substring("parent_id", len(REPLY_PREFIX) + 1, 1 << 30))
    own = materialize(own.select("id", parent.alias("parent")))
    present = own.select(F.col("id").alias("parent"), F.lit(True).alias("present"))
    nodes = materialize(own.join(present, "parent", "left").select("id", F.when(F.col("present"), F.col("parent")).alias("parent")))
    found = materialize(roots(nodes))
    sizes = found.groupBy("root_id").agg(F.count("*").alias("thread_size"))
    replies = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("replies"))
    return nodes.select("id").join(found.join(sizes, "root_id"), "id", "left").join(replies, "id", "left").select(
        "id", "root_id", "depth", F.coalesce("replies", F.lit(0).cast("bigint")).alias("replies"), "thread_size")


def comment_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Reply threads of the comment dump."""
    return comment_threads_of(comments(spark, folder, "id", "parent_id", "retrieved_on"))


COMMENT_THREADS_SQL = """
WITH RECURSIVE c AS (SELECT id, arg_max(parent_id, retrieved_on) AS parent_id FROM forum_comments GROUP BY id),
n AS (SELECT c.id, p.id AS parent FROM c LEFT JOIN c p ON c.parent_id = 't1_' || p.id),
t AS (SELECT id, id AS root_id, 0::BIGINT AS depth FROM n WHERE parent IS NULL
      UNION ALL SELECT n.id, t.root_id, t.depth + 1 FROM n JOIN t ON n.parent = t.id),
r AS (SELECT parent AS id, COUNT(*) AS replies FROM n WHERE parent IS NOT NULL GROUP BY parent),
s AS (SELECT root_id, COUNT(*) AS thread_size FROM t GROUP BY root_id)
SELECT n.id, t.root_id, t.depth, coalesce(r.replies, 0)::BIGINT AS replies, s.thread_size::BIGINT AS thread_size
FROM n LEFT JOIN t USING (id) LEFT JOIN r USING (id) LEFT JOIN s ON s.root_id = t.root_id
"""


def forum_keywords_of(rows: DataFrame, top: int = KEYWORDS) -> DataFrame:
    """Words with the highest count x ln(forums / forums with the word) in each forum."""
    text = latest(rows.select("id", "subreddit", "body", "retrieved_on"))
    counts = materialize(text.select("subreddit", F.explode(words("body")).alias("word")).groupBy("subreddit", "word").agg(
        F.count("*").alias("count")))
    forums = counts.select("subreddit").distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("forums"))
    score = F.round(F.col("count") * F.log(F.lit(float(forums)) / F.col("forums")), 6)
    first = Window.partitionBy("subreddit").orderBy(F.desc("score"), "word")
    ranked = counts.join(spread, "word").withColumn("score", score).where("score > 0").withColumn("rank", F.row_number().over(first))
    return ranked.where(F.col("rank") <= top).select("subreddit", "rank", "word", "count", "forums", "score")


def forum_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The words that most set each forum apart from the others."""
    return forum_keywords_of(comments(spark, folder, "id", "subreddit", "body", "retrieved_on"))


FORUM_KEYWORDS_SQL = """
WITH c AS (SELECT id, arg_max(subreddit, retrieved_on) AS subreddit, arg_max(body, retrieved_on) AS body FROM forum_comments GROUP BY id),
w AS (SELECT subreddit, unnest(regexp_split_to_array(lower(body), '[!-/:-@\\[-`{-~[:space:]]+')) AS word FROM c),
k AS (SELECT subreddit, word, COUNT(*)::BIGINT AS count FROM w WHERE word <> '' GROUP BY ALL),
f AS (SELECT *, COUNT(*) OVER (PARTITION BY word)::BIGINT AS forums FROM k),
s AS (SELECT *, round(count * ln((SELECT COUNT(DISTINCT subreddit) FROM k)::DOUBLE / forums), 6) AS score FROM f)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, word)::INTEGER AS rank, word, count, forums, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""


def author_retention_of(rows: DataFrame) -> DataFrame:
    """Authors (``author, created_utc``) by the month of their first comment and the months in which they still comment.

    Each author's comments shrink to one row per month before they are shuffled, so busy authors are no heavier than others."""
    seconds = integer_text("created_utc")
    written = rows.where(F.col("author").isNotNull() & (F.col("author") != NO_AUTHOR) & seconds.between(*CALENDAR_SECONDS))
    active = written.select("author", F.trunc(utc_date_from_seconds(seconds), "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("author"))
    months = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.withColumn("cohort", first).groupBy("cohort", months.cast("int").alias("months_since")).agg(
        F.count("*").alias("active_authors"))
    # every author is active in the first month, so its count is the cohort's size; the table has a row per pair of months
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_authors"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("active_authors") / F.col("cohort_size"))


def author_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new authors that still comments in each later month."""
    return author_retention_of(comments(spark, folder, "author", "created_utc"))


AUTHOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT author, date_trunc('month', make_timestamp(TRY_CAST(created_utc AS BIGINT) * 1000000))::DATE AS month
           FROM forum_comments WHERE author <> '[deleted]' AND regexp_full_match(created_utc, '[+-]?[0-9]+')
             AND TRY_CAST(created_utc AS BIGINT) BETWEEN -62135596800 AND 253402300799),
c AS (SELECT *, MIN(month) OVER (PARTITION BY author) AS cohort FROM a),
n AS (SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_since, COUNT(*)::BIGINT AS active_authors FROM c GROUP BY ALL)
SELECT n.*, f.active_authors AS cohort_size, n.active_authors / f.active_authors AS share
FROM n JOIN n f ON n.cohort = f.cohort AND f.months_since = 0
"""


def related_forums_of(rows: DataFrame, top: int = RELATED, busy: int = BUSY_FORUMS) -> DataFrame:
    """The ``top`` other forums most alike by shared authors, for each forum of ``rows`` (``subreddit, author``).

    Pairs of forums are counted through authors of at most ``busy`` forums, so a row makes at most ``busy`` pairs.
    Busier authors, such as bots, would pair most forums. They are counted once for each pair of different sets of
    busy authors, and a set is known by its size and two hashes, so no row holds its authors. Of forums that have only busy authors in common with a forum, those with equally many
    in common rank by size and name: the first ``top`` are enough, and forums with the same set share them."""
    written = rows.where(F.col("author").isNotNull() & (F.col("author") != NO_AUTHOR)).select("subreddit", "author").distinct()
    written = materialize(written)
    member = written.join(written.groupBy("author").agg(F.count("*").alias("forums")), "author")
    is_busy = F.col("forums") > busy
    busy_author = F.when(is_busy, F.col("author"))
    hashes = [F.bit_xor(F.when(is_busy, F.xxhash64(F.lit(seed), "author"))) for seed in (1, 2)]
    forums = materialize(member.groupBy("subreddit").agg(
        F.count("*").alias("authors"), F.concat_ws(" ", F.count(busy_author), *hashes).alias("busy")).withColumn(
        "busy", F.when(F.col("busy") != "0", F.col("busy"))))

    usual = member.where(~is_busy).select("author", "subreddit")
    pairs = usual.join(usual.toDF("author", "related"), "author").where("subreddit <> related").groupBy("subreddit", "related").agg(
        F.count("*").alias("usual"))

    def first(*by: str) -> Column:  # one more than asked for, as a forum may meet itself
        return F.row_number().over(Window.partitionBy(*by).orderBy("authors", "related")) <= top + 1

    named = forums.where(F.col("busy").isNotNull()).withColumnRenamed("subreddit", "related")
    smallest = named.withColumn("first", first("busy")).where("first").select(F.col("busy").alias("other"), "related", "authors")
    sets = materialize(member.where(is_busy).join(forums, "subreddit").select("busy", "author").distinct())
    common = sets.join(sets.toDF("other", "author"), "author").groupBy("busy", "other").agg(F.count("*").alias("common"))
    common = materialize(common)
    best = common.join(smallest, "other").withColumn("first", first("busy", "common")).where("first").select("busy", "related")
    by_busy = forums.join(best, "busy").where("subreddit <> related").select("subreddit", "related", F.lit(0).cast("bigint").alias("usual"))

    found = pairs.union(by_busy).groupBy("subreddit", "related").agg(F.sum("usual").alias("usual"))
    found = found.join(forums, "subreddit").join(forums.toDF("related", "other_authors", "other"), "related")
    found = found.join(common, ["busy", "other"], "left")
    found = found.withColumn("shared", F.col("usual") + F.coalesce("common", F.lit(0)))
    found = found.withColumn("similarity", F.col("shared") / (F.col("authors") + F.col("other_authors") - F.col("shared")))
    order = Window.partitionBy("subreddit").orderBy(F.desc("similarity"), "related")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "subreddit", "rank", "related", "shared", "similarity")


def related_forums(spark: SparkSession, folder: str) -> DataFrame:
    """For each forum, the ten other forums most alike by shared authors."""
    return related_forums_of(comments(spark, folder, "subreddit", "author"))


RELATED_FORUMS_SQL = """
WITH m AS (SELECT DISTINCT subreddit, author FROM forum_comments WHERE author <> '[deleted]'),
n AS (SELECT subreddit, COUNT(*) AS authors FROM m GROUP BY subreddit),
p AS (SELECT a.subreddit, b.subreddit AS related, COUNT(*)::BIGINT AS shared
      FROM m a JOIN m b ON a.author = b.author AND a.subreddit <> b.subreddit GROUP BY ALL),
s AS (SELECT p.*, shared / (a.authors + b.authors - shared) AS similarity
      FROM p JOIN n a ON a.subreddit = p.subreddit JOIN n b ON b.subreddit = p.related)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY similarity DESC, related)::INTEGER AS rank, related, shared, similarity
FROM s QUALIFY rank <= 10
"""
