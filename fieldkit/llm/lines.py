"""Repeated runs of lines, found with a suffix array over line ids.

The corpus is one long sequence of line ids. Prefix doubling ranks the suffixes that start
at each line by their first 1, 2, 4, 8... lines: the rank of twice as many lines comes from
sorting pairs of ranks. Suffixes that agree on their first ``n`` lines form one interval of the
array whose common prefix is at least ``n`` long. They are recognised by two ranks of
half-overlapping runs, so doubling can stop at the longest run that has to be told apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkit.llm.scratch import saved
from fieldkit.sources.tables import load

MIN_WORDS = 50
DOC = ["doc_id", "version"]
CELLS = 1 << 20


def _ranked(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """A rank for each combination of ``keys`` that occurs more than once, in their order."""
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    return saved(groups.orderBy(*keys).select(*keys, F.monotonically_increasing_id().alias(name)), "ranks")


def _runs_to_tell(lines: DataFrame, min_words: int) -> DataFrame:
    """Runs ``a`` to ``b`` that decide for their lines: from each line to the first one with which
    the run has ``min_words``, and (``own``) from the last such start to each line.

    Any longer repeated run with enough words covers each of its lines by one of these."""
    island = [*DOC, "island"]
    start, end = F.lit(0), F.lit(1)
    starts = lines.select(*island, "pos", start.alias("kind"), (F.col("upto") - F.col("words")).alias("key"))
    ends = lines.select(*island, "pos", end.alias("kind"), F.col("upto").alias("key"))

    def nearest(rows: DataFrame, kind: int, order: list[Column]) -> DataFrame:
        seen = Window.partitionBy(*island).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        other = F.last(F.when(F.col("kind") == kind, F.col("pos")), ignorenulls=True).over(seen)
        return rows.withColumn("other", other).where((F.col("kind") != kind) & F.col("other").isNotNull())

    forward = nearest(starts.withColumn("key", F.col("key") + min_words).union(ends), 1,
                      [F.desc("key"), F.desc("kind"), F.desc("pos")])
    backward = nearest(starts.union(ends.withColumn("key", F.col("key") - min_words)), 0,
                       [F.asc("key"), F.asc("kind"), F.asc("pos")])
    return forward.select(*DOC, F.col("pos").alias("a"), F.col("other").alias("b"), F.lit(False).alias("own")).union(
        backward.select(*DOC, F.col("other").alias("a"), F.col("pos").alias("b"), F.lit(True).alias("own")))


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines ``(doc_id, version, pos)`` inside a run of lines with at least ``min_words`` words that
    also stands earlier in the corpus, by ``(doc_id, pos)``. ``docs`` has ``doc_id`` and ``text``."""
    line = F.trim("line")
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = saved(lines.select(
        *DOC, "pos", F.xxhash64(line).alias("id1"), F.xxhash64(line, F.lit(1)).alias("id2"),
        F.when(line == "", 0).otherwise(F.size(F.split(line, " "))).alias("words")), "lines")

    # runs of repeated lines, and of those only the ones with enough words
    row = F.row_number().over(Window.partitionBy(*DOC).orderBy("pos"))
    island = Window.partitionBy(*DOC, "island")
    repeated = (lines.join(_ranked(lines, ["id1", "id2"], "rank0"), ["id1", "id2"]).select(*DOC, "pos", "words", "rank0")
                .dropDuplicates([*DOC, "pos"]).withColumn("island", F.col("pos") - row)
                .withColumn("upto", F.sum("words").over(island.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("total", F.sum("words").over(island)).where(F.col("total") >= min_words).drop("total"))
    repeated = saved(repeated, "repeated")
    tell = saved(_runs_to_tell(repeated, min_words), "runs")
    longest = tell.agg(F.max(F.col("b") - F.col("a") + 1)).first()[0] or 1

    ranks = repeated.select(*DOC, "pos", "rank0")
    levels = longest.bit_length()
    for k in range(levels - 1):
        ahead = Window.partitionBy(*DOC).orderBy("pos").rangeBetween(1 << k, 1 << k)
        pairs = saved(ranks.withColumn("next", F.first(f"rank{k}").over(ahead)), "pairs")
        both = pairs.where(f"rank{k} is not null and next is not null")
        ranks = pairs.join(_ranked(both, [f"rank{k}", "next"], f"rank{k + 1}"), [f"rank{k}", "next"], "left").drop("next")
    ranks = saved(ranks.select(*DOC, "pos", F.array(*[f"rank{k}" for k in range(levels)]).alias("ranks")), "suffixes")

    length = F.col("b") - F.col("a") + 1
    level = F.floor(F.log2(length) + 1e-9).cast("int")
    tell = tell.withColumn("length", length).withColumn("level", level).withColumn(
        "tail", F.col("b") + 1 - F.pow(F.lit(2.0), F.col("level")).cast("int"))
    head = ranks.select(*DOC, F.col("pos").alias("a"), F.col("ranks").alias("head"))
    tail = ranks.select(*DOC, F.col("pos").alias("tail"), F.col("ranks").alias("last"))
    named = tell.join(head, [*DOC, "a"]).join(tail, [*DOC, "tail"]).select(
        *DOC, "a", "b", "own", "length", F.col("head")[F.col("level")].alias("r1"), F.col("last")[F.col("level")].alias("r2"))
    named = saved(named.where("r1 is not null and r2 is not null"), "intervals")
    interval = ["length", "r1", "r2"]
    place = F.struct("doc_id", "a")
    first = named.groupBy(*interval).agg(F.min(place).alias("first"))
    copies = named.join(first, interval).where(place > F.col("first"))

    # a line goes if a copied run from an earlier or the same line reaches it, or its own run is one
    reach = copies.groupBy(*DOC, F.when(F.col("own"), F.col("b")).otherwise(F.col("a")).alias("pos")).agg(F.max("b").alias("reach"))
    so_far = Window.partitionBy(*DOC).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return (repeated.select(*DOC, "pos").join(reach, [*DOC, "pos"], "left")
            .withColumn("reach", F.max("reach").over(so_far)).where("reach >= pos").select(*DOC, "pos"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text_column``, and a last column
    ``removed_lines`` (with underscores in front of the name where ``docs`` has such a column).

    Lines count as equal without spaces at their ends. The first copy of a run stays, in the
    order of ids and lines. Null texts and rows with a null id stay as they are; a text may end
    up empty. Rows with the same id and text count as one document."""
    keyed = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    cut = saved(later_copies(keyed, min_words).groupBy(*DOC).agg(F.collect_set("pos").alias("__cut")), "cut")
    own = F.col(id_column), F.xxhash64(F.col(text_column))
    removed = "removed_lines"
    while removed in map(str.lower, docs.columns):
        removed = f"_{removed}"
    # at most CELLS rows: texts without a cut are told apart where they are read, and not shuffled
    cell = F.pmod(F.xxhash64(*own), F.lit(CELLS)).cast("int")
    cells = F.broadcast(cut.select(F.pmod(F.xxhash64(*DOC), F.lit(CELLS)).cast("int").alias("__cell")).distinct())
    touched = docs.join(cells, cell == F.col("__cell"), "left_semi")
    same = docs.join(cells, cell == F.col("__cell"), "left_anti").select("*", F.lit(0).alias(removed))
    cut = cut.withColumnsRenamed({"doc_id": "__id", "version": "__version"})
    joined = touched.join(cut, (own[0] == F.col("__id")) & (own[1] == F.col("__version")), "left").withColumn(
        "__lines", F.split(F.col(text_column), "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__cut"))  # found by hashing
    kept = F.array_join(F.transform(places, lambda i: F.get("__lines", i)), "\n")
    changed = joined.select(*[F.when(F.col("__cut").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text_column else F.col(c)
                              for c in docs.columns], F.when(F.col("__cut").isNull(), 0).otherwise(F.size("__cut")).alias(removed))
    return same.union(changed)


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the line runs that stand earlier in the corpus."""
    return drop_repeated_lines(load(spark, tables, "documents", ["doc_id", "text"]))
