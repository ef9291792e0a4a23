"""Allow or block web pages by their address.

Rules for hosts and paths come first. Where none fits, a logistic regression on hashed
character n-grams of host and path decides, trained from a small table of labelled URLs."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.scratch import saved
from fieldkit.sources.tables import load

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
LABELLED_URLS = 20_000
BUCKETS = 1 << 12
CHARACTERS = 3

# Labelled addresses that the default model learns from, invented in the manner of known block lists.
BLOCKED = """
http://casino-royal.test/en/1204 http://www.online-casino.test/bonus/77 http://play-casino-slots.test/de/310
http://win-big.test/fr/991 http://www.lucky-win.test/es/18 http://sports-bets.test/en/4471 http://m.bets-online.test/de/52
http://free-spins.test/en/71235 http://free-bet-tips.test/fr/8 http://poker-free.test/es/6021
http://cheap-meds.test/en/300 http://blog.pills-shop.test/de/9921 http://buy-pills.test/fr/12 http://cheap-watches.test/es/4410
http://viagra-cheap.test/en/5 http://diet-pills.test/en/29934 http://adult-chat.test/en/840 http://www.adult-video.test/de/1212
http://adult-cams.test/fr/70 http://xxx-adult.test/es/33 http://sex-x.test/en/2901 http://x-rated.test/de/4
http://ads-server.test/en/18 http://m.popup-ads.test/de/62001 http://click-track.test/fr/3 http://ad-tracker.test/es/771
http://ads.banner-track.test/en/40 http://spam-links.test/en/912 http://www.link-farm.test/de/81 http://seo-spam.test/fr/10023
http://content-farm.test/es/5 http://payday-loans.test/en/614 http://fast-cash-loans.test/de/20 http://crack-warez.test/en/3377
""".split()
ALLOWED = """
http://www.library.test/en/1204 http://museum.test/de/77 http://news.city.test/fr/310 http://university.test/es/991
http://blog.garden.test/en/18 http://www.weather.test/de/4471 http://m.station.test/fr/52 http://thunder.test/es/71235
http://history.test/en/8 http://science-daily.test/de/6021 http://www.school.test/fr/300 http://recipes.test/en/9921
http://mountain-club.test/es/12 http://theatre.test/en/4410 http://river-town.test/de/5 http://www.reading.test/en/29934
http://archive.test/en/840 http://music-school.test/fr/1212 http://blog.painter.test/de/70 http://ontario.test/es/33
http://www.nature.test/en/2901 http://shed.test/de/4 http://hospital.test/en/18 http://m.football.test/es/62001
http://bread-and-butter.test/en/3 http://nation.test/fr/771 http://wheel.test/en/40 http://www.orchestra.test/de/912
http://ingenuity.test/en/81 http://sharing.test/fr/10023 http://blog.leather.test/es/5 http://northern.test/en/614
http://www.handwriting.test/de/20 http://estate-history.test/en/3377 http://stationery.test/en/26 http://m.hearing.test/de/888
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first ``://`` with A-Z in lower case, and the path after it; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule ``host/path`` that fits, as a struct of ``rule`` and ``verdict``, else null.

    A rule fits its host and all subdomains where the path starts with the rule's path."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _letters(urls: DataFrame) -> DataFrame:
    return urls.withColumn("host_letters", F.split(F.concat(F.lit("^"), "host", F.lit("$")), "")).withColumn(
        "path_letters", F.split(F.concat(F.lit("^"), "path", F.lit("$")), ""))


def url_verdicts(pages: DataFrame, labelled: DataFrame | None = None, rules: Sequence[tuple[str, str]] = RULES,
                 id_column: str = "page_id", url_column: str = "url", limit: int = LABELLED_URLS) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` (null without one), ``verdict``.

    ``labelled`` has ``url`` and ``verdict`` (``allow`` or ``block``); without it, ``BLOCKED`` and
    ``ALLOWED`` are used. At most ``limit`` different labelled URLs count, chosen by hash. With nothing to learn from, pages without a rule are allowed. Null and
    malformed URLs have an empty host and path and are judged like any others."""
    host, path = host_and_path(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        rows = [(url, "block") for url in BLOCKED] + [(url, "allow") for url in ALLOWED]
        labelled = pages.sparkSession.createDataFrame(rows, "url string, verdict string")
    host, path = host_and_path(F.col("url"))
    known = labelled.where("verdict is not null").select(host.alias("host"), path.alias("path"), "verdict")
    known = saved(known.distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(limit).select(
        "host", "path", (F.col("verdict") == "block").cast("double").alias("label")), "labelled-urls")
    columns = F.col("page_id"), F.col("host"), F.col("path"), F.col("found.rule").alias("rule")
    if known.isEmpty():
        return urls.select(*columns, F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))
    stages = []
    for part in ("host", "path"):
        stages += [NGram(n=CHARACTERS, inputCol=f"{part}_letters", outputCol=f"{part}_grams"),
                   HashingTF(numFeatures=BUCKETS, binary=True, inputCol=f"{part}_grams", outputCol=f"{part}_hashed")]
    stages += [VectorAssembler(inputCols=["host_hashed", "path_hashed"], outputCol="features"),
               LogisticRegression(maxIter=30, regParam=0.001)]
    model = Pipeline(stages=stages).fit(_letters(known))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(_letters(urls)).select(*columns, F.coalesce("found.verdict", learned).alias("verdict"))


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return url_verdicts(load(spark, tables, "pages", ["page_id", "url"]))
