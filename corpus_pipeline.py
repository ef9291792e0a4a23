"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables)`` and works on everything that the stage before it kept. All but the
last return the columns of ``docs``. Stages are written and read again in between, so a lost executor
costs part of one stage. Rows with a null id are never matched with others and stay until the last stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm import langid, leaks, lines, near, packing
from fieldkit.llm.scratch import saved, without
from fieldkit.sources.tables import load

KNOWN_WORDS = 60_000  # whose token ids a process remembers, few because memory of the stages before is still in use


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a language; null texts and texts without a letter go. A missing ``lang`` is filled with the
    predicted one, unless no document has a label to learn from."""
    packed = docs.select("doc_id", "text", "lang", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))
    read = langid.identify(packed, keep=["text", "lang", "others"]).where(langid.has_letter("text"))
    predicted = F.when(F.col("lang_pred") != langid.UNKNOWN, F.col("lang_pred"))
    new = {"text": F.col("text"), "lang": F.coalesce("lang", predicted).alias("lang")}
    return read.select(*[new.get(c, F.col(f"others.`{c}`").alias(c)) for c in docs.columns])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the line runs of 50 words or more that stand earlier in the corpus.

    A document with nothing left goes. ``n_chars``, where there is one, follows the text."""
    cut = lines.drop_repeated_lines(docs).toDF(*docs.columns, "__removed")
    cut = cut.where((F.col("__removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("__removed") > 0, length).otherwise(F.col("n_chars")))
    return cut.drop("__removed")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    copies = near.near_copies(docs.select("doc_id", "text")).where("not kept").select("doc_id")
    return without(docs, saved(copies, "copies"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = leaks.benchmark_leaks(docs.select("doc_id", "text"), load(spark, tables, "benchmark", ["item_id", "text"]))
    return without(docs, saved(found.select("doc_id").distinct(), "leaks"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place of every token piece in the training sequences."""
    return packing.pack_documents(docs.select("doc_id", "text"), known_words=KNOWN_WORDS)


STAGES = [
    ("language", known_language),
    ("line dedup", without_repeated_lines),
    ("near dedup", one_of_each_group),
    ("decontamination", without_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = load(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
