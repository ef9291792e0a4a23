"""Fill-in-the-middle training texts, cut at line ends.

Some lines of a text are moved behind the rest, so that a model learns to write what stands between
two parts. Every text's line ends form a compressed set of offsets (see ``boundaries``); two hashes of
the document's id choose which of them are the cuts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.boundaries import BoundarySet
from fieldkit.llm.words import slices, utf8
from fieldkit.sources.tables import load

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
NEWLINE = 10


def line_ends(raw: np.ndarray) -> np.ndarray:
    """0 and the offset behind each line of a UTF-8 text, in characters. A last line needs no line break."""
    characters = np.cumsum((raw & 0xC0) != 0x80)
    ends = characters[raw == NEWLINE]
    if len(raw) and raw[-1] != NEWLINE:
        ends = np.append(ends, characters[-1])
    return np.concatenate([[0], ends]).astype(np.int64)


def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """``lines``, ``prefix`` and ``middle`` (characters) of each text, cut behind as many lines as the two
    random numbers say, modulo the number of places. Null texts are empty."""
    lines, prefix, middle = [], [], []
    batch = pa.RecordBatch.from_arrays([texts, first, second], ["text", "first", "second"])
    for part in slices(batch, "text"):
        raw, offsets = utf8(part["text"])
        for start, end, a, b in zip(offsets[:-1], offsets[1:], part["first"].to_pylist(), part["second"].to_pylist()):
            ends = BoundarySet(line_ends(raw[start:end]))
            low, high = sorted((ends.select(a % len(ends)), ends.select(b % len(ends))))
            lines.append(len(ends) - 1)
            prefix.append(low)
            middle.append(high - low)
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (lines, prefix, middle)], ["lines", "prefix", "middle"])


def chance(id_column: Column, seed: int, part: int) -> Column:
    """The ``part``-th of eight random 32-bit numbers that ``seed`` gives an id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * part + 1, 8), 16, 10).cast("long")


def infilling_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 100,
                    suffix_first_percent: int = 50, seed: int = 7) -> DataFrame:
    """One row per input row: ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``percent`` of the texts are rearranged: ``psm`` puts the prefix first, ``spm`` the suffix. Null texts count as
    empty. Empty texts and texts that hold one of the three marks stay ``plain``; cuts are null there. The id
    alone decides about a text, so rows that share an id are treated alike; a null id counts as an empty one."""
    key, text = F.col(id_column), F.coalesce(F.col(text_column), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (chance(key, seed, 2) % 100 >= percent), "plain")
            .when(chance(key, seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cut = F.arrow_udf(cuts, "lines long, prefix long, middle long")(text, chance(key, seed, 0), chance(key, seed, 1))
    rows = docs.select(key.alias("doc_id"), text.alias("text"), form.alias("form"), cut.alias("cut"))
    a, b = F.col("cut.prefix").cast("int"), F.col("cut.middle").cast("int")
    prefix, middle = F.substr("text", F.lit(1), a), F.substr("text", a + 1, b)
    suffix = F.substr("text", a + b + 1)
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    moved = F.col("form") != "plain"
    return rows.select("doc_id", F.col("cut.lines").alias("n"), "form", F.when(moved, F.col("cut.prefix")).alias("prefix_chars"),
                       F.when(moved, F.col("cut.middle")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    def between(start: str, end: str | None) -> Column:
        rest = F.substr(output, F.locate(start, output) + len(start))
        return F.substring_index(rest, end, 1) if end else rest

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def infilling_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: cuts, and digests of the output and of the text restored from it."""
    made = infilling_texts(load(spark, tables, "documents", ["doc_id", "text"]))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
