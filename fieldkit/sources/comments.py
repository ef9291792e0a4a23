"""Forum comment dumps: the declared 21-field schema, JSON-lines reading and ingestion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The comment record as published in the dump: 21 fields, all nullable.
COMMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("author", T.StringType()),
    T.StructField("author_flair_css_class", T.StringType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("controversiality", T.LongType()),
    T.StructField("created_utc", T.StringType()),
    T.StructField("distinguished", T.StringType()),
    T.StructField("downs", T.LongType()),
    T.StructField("edited", T.StringType()),
    T.StructField("gilded", T.LongType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("score_hidden", T.BooleanType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("ups", T.LongType()),
])
COMMENT_COLUMNS = [f.name for f in COMMENT_SCHEMA.fields]


def read_comments_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of comment JSON-lines files (plain or gzip) with the declared schema.

    Only declared fields are parsed, so schema inference and unused columns cost nothing.
    """
    return spark.read.schema(COMMENT_SCHEMA).option("recursiveFileLookup", "true").json(path)


@dataclass
class IngestReport:
    """Line counts of one ingestion run."""
    read: int
    written: int
    quarantined: int


def parse_json_objects(lines: DataFrame, schema: T.StructType, text_col: str = "value",
                       file_col: str = "file_name") -> tuple[DataFrame, DataFrame]:
    """Split raw lines into parsed records and quarantined lines.

    A line is a record when it is a JSON object; fields are read with ``schema``, a missing
    field, JSON null or a value of the wrong type becomes NULL and extra fields are
    ignored. Other lines (not JSON, arrays, scalars, empty) go to the quarantine with their
    file name and text.
    """
    is_object = F.from_json(F.col(text_col), T.MapType(T.StringType(), T.StringType())).isNotNull()
    tagged = lines.withColumn("_is_object", is_object)
    parsed = tagged.where("_is_object").select(F.from_json(F.col(text_col), schema).alias("_r"),
                                               F.try_parse_json(F.col(text_col)).alias("_v"))
    # from_json reads any value into a text field, so the type of those is looked up
    is_text = {f.name: F.schema_of_variant(F.try_variant_get("_v", f"$.{f.name}", "variant")) == "STRING"
               for f in schema.fields if f.dataType == T.StringType()}
    good = parsed.select(*[F.when(is_text[n] | F.col("_v").isNull(), F.col(f"_r.{n}")).alias(n) if n in is_text
                           else F.col(f"_r.{n}") for n in schema.fieldNames()])
    bad = tagged.where(~F.col("_is_object")).select(F.col(file_col).alias("file_name"),
                                                   F.col(text_col).alias("line"))
    return good, bad


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of every file under ``path``, sub-folders included (gzip handled by
    extension), with the file path."""
    return (spark.read.option("recursiveFileLookup", "true").text(path)
                 .select("value", F.col("_metadata.file_path").alias("file_name")))


def ingest_comments_json(spark: SparkSession, in_dir: str, out_table: str,
                         quarantine_dir: str) -> IngestReport:
    """Load raw comment JSON-lines files into a Parquet table, quarantining bad lines.

    The input is read once for each of the two outputs, and not copied.
    """
    lines = read_lines(spark, in_dir)
    good, bad = parse_json_objects(lines, COMMENT_SCHEMA)
    good.write.parquet(out_table)
    bad.write.parquet(quarantine_dir)
    written = spark.read.parquet(out_table).count()
    quarantined = spark.read.parquet(quarantine_dir).count()
    return IngestReport(read=written + quarantined, written=written, quarantined=quarantined)
