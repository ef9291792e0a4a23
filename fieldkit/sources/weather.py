"""Daily station observations: the declared CSV schema, reading and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Headerless observation files: eight columns in this order.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("observation", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("mflag", T.StringType()),
    T.StructField("qflag", T.StringType()),
    T.StructField("sflag", T.StringType()),
    T.StructField("obstime", T.StringType()),
])
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless observation CSV files (plain or gzip); empty fields are NULL."""
    return spark.read.schema(OBSERVATION_SCHEMA).option("recursiveFileLookup", "true").csv(path, header=False)


def ingest_observations(spark: SparkSession, in_dir: str, out_table: str, quarantine_dir: str) -> dict:
    """Load raw observation CSV files into a Parquet table, quarantining malformed lines.

    The CSV reader flags a line whose field count differs from the schema or whose value
    is not a 32-bit integer by filling the corrupt-record column with its text; such lines
    go to the quarantine with their file name. The flagged rows are checkpointed so both
    writes read the files once."""
    from fieldkit.session import materialize

    schema = T.StructType(OBSERVATION_SCHEMA.fields + [T.StructField("_corrupt", T.StringType())])
    rows = (spark.read.schema(schema).option("mode", "PERMISSIVE")
                 .option("columnNameOfCorruptRecord", "_corrupt").option("recursiveFileLookup", "true")
                 .csv(in_dir, header=False)
                 .withColumn("file_name", F.col("_metadata.file_path")))
    rows = materialize(rows)
    good = rows.where(F.col("_corrupt").isNull()).select(*OBSERVATION_COLUMNS)
    bad = rows.where(F.col("_corrupt").isNotNull()).select("file_name", F.col("_corrupt").alias("line"))
    good.write.parquet(out_table)
    bad.write.parquet(quarantine_dir)
    return {"read": rows.count(), "written": spark.read.parquet(out_table).count(),
            "quarantined": spark.read.parquet(quarantine_dir).count()}
