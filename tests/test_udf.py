"""User-function extension points."""

from __future__ import annotations

import os
import subprocess
import sys

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

import fieldkit
from fieldkit.functions.udf import FunctionTransformer, apply_rows, apply_scalar, map_filter
from fieldkit.plans import colour


def test_extension_points(spark):
    df = spark.createDataFrame([(1, "a"), (2, "bb"), (3, None)], "n long, s string")
    got = apply_scalar(df, "n", lambda s: s * 1.5, DoubleType(), "x").orderBy("n").collect()
    assert [r.x for r in got] == [1.5, 3.0, 4.5]
    got = apply_scalar(df, "s", lambda v: None if v is None else v.upper(), StringType(), "u").orderBy("n").collect()
    assert [r.u for r in got] == ["A", "BB", None]

    def add_offset(batch: pd.DataFrame, side) -> pd.DataFrame:
        return pd.DataFrame({"n": batch["n"], "m": batch["n"] + side["offset"]})
    got = apply_rows(df, add_offset, "n long, m long", side={"offset": 10}).orderBy("n").collect()
    assert [r.m for r in got] == [11, 12, 13]
    kept = map_filter(df, lambda r: {"n": r["n"], "s": r["s"]} if r["s"] else None, "n long, s string")
    assert sorted(r.n for r in kept.collect()) == [1, 2]
    stage = FunctionTransformer(fn=lambda c: c * 2, inputCol="n", outputCol="twice")
    out = Pipeline(stages=[stage]).fit(df).transform(df)
    assert sorted(r.twice for r in out.collect()) == [2, 4, 6]
    assert out.where(F.col("twice").isNull()).count() == 0


ELSEWHERE = """
import sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
model, rows, out = sys.argv[1:]
PipelineModel.load(model).transform(spark.read.parquet(rows)).select("R", "G", "B", "predicted").write.parquet(out)
"""


def test_a_saved_pipeline_works_in_another_session(spark, tmp_path):
    swatches = [(r, 20, b, "red" if r > b else "blue") for r in range(0, 250, 40) for b in range(5, 250, 50)]
    df = spark.createDataFrame(swatches, "R int, G int, B int, Label string")
    warmth = lambda rows: rows.withColumns({"warmth": F.col("R") - F.col("B"), "light": (F.col("R") + F.col("G") + F.col("B")) / 3})
    model = colour.fit_colour_model(df, warmth)
    model.save(str(tmp_path / "model"))
    df.drop("Label").write.parquet(str(tmp_path / "rows"))
    home = os.path.dirname(os.path.dirname(fieldkit.__file__))
    subprocess.run([sys.executable, "-c", ELSEWHERE, *(str(tmp_path / x) for x in ("model", "rows", "out"))], check=True, timeout=240,
                   env=os.environ | {"PYTHONPATH": os.pathsep.join([home, os.environ.get("PYTHONPATH", "")])})
    names = lambda rows: sorted(map(tuple, rows.select("R", "G", "B", "predicted").collect()))
    got = names(spark.read.parquet(str(tmp_path / "out")))
    assert got == names(model.transform(df))
    assert sum(p == ("red" if r > b else "blue") for r, _, b, p in got) >= 0.9 * len(got)
