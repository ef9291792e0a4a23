"""Colour-name classifiers on labelled swatches: features, split, naive Bayes, kNN,
random forest, their accuracies and a scored LAB decision grid."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.functions.colour import lab_to_rgb, rgb_to_hsv, rgb_to_lab
from fieldkit.functions.udf import FunctionTransformer
from fieldkit.ml.forests import forest_predictions as grown_predictions
from fieldkit.ml.knn import knn_predict
from fieldkit.ml.labels import decode, label_codes
from fieldkit.ml.naive_bayes import fit_gaussian_nb
from fieldkit.ml.split import hash_split
from fieldkit.session import materialize, scratch_path
from fieldkit.sources.tables import load

TABLE = "colour_samples"
SEED = 42
# Spark resolves column names case-insensitively, so the 0-1 channels can't be called r, g, b beside R, G, B.
FEATURE_SETS = {"rgb": ["red", "green", "blue"], "lab": ["lab_l", "lab_a", "lab_b"],
                "hsv": ["hsv_h", "hsv_s", "hsv_v"]}
BAYES_TEST_FRACTION = 0.15
TEST_FRACTION = 0.25
THRESHOLDS = 63  # that the forest compares for each feature
OUT_COLUMNS = ["features", "R", "G", "B", "Label", "predicted"]


def with_colour_features(df: DataFrame) -> DataFrame:
    """Add red, green, blue in 0-1, CIELAB (D65) and HSV columns."""
    df = df.withColumns({"red": F.col("R") / 255.0, "green": F.col("G") / 255.0, "blue": F.col("B") / 255.0})
    return with_spaces(df)


def with_spaces(df: DataFrame) -> DataFrame:
    """Add CIELAB and HSV columns from 0-1 channels ``red, green, blue``."""
    l_, a, b = rgb_to_lab(F.col("red"), F.col("green"), F.col("blue"))
    h, s, v = rgb_to_hsv(F.col("red"), F.col("green"), F.col("blue"))
    return df.withColumns({"lab_l": l_, "lab_a": a, "lab_b": b, "hsv_h": h, "hsv_s": s, "hsv_v": v})


def _lab_sql() -> str:
    lin = {c: f"CASE WHEN {c}{c} <= 0.04045 THEN {c}{c} / 12.92 ELSE pow(({c}{c} + 0.055) / 1.055, 2.4) END"
           for c in ("r", "g", "b")}
    m = [[0.412453, 0.357580, 0.180423], [0.212671, 0.715160, 0.072169], [0.019334, 0.119193, 0.950227]]
    white = [0.95047, 1.0, 1.08883]
    xyz = [f"(({lin['r']}) * {m[i][0]} + ({lin['g']}) * {m[i][1]} + ({lin['b']}) * {m[i][2]}) / {white[i]}"
           for i in range(3)]
    f = [f"CASE WHEN ({t}) > 0.008856 THEN cbrt({t}) ELSE 7.787 * ({t}) + 16.0 / 116.0 END" for t in xyz]
    return f"116.0 * ({f[1]}) - 16.0 AS lab_l, 500.0 * (({f[0]}) - ({f[1]})) AS lab_a, 200.0 * (({f[1]}) - ({f[2]})) AS lab_b"


# DuckDB, like Spark, resolves names case-insensitively: the 0-1 channels are rr, gg, bb
# inside the query and are returned as red, green, blue.
COLOUR_FEATURES_SQL = """
WITH s AS (SELECT R, G, B, Label, R / 255.0 AS rr, G / 255.0 AS gg, B / 255.0 AS bb FROM colour_samples),
v AS (SELECT *, greatest(rr, gg, bb) AS mx, least(rr, gg, bb) AS mn FROM s),
h AS (SELECT *, CASE WHEN bb = mx THEN 4.0 + (rr - gg) / (mx - mn) WHEN gg = mx THEN 2.0 + (bb - rr) / (mx - mn)
                     ELSE (gg - bb) / (mx - mn) END / 6.0 AS h6 FROM v WHERE mx > mn
      UNION ALL SELECT *, 0.0 AS h6 FROM v WHERE mx = mn)
SELECT R, G, B, Label, rr AS red, gg AS green, bb AS blue, """ + _lab_sql() + """,
  CASE WHEN mx = mn THEN 0.0 ELSE h6 - floor(h6) END AS hsv_h,
  CASE WHEN mx = 0 THEN 0.0 ELSE (mx - mn) / mx END AS hsv_s, mx AS hsv_v
FROM h
"""


def swatches(spark: SparkSession, folder: str) -> DataFrame:
    """Swatches with a row id in table order (used to break distance ties)."""
    return load(spark, folder, TABLE, ["R", "G", "B", "Label"]).withColumn("row_id", F.monotonically_increasing_id())


def colour_features(spark: SparkSession, folder: str) -> DataFrame:
    """RGB in 0-1, CIELAB and HSV of every swatch."""
    f = with_colour_features(load(spark, folder, TABLE, ["R", "G", "B", "Label"]))
    return f.select("R", "G", "B", "Label", "red", "green", "blue", "lab_l", "lab_a", "lab_b", "hsv_h", "hsv_s", "hsv_v")


def colour_train_test_split(spark: SparkSession, folder: str, test_fraction: float = TEST_FRACTION,
                            seed: int = SEED) -> DataFrame:
    """Every swatch with split 'train' or 'test' (seeded hash of the row)."""
    return hash_split(load(spark, folder, TABLE, ["R", "G", "B", "Label"]), test_fraction, seed,
                      ["R", "G", "B", "Label"])


def split_features(spark: SparkSession, folder: str, fraction: float, seed: int = SEED) -> DataFrame:
    df = hash_split(swatches(spark, folder), fraction, seed, ["R", "G", "B", "Label"])
    return materialize(with_colour_features(df))


def bayes_predictions(data: DataFrame, feature_sets=("rgb", "lab", "hsv")) -> DataFrame:
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    parts = []
    for name in feature_sets:
        model = fit_gaussian_nb(train, FEATURE_SETS[name], "Label")
        parts.append(test.select(F.lit(name).alias("features"), "R", "G", "B", "Label",
                                 model.predict().alias("predicted")))
    return _union(parts)


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gaussian_nb_colour(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes on RGB, LAB and HSV features, 15% hold-out."""
    return bayes_predictions(split_features(spark, folder, BAYES_TEST_FRACTION))


def knn_predictions(data: DataFrame, feature_sets=("rgb", "lab")) -> DataFrame:
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    k = max(1, train.select("Label").distinct().count() - 3)
    # each row is compared with all swatches that have been learnt, so even few rows go to all cores
    asked = test.repartition(data.sparkSession.sparkContext.defaultParallelism)
    parts = []
    for name in feature_sets:
        pred = knn_predict(train, asked, FEATURE_SETS[name], k, "row_id", "row_id", "Label")
        parts.append(test.join(pred, "row_id").select(F.lit(name).alias("features"), "R", "G", "B", "Label", "predicted"))
    return _union(parts)


def knn_colour(spark: SparkSession, folder: str) -> DataFrame:
    """kNN (k = labels - 3) on RGB and LAB features, 25% hold-out."""
    return knn_predictions(split_features(spark, folder, TEST_FRACTION))


def forest_predictions(data: DataFrame, feature_sets=("rgb", "lab"), trees: int = 100, seed: int = SEED) -> DataFrame:
    codes = label_codes(data.where("split = 'train'"), "Label")
    labels = [r["Label"] for r in codes.orderBy("code").collect()]
    coded = data.join(F.broadcast(codes), "Label", "left").withColumn("row", F.xxhash64("R", "G", "B", "Label"))
    # each row is work for many trees, so even few rows go to all cores
    coded = materialize(coded.repartition(data.sparkSession.sparkContext.defaultParallelism))
    parts = []
    for name in feature_sets:
        rows = coded.withColumn("x", F.array(*FEATURE_SETS[name]))
        train, test = rows.where("split = 'train'").select("row", F.col("code").alias("y"), "x"), rows.where("split = 'test'")
        pred = grown_predictions(train, test, ["R", "G", "B", "Label"], len(labels), trees, seed,
                                 max_features=math.ceil(math.sqrt(len(FEATURE_SETS[name]))), grid=THRESHOLDS)
        parts.append(pred.select(F.lit(name).alias("features"), "R", "G", "B", "Label", decode(F.col("code"), labels).alias("predicted")))
    return _union(parts)


def random_forest_colour(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest of 100 Gini trees on RGB and LAB features, 25% hold-out."""
    return forest_predictions(split_features(spark, folder, TEST_FRACTION))


def accuracy(predictions: DataFrame, prefix: str) -> DataFrame:
    return predictions.groupBy(F.concat(F.lit(prefix + "_"), F.col("features")).alias("model")).agg(
        F.count("*").alias("n_test"), F.avg((F.col("predicted") == F.col("Label")).cast("double")).alias("accuracy"))


def colour_models(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of every colour model. The few rows are kept, so reading them again grows no new forest."""
    bayes = accuracy(gaussian_nb_colour(spark, folder), "bayes")
    quarter = split_features(spark, folder, TEST_FRACTION)
    knn = accuracy(knn_predictions(quarter), "knn")
    forest = accuracy(forest_predictions(quarter), "forest")
    return materialize(bayes.unionByName(knn).unionByName(forest))


def decision_grid(spark: SparkSession, folder: str, lightness: float = 67.0, resolution: int = 300,
                  features: str = "lab") -> DataFrame:
    """Score a LAB grid at fixed lightness (a and b from -100 to 100) with naive Bayes
    trained on the swatches; each grid point gets its sRGB colour, the predicted name and
    the mean colour of that name's training swatches."""
    data = split_features(spark, folder, BAYES_TEST_FRACTION)
    model = fit_gaussian_nb(data.where("split = 'train'"), FEATURE_SETS[features], "Label")
    step = 200.0 / (resolution - 1)
    grid = spark.range(resolution * resolution).select(
        (F.col("id") % resolution).cast("int").alias("i"), (F.col("id") / resolution).cast("int").alias("j"))
    grid = grid.withColumns({"grid_a": -100.0 + F.col("i") * step, "grid_b": -100.0 + F.col("j") * step})
    r, g, b = lab_to_rgb(F.lit(lightness), F.col("grid_a"), F.col("grid_b"))
    # checkpoints keep the nested colour conversions from being inlined into each other
    grid = materialize(grid.withColumns({"red": r, "green": g, "blue": b}))
    grid = materialize(with_spaces(grid))
    display = data.where("split = 'train'").groupBy(F.col("Label").alias("predicted")).agg(
        *[F.round(F.avg(c)).cast("int").alias(f"display_{c.lower()}") for c in ("R", "G", "B")])
    scored = grid.withColumn("predicted", model.predict())
    return scored.join(display, "predicted", "left").select(
        "grid_a", "grid_b", F.col("red").alias("r"), F.col("green").alias("g"), F.col("blue").alias("b"),
        "predicted", "display_r", "display_g", "display_b")


# ---------------------------------------------------------------- models with the caller's features

def lab_features(df: DataFrame) -> DataFrame:
    """Add CIELAB columns to swatches with R, G and B."""
    return with_colour_features(df).select(*df.columns, *FEATURE_SETS["lab"])


def fit_colour_model(swatches: DataFrame, add_features: Callable[[DataFrame], DataFrame] = lab_features) -> PipelineModel:
    """Pipeline of a feature function and a Gaussian naive Bayes classifier on the columns that it adds. It learns
    ``Label`` and adds ``predicted`` to any swatches; ``save`` and ``PipelineModel.load`` keep the function too."""
    features = FunctionTransformer(fn=add_features)
    added = [c for c in features.transform(swatches).columns if c not in swatches.columns]
    names = StringIndexer(inputCol="Label", outputCol="_code", stringOrderType="alphabetAsc", handleInvalid="skip")
    learner = NaiveBayes(modelType="gaussian", featuresCol="_features", labelCol="_code", predictionCol="_predicted")
    stages = [features, names, VectorAssembler(inputCols=added, outputCol="_features"), learner]
    features, names, vector, classifier = Pipeline(stages=stages).fit(swatches).stages
    return PipelineModel([features, vector, classifier, IndexToString(inputCol="_predicted", outputCol="predicted", labels=names.labels)])


def saved_colour_model(spark: SparkSession, folder: str) -> DataFrame:
    """Colour names by a model that was saved and loaded again."""
    rows = load(spark, folder, TABLE, ["R", "G", "B", "Label"])
    path = scratch_path(spark, "colour-model")
    fit_colour_model(rows).save(path)
    return PipelineModel.load(path).transform(rows).select(*rows.columns, "predicted")
