"""Learning on monthly climate features per station and year: scalers, label codes, city
classifiers (random forest, naive Bayes, kNN, extra trees and their vote), principal
components and k-means clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.ml.clusters import kmeans_labels
from fieldkit.ml.forests import forest_predictions
from fieldkit.ml.knn import knn_predict, majority_vote
from fieldkit.ml.labels import decode, label_codes
from fieldkit.ml.naive_bayes import fit_gaussian_nb
from fieldkit.ml.projection import pca_columns
from fieldkit.ml.scaling import apply_minmax, apply_standard, fit_minmax, fit_standard
from fieldkit.ml.split import hash_split
from fieldkit.plans.weather import FEATURES, STATION_YEAR_FEATURES_SQL, station_year_features
from fieldkit.session import materialize
from fieldkit.sources.tables import load

SEED = 42
HOLDOUT_FRACTION = 0.2
FOREST_TREES = 200
KEY = ["station", "year"]


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Station-years with all 48 features, checkpointed (every model here reads them)."""
    f = station_year_features(spark, folder)
    return materialize(f.where(" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)))


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("city_label").isNotNull())


_COMPLETE_SQL = "WITH f AS (" + STATION_YEAR_FEATURES_SQL + "), c AS (SELECT * FROM f WHERE " + \
    " AND ".join(f"{c} IS NOT NULL" for c in FEATURES) + ")"

STANDARD_SCALE_SQL = _COMPLETE_SQL + """, m AS (SELECT """ + ", ".join(
    f"AVG({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES) + """ FROM c WHERE city_label IS NOT NULL)
SELECT station, year, city_label, """ + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in FEATURES) + """ FROM c, m
"""

MINMAX_SCALE_SQL = _COMPLETE_SQL + """, l AS (SELECT * FROM c WHERE city_label IS NOT NULL),
m AS (SELECT """ + ", ".join(f"MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in FEATURES) + """ FROM l)
SELECT station, year, city_label, """ + ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in FEATURES) + """
FROM l, m
"""

LABEL_ENCODE_SQL = """
SELECT city_label, CAST(row_number() OVER (ORDER BY city_label::BLOB) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT city_label FROM stations WHERE city_label IS NOT NULL)
"""


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of every complete station-year with parameters of the labelled rows."""
    rows = complete_rows(spark, folder)
    params = fit_standard(labelled(rows), FEATURES)
    return apply_standard(rows, params).select(*KEY, "city_label", *FEATURES)


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled station-years with each feature rescaled to [0, 1]."""
    rows = labelled(complete_rows(spark, folder))
    return apply_minmax(rows, fit_minmax(rows, FEATURES)).select(*KEY, "city_label", *FEATURES)


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """City labels with 0-based codes in ascending byte order."""
    codes = label_codes(load(spark, folder, "stations", ["city_label"]), "city_label")
    return codes.select("city_label", "code")


def _split(rows: DataFrame) -> DataFrame:
    return materialize(hash_split(rows, HOLDOUT_FRACTION, SEED, KEY, name="split"))


def knn_city(spark: SparkSession, folder: str) -> DataFrame:
    """kNN (k = labels / 2) on standardised features of a 20% hold-out of labelled rows."""
    scaled = labelled(standard_scale(spark, folder))
    data = _split(scaled.withColumn("_ord", F.struct(*KEY)))
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    k = max(1, train.select("city_label").distinct().count() // 2)
    pred = knn_predict(train, test, FEATURES, k, "_ord", "_ord", "city_label")
    return test.join(pred, "_ord").select(*KEY, "city_label", F.col("predicted").alias("predicted_city"))


def _coded(train: DataFrame):
    codes = label_codes(train, "city_label")
    labels = [r["city_label"] for r in codes.orderBy("code").collect()]
    return codes, labels


def _rows(df: DataFrame, *more) -> DataFrame:
    """Station-years as the forests read them."""
    return df.select(*KEY, *more, F.xxhash64(*KEY).alias("row"), F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("x"))


def _to_grow(train: DataFrame, codes: DataFrame) -> DataFrame:
    """Labelled rows for growing forests. Each row is work for hundreds of trees, so even few rows go to all cores."""
    rows = _rows(train.join(F.broadcast(codes), "city_label"), "city_label", F.col("code").alias("y"))
    return materialize(rows.repartition(train.sparkSession.sparkContext.defaultParallelism))


def extra_trees_city(spark: SparkSession, folder: str, trees: int = FOREST_TREES) -> DataFrame:
    """Extra trees (200, bootstrap) on a 20% hold-out of labelled rows."""
    data = _split(labelled(complete_rows(spark, folder)))
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    codes, labels = _coded(train)
    train = _to_grow(train, codes)
    return forest_predictions(train, _rows(test, "city_label"), [*KEY, "city_label"], len(labels), trees, SEED, random_thresholds=True).select(
        *KEY, "city_label", decode(F.col("code"), labels).alias("predicted_city"))


def forest_out_of_bag(spark: SparkSession, folder: str, trees: int = FOREST_TREES) -> DataFrame:
    """Out-of-bag predictions of the city classifier's two forests for every labelled station-year, current or archived.

    Each row is judged by the trees whose sample lacks it, so no row has to be held out."""
    data = archived_and_current(spark, folder)
    codes, labels = _coded(data)
    rows = _to_grow(data, codes)
    out = []
    for seed, (name, random_thresholds) in enumerate((("random_forest", False), ("extra_trees", True)), SEED):
        found = forest_predictions(rows, rows, [*KEY, "city_label"], len(labels), trees, seed, random_thresholds, out_of_bag=True)
        out.append(found.select(
            F.lit(name).alias("model"), *KEY, "city_label", "trees_out", decode(F.col("code"), labels).alias("predicted_city")))
    return out[0].union(out[1])


def out_of_bag_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of rows with a vote that each model gets right: ``model``, ``n``, ``accuracy``."""
    return predictions.where("trees_out > 0").groupBy("model").agg(
        F.count("*").alias("n"), F.avg((F.col("predicted_city") == F.col("city_label")).cast("double")).alias("accuracy"))


def ensemble_predictions(rows: DataFrame, trees: int = FOREST_TREES) -> tuple[DataFrame, DataFrame]:
    """Fit the four models on the non-held-out labelled rows (features standardised with
    their parameters only) and return (hold-out predictions, unlabelled predictions), each
    ``station, year, city_label, predicted_city`` from a hard vote (lowest label on a tie)."""
    rows = rows.withColumn("_rid", F.xxhash64(*KEY)).withColumn("_ord", F.struct(*KEY))
    lab = _split(labelled(rows))
    train_raw = lab.where("split = 'train'")
    params = fit_standard(train_raw, FEATURES)
    scored = materialize(apply_standard(
        lab.unionByName(rows.where(F.col("city_label").isNull()).withColumn("split", F.lit("predict"))), params))
    train = scored.where("split = 'train'")
    targets = scored.where("split != 'train'")
    codes, labels = _coded(train)
    grown = _to_grow(train, codes)
    votes = []
    for seed, random_thresholds in enumerate((False, True), SEED):  # random forest, extra trees
        found = forest_predictions(grown, _rows(targets, "_rid"), ["_rid"], len(labels), trees, seed, random_thresholds)
        votes.append(found.select("_rid", decode(F.col("code"), labels).alias("predicted")))
    nb = fit_gaussian_nb(train, FEATURES, "city_label")
    votes.append(targets.select("_rid", nb.predict().alias("predicted")))
    k = max(1, len(labels) // 2)
    kp = knn_predict(train, targets, FEATURES, k, "_ord", "_ord", "city_label")
    votes.append(targets.select("_rid", "_ord").join(kp, "_ord").select("_rid", "predicted"))
    allv = votes[0]
    for v in votes[1:]:
        allv = allv.unionByName(v)
    final = majority_vote(allv, "_rid", "predicted", "predicted_city")
    out = targets.join(final, "_rid").select(*KEY, "city_label", "split", "predicted_city")
    out = materialize(out)
    return out.where("split = 'test'").drop("split"), out.where("split = 'predict'").drop("split")


def city_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted city of each unlabelled station-year by the hard-voting ensemble."""
    _, unlabelled = ensemble_predictions(complete_rows(spark, folder))
    return unlabelled.select(*KEY, "predicted_city")


def city_classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of the ensemble."""
    held, _ = ensemble_predictions(complete_rows(spark, folder))
    return held.agg(F.count("*").alias("n_holdout"),
                    F.avg((F.col("predicted_city") == F.col("city_label")).cast("double")).alias("accuracy"))


def scaled_projection(rows: DataFrame) -> DataFrame:
    """Two principal components of the min-max scaled features of ``rows``."""
    scaled = materialize(apply_minmax(rows, fit_minmax(rows, FEATURES)))
    return pca_columns(scaled, FEATURES, 2).select(*KEY, "city_label", "pc1", "pc2")


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Two principal components of the min-max scaled labelled features."""
    return scaled_projection(labelled(complete_rows(spark, folder)))


def archived_and_current(spark: SparkSession, folder: str) -> DataFrame:
    """Complete labelled station-years of the daily records and of the archive (``climate_years``);
    the daily records count where both have a station-year."""
    current = materialize(station_year_features(spark, folder).select(*KEY, "city_label", *FEATURES))
    archive = load(spark, folder, "climate_years", [*KEY, "city_label", *FEATURES])
    rows = current.unionByName(archive.join(current.select(*KEY), KEY, "left_anti"))
    return materialize(labelled(rows).dropna(subset=FEATURES))


def kmeans_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """k-means cluster of each labelled station-year on unscaled features."""
    return kmeans_labels(archived_and_current(spark, folder), FEATURES, k, SEED).select(*KEY, "city_label", "cluster")


def climate_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Station-years per (city, cluster): clusters of the unscaled features, alongside each
    cluster's mean position in the two-component projection of the scaled features."""
    rows = archived_and_current(spark, folder)
    clusters = kmeans_labels(rows, FEATURES, k, SEED).select(*KEY, "cluster")
    return scaled_projection(rows).join(clusters, KEY).groupBy("city_label", "cluster").agg(
        F.count("*").alias("n"), F.avg("pc1").alias("mean_pc1"), F.avg("pc2").alias("mean_pc2"))
