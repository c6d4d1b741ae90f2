"""Segment-model and clustering jobs over a folder of raw store tables.

Every job builds the feature table of the newest complete run, splits it
(stratified, 20% held out, five stratified folds on the training rows) and
tunes, refits and scores its model; fitted models are saved under a fresh
folder of the session's work area.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.ml import approximate, clustering, training
from cartwheel.ml.evaluation import recognition
from cartwheel.ml.matrix import LABEL_COLUMN, feature_matrix
from cartwheel.operators.features import customer_features
from cartwheel.plans.jobs import features, raw
from cartwheel.plans.results import ResultsFolder, results_folder
from cartwheel.session import new_workspace
from cartwheel.sources.snapshots import latest_features_scan, save_feature_snapshot, snapshot_table
from cartwheel.sources.store import store_load


def _search(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    data = training.prepare(features(raw(spark, tables_dir)))
    res = training.MODEL_SEARCHES[model](data)
    res.fitted.save(new_workspace(spark, "models") + "/" + model)
    return res.predictions


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _search(spark, tables_dir, "random_forest")


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _search(spark, tables_dir, "logistic_regression")


def knn_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _search(spark, tables_dir, "knn_classifier")


def gaussian_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _search(spark, tables_dir, "gaussian_naive_bayes")


def svm_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _search(spark, tables_dir, "svm_linear")


def svm_rbf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _search(spark, tables_dir, "svm_rbf")


def approx_knn_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour vote for inputs too large for exact search: tuned, fitted and scored with neighbours found by cell probing."""
    data = training.prepare(features(raw(spark, tables_dir)))
    return training.knn_search(data, find=approximate.approximate_neighbours).predictions


def _train_on_newest(results: ResultsFolder, models: list[str], test_share: float) -> list[training.SearchResult]:
    newest = latest_features_scan(results.spark, results.features_dir).drop("snapshot_id")
    found = training.train_models(training.prepare(newest, test_share), models)
    results.models.save(found)
    return found


def segment_model_training(
    spark: SparkSession, tables_dir: str, results_dir: str | None = None, models: list[str] = training.DEFAULT_MODELS, test_share: float = 0.2
) -> DataFrame:
    """Tune, refit, save and compare the segment models on the newest feature snapshot of ``results_dir``.

    A snapshot is saved first if the folder has none. By default the folder is a fresh one.
    """
    results = results_folder(spark, results_dir)
    if snapshot_table(spark, results.features_dir).latest_version() is None:
        save_feature_snapshot(features(raw(spark, tables_dir), persist=False), results.features_dir)
    return training.comparison_table(spark, _train_on_newest(results, models, test_share))


def segment_model_report(
    spark: SparkSession, tables_dir: str, test_share: float = 0.25, models: list[str] = training.DEFAULT_MODELS
) -> DataFrame:
    """How well each trained model recognises every segment among the held-out customers, which plain accuracy hides."""
    data = training.prepare(features(raw(spark, tables_dir)), test_share)
    found = [recognition(r.predictions, data.levels).select(F.lit(r.model).alias("model"), "*") for r in training.train_models(data, models)]
    return reduce(DataFrame.unionByName, found)


def segment_prediction(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """Score every customer of the newest snapshot with the saved model of best held-out accuracy.

    Models are trained first if ``results_dir`` isn't given.
    """
    results = _trained(spark, tables_dir, results_dir)
    name, model = results.models.load()
    newest = latest_features_scan(spark, results.features_dir).drop("snapshot_id")
    return model.predict(feature_matrix(newest)).select(
        "customer_id", "label", "prediction", F.lit(name).alias("model"), (F.col("prediction") == F.col("label")).alias("matches")
    )


def missing_segment_scoring(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """The likely segment of active customers whose recorded segment is incomplete, by the best saved model.

    The model is reopened from ``results_dir``, which an earlier ``segment_model_training`` filled; a folder without
    models is an error. If none is given, that training runs first. Customers who lack anything but their segment are left out.
    """
    results = _trained(spark, tables_dir, results_dir)
    name, model = results.models.load()
    r = raw(spark, tables_dir)
    tables = (r.shoppers, r.product_catalog, r.store_transactions, r.store_transaction_details, r.postal_codes)
    unlabelled = customer_features(*tables, keep_incomplete=True).where("buyer_habit is null or buyer_spending is null")
    halves = ["buyer_habit", "buyer_spending"]
    unlabelled = unlabelled.na.drop("any", subset=[c for c in unlabelled.columns if c not in (*halves, LABEL_COLUMN)]).persist()
    scored = model.predict(feature_matrix(unlabelled)).select("customer_id", "prediction")
    return unlabelled.join(scored, "customer_id").select("customer_id", *halves, "prediction", F.lit(name).alias("model"))


def _trained(spark: SparkSession, tables_dir: str, results_dir: str | None) -> ResultsFolder:
    results = results_folder(spark, results_dir)
    if results_dir is None:
        segment_model_training(spark, tables_dir, results.path)
    return results


def segmentation_run(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """Store load, then a feature snapshot from the loaded store, then model training on that snapshot, all in one folder."""
    results = results_folder(spark, results_dir)
    store_load(raw(spark, tables_dir), results.store.path)
    save_feature_snapshot(features(results.store.as_raw(), persist=False), results.features_dir)
    return segment_model_training(spark, tables_dir, results.path)


def kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    assignment, _ = clustering.kmeans_segments(
        features(raw(spark, tables_dir)), save_path=new_workspace(spark, "models") + "/kmeans"
    )
    return assignment.select("customer_id", "cluster")


def hierarchical_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = clustering.hierarchical_segments(
        features(raw(spark, tables_dir)), save_path=new_workspace(spark, "models") + "/bisecting"
    )
    return out


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = features(raw(spark, tables_dir))
    assignment, _ = clustering.kmeans_segments(feats, save_path=new_workspace(spark, "models") + "/kmeans")
    return clustering.cluster_profile(assignment, feats)
