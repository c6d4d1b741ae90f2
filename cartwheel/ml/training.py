"""Model search and comparison for customer segments.

The feature rows are split once (stratified, 20% held out) and the training
rows are cut once into five stratified folds; every model is tuned on those
same folds by mean fold accuracy (the first best candidate wins ties), refit
on all training rows and scored on the held-out rows. Fits of different
(candidate, fold) pairs run as concurrent Spark jobs.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.ml.classifiers import (
    GaussianNaiveBayes,
    LinearSVM,
    Logistic,
    RandomForest,
    RbfSVM,
    fit_linear,
    fit_scaler,
    write_json,
)
from cartwheel.ml.evaluation import accuracy
from cartwheel.ml.forests import forest_accuracies
from cartwheel.ml.matrix import feature_matrix, label_levels, saved_rows
from cartwheel.ml.neighbours import nearest_neighbours, vote
from cartwheel.operators.sampling import stratified_folds, stratified_split
from cartwheel.session import new_workspace

FOLDS = 5
SEARCH_PARALLELISM = 8


def forest_grid() -> list:
    return [RandomForest(t, d) for t in (50, 100, 200) for d in (None, 5, 10, 20)]


def logistic_grid() -> list:
    return [Logistic(c, form) for c in (0.1, 1.0, 10.0) for form in ("ovr", "multinomial")]


def linear_svm_grid() -> list:
    return [LinearSVM(c) for c in (0.1, 1.0, 10.0)]


def rbf_svm_grid() -> list:
    return [RbfSVM(c) for c in (0.1, 1.0, 10.0)]


KNN_GRID = [(k, w) for k in (3, 5, 7) for w in ("uniform", "distance")]


@dataclass
class SplitData:
    """Training rows with their fold, held-out rows and the label levels."""

    train: DataFrame
    test: DataFrame
    levels: list[str]
    extra: dict = field(default_factory=dict)


def prepare(features: DataFrame, test_share: float = 0.2) -> SplitData:
    """Feature matrix, the stratified split with ``test_share`` held out and five stratified folds, kept for reuse."""
    matrix = feature_matrix(features)
    split = stratified_split(features, test_size=test_share).select("customer_id", "is_test")
    rows = matrix.join(split, "customer_id")
    train = rows.where(~F.col("is_test")).drop("is_test")
    folds = stratified_folds(train.select("customer_id", "label"), folds=FOLDS).select("customer_id", "fold")
    folder = new_workspace(features.sparkSession, "split")
    train = saved_rows(train.join(folds, "customer_id"), folder + "/train")
    test = saved_rows(rows.where(F.col("is_test")).drop("is_test"), folder + "/test")
    return SplitData(train, test, label_levels(train.select("label").union(test.select("label"))))


@dataclass
class SearchResult:
    model: str
    best_params: str
    cv_accuracy: float
    test_accuracy: float
    fitted: object
    predictions: DataFrame


def _fold_accuracy(candidate, data: SplitData, fold: int) -> float:
    fit_rows = data.train.where(F.col("fold") != fold)
    held = data.train.where(F.col("fold") == fold)
    return accuracy(candidate.fit(fit_rows, data.levels).predict(held))


def search_parallelism(spark: SparkSession) -> int:
    """Concurrent fits: :data:`SEARCH_PARALLELISM`, fewer when the driver has under 8 GB of heap."""
    text = spark.conf.get("spark.driver.memory", "1g").strip().lower()
    units = {"k": 1 / 2**20, "m": 1 / 1024, "g": 1.0, "t": 1024.0}
    try:
        gb = float(text[:-1]) * units[text[-1]] if text[-1] in units else float(text) / 2**30
    except ValueError:
        gb = 1.0
    return max(1, min(SEARCH_PARALLELISM, int(gb)))


def grid_search(candidates: list, data: SplitData, parallelism: int | None = None) -> SearchResult:
    """Tune over ``candidates`` by mean fold accuracy, refit the best on all training rows, score the test rows."""
    parallelism = parallelism or search_parallelism(data.train.sparkSession)
    jobs = [(i, f) for i in range(len(candidates)) for f in range(FOLDS)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(lambda job: _fold_accuracy(candidates[job[0]], data, job[1]), jobs))
    return _refit_best(candidates, [sum(scores[i * FOLDS : (i + 1) * FOLDS]) / FOLDS for i in range(len(candidates))], data)


def linear_search(candidates: list, data: SplitData) -> SearchResult:
    """As :func:`grid_search`, for linear machines: those of all candidates are fitted together, for each fold and on all rows."""
    fits = fit_linear(candidates, data.train, data.levels, [*range(FOLDS), None])
    jobs = [(own[fold], fold) for own in fits for fold in range(FOLDS)]
    with ThreadPoolExecutor(max_workers=search_parallelism(data.train.sparkSession)) as pool:
        scores = list(pool.map(lambda job: accuracy(job[0].predict(data.train.where(F.col("fold") == job[1]))), jobs))
    return _refit_best(candidates, [sum(scores[i * FOLDS : (i + 1) * FOLDS]) / FOLDS for i in range(len(candidates))], data, [own[-1] for own in fits])


def forest_search(data: SplitData, candidates: list[RandomForest] | None = None) -> SearchResult:
    """As :func:`grid_search`, for forests: one fit for each fold gives the accuracy of every candidate."""
    candidates = candidates or forest_grid()

    def fold_accuracies(fold: int) -> list[float]:
        held = F.col("fold") == fold
        return forest_accuracies(candidates, data.train.where(~held), data.train.where(held), data.levels)

    with ThreadPoolExecutor(max_workers=min(FOLDS, search_parallelism(data.train.sparkSession))) as pool:
        scores = list(pool.map(fold_accuracies, range(FOLDS)))
    return _refit_best(candidates, [sum(own) / FOLDS for own in zip(*scores)], data)


def _refit_best(candidates: list, means: list[float], data: SplitData, refits: list | None = None) -> SearchResult:
    best = max(range(len(candidates)), key=lambda i: (means[i], -i))
    fitted = refits[best] if refits else candidates[best].fit(data.train, data.levels)
    predictions = fitted.predict(data.test).select("customer_id", "label", "prediction")
    return SearchResult(
        candidates[best].name, candidates[best].params(), means[best], accuracy(predictions), fitted, predictions
    )


# ---------------------------------------------------------------- nearest neighbours


class KnnFit:
    """Training rows (scaled with their own statistics) plus the chosen k and weighting.

    ``find`` searches the neighbours: :func:`nearest_neighbours`, or an approximate search of the same form.
    """

    def __init__(self, reference: DataFrame, scaler, k: int, weighting: str, find=nearest_neighbours):
        self.reference = reference
        self.scaler = scaler
        self.k = k
        self.weighting = weighting
        self.find = find

    def predict(self, df: DataFrame) -> DataFrame:
        q = self.scaler.transform(df).select(F.lit(0).cast("long").alias("part"), F.col("customer_id").alias("qid"), "x")
        nb = self.find(q, self.reference, self.k)
        pred = vote(nb, self.k, self.weighting).select(F.col("qid").alias("customer_id"), "prediction")
        return df.drop("prediction").join(pred, "customer_id")

    def save(self, path: str) -> None:
        self.reference.write.mode("errorifexists").parquet(path + "/reference")
        meta = {"kind": "KnnFit", "k": self.k, "weighting": self.weighting, "scaler": json.loads(self.scaler.to_json())}
        write_json(path + "/meta", meta)


def knn_reference(rows: DataFrame, scaler, part: int = 0) -> DataFrame:
    return scaler.transform(rows).select(
        F.lit(part).cast("long").alias("part"), F.col("customer_id").alias("tid"), "label", "x"
    )


def knn_search(data: SplitData, grid: list = KNN_GRID, find=nearest_neighbours) -> SearchResult:
    """Seven neighbours per validation row and fold, found once; all six candidates vote from them.

    ``find`` is :func:`nearest_neighbours` or an approximate search of the same form.
    """
    k_max = max(k for k, _ in grid)
    queries, refs = None, None
    for f in range(FOLDS):
        fit_rows = data.train.where(F.col("fold") != f)
        scaler = fit_scaler(fit_rows)
        q = scaler.transform(data.train.where(F.col("fold") == f)).select(
            F.lit(f).cast("long").alias("part"), F.col("customer_id").alias("qid"), "x"
        )
        r = knn_reference(fit_rows, scaler, f)
        queries = q if queries is None else queries.unionByName(q)
        refs = r if refs is None else refs.unionByName(r)
    # Six votes read the neighbours; from files, their plans don't repeat the search.
    path = new_workspace(data.train.sparkSession, "neighbours")
    find(queries, refs, k_max).write.parquet(path)
    nb = data.train.sparkSession.read.parquet(path)
    truth = data.train.select(F.col("fold").cast("long").alias("part"), F.col("customer_id").alias("qid"), "label")
    votes = None
    for i, (k, w) in enumerate(grid):
        v = vote(nb, k, w).withColumn("candidate", F.lit(i))
        votes = v if votes is None else votes.unionByName(v)
    per_fold = (
        votes.join(truth, ["part", "qid"])
        .groupBy("candidate", "part")
        .agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"))
        .collect()
    )
    accs = {(r["candidate"], r["part"]): r["acc"] for r in per_fold}
    means = [sum(accs.get((i, f), 0.0) for f in range(FOLDS)) / FOLDS for i in range(len(grid))]
    best = max(range(len(grid)), key=lambda i: (means[i], -i))
    k, w = grid[best]
    scaler = fit_scaler(data.train)
    fitted = KnnFit(knn_reference(data.train, scaler).persist(StorageLevel.MEMORY_AND_DISK), scaler, k, w, find)
    predictions = fitted.predict(data.test).select("customer_id", "label", "prediction")
    return SearchResult(
        "knn_classifier", json.dumps({"k": k, "weights": w}), means[best], accuracy(predictions), fitted, predictions
    )


# ---------------------------------------------------------------- comparison


def naive_bayes_search(data: SplitData) -> SearchResult:
    return grid_search([GaussianNaiveBayes()], data)


MODEL_SEARCHES = {
    "random_forest": forest_search,
    "logistic_regression": lambda d: linear_search(logistic_grid(), d),
    "knn_classifier": knn_search,
    "gaussian_naive_bayes": naive_bayes_search,
    "svm_linear": lambda d: linear_search(linear_svm_grid(), d),
    "svm_rbf": lambda d: linear_search(rbf_svm_grid(), d),
}

DEFAULT_MODELS = ["random_forest", "logistic_regression", "knn_classifier", "gaussian_naive_bayes"]

COMPARISON_SCHEMA = (
    T.StructType()
    .add("model", T.StringType())
    .add("best_params", T.StringType())
    .add("cv_accuracy", T.DoubleType())
    .add("test_accuracy", T.DoubleType())
)


def train_models(data: SplitData, models: list[str] = DEFAULT_MODELS) -> list[SearchResult]:
    """Run each model's search on the same split and folds."""
    return [MODEL_SEARCHES[name](data) for name in models]


def comparison_table(spark: SparkSession, results: list[SearchResult]) -> DataFrame:
    rows = [(r.model, r.best_params, float(r.cv_accuracy), float(r.test_accuracy)) for r in results]
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


def best_result(results: list[SearchResult]) -> SearchResult:
    """Highest test accuracy, ties by model name."""
    return sorted(results, key=lambda r: (-r.test_accuracy, r.model))[0]
