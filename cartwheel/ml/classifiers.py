"""Segment classifiers with a common fit / predict / save interface.

Inputs are the ``x`` arrays of :mod:`cartwheel.ml.matrix`. Standardisation,
where a model needs it, is fitted on the rows the model is fitted on, so
cross-validation never leaks statistics of held-out rows. Forests are MLlib
estimators; logistic models and linear support-vector machines are fitted
together by :mod:`cartwheel.ml.linear`; Gaussian naive Bayes is a closed-form
aggregation; the radial-basis machine maps its inputs through random Fourier
features and then fits the linear machine.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.ml.linear import Machine, fit_machines
from cartwheel.ml.matrix import index_label, label_index

# Spark's deepest tree; "unlimited" depth maps to it.
MAX_TREE_DEPTH = 30

# Rows of one task while a forest grows, and the most tasks that rows are spread to for it. Each task sends the counts of
# all nodes that are being split, so more tasks than that cost more than they save.
FOREST_ROWS_PER_TASK = 3_000
FOREST_TASKS = 12


class FittedScaler:
    """Per-input mean and population standard deviation; a constant input maps to 0."""

    def __init__(self, mean: list[float], std: list[float | None]):
        self.mean = mean
        self.std = [s if s and s > 0 else 1.0 for s in std]
        self.constant = [not (s and s > 0) for s in std]

    def expr(self, col: str = "x") -> Column:
        mean = F.array(*[F.lit(float(m)) for m in self.mean])
        std = F.array(*[F.lit(float(s)) for s in self.std])
        const = F.array(*[F.lit(c) for c in self.constant])
        return F.transform(
            F.col(col),
            lambda v, i: F.when(F.element_at(const, i + 1), F.lit(0.0)).otherwise(
                (v - F.element_at(mean, i + 1)) / F.element_at(std, i + 1)
            ),
        )

    def transform(self, df: DataFrame, col: str = "x") -> DataFrame:
        return df.withColumn(col, self.expr(col))

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """As :meth:`expr`, for a matrix of inputs."""
        return np.where(self.constant, 0.0, (x - np.array(self.mean)) / np.array(self.std))

    def to_json(self) -> str:
        return json.dumps({"mean": self.mean, "std": self.std, "constant": self.constant})

    @classmethod
    def from_dict(cls, saved: dict) -> FittedScaler:
        """The scaler that ``to_json`` described."""
        return cls(saved["mean"], [None if c else s for s, c in zip(saved["std"], saved["constant"])])


def fit_scaler(df: DataFrame, col: str = "x") -> FittedScaler:
    """Mean and population standard deviation of each array position.

    The arrays are exploded to (position, value) pairs and grouped by
    position, so the aggregation stays small however wide the input.
    """
    stats = (
        df.select(F.posexplode(col).alias("pos", "v"))
        .groupBy("pos")
        .agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"))
        .collect()
    )
    stats = sorted(stats, key=lambda r: r["pos"])
    return FittedScaler([r["m"] for r in stats], [r["s"] for r in stats])


def _vectorised(df: DataFrame, levels: list[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector("x")).withColumn("label_index", label_index(levels))


def present_levels(train: DataFrame, levels: list[str]) -> list[str]:
    """The levels that occur in ``train``; a fold may lack one, and no machine can be fitted for it."""
    found = {r["label"] for r in train.select("label").distinct().collect()}
    return [level for level in levels if level in found]


class _SparkModelFit:
    """A fitted MLlib model behind the common interface."""

    def __init__(
        self, model, levels: list[str], scaler: FittedScaler | None, kernel: FourierFeatures | None = None, note: str = ""
    ):
        self.model = model
        self.levels = levels
        self.scaler = scaler
        self.kernel = kernel
        self.note = note

    def _prepare(self, df: DataFrame) -> DataFrame:
        if self.scaler is not None:
            df = self.scaler.transform(df)
        if self.kernel is not None:
            df = self.kernel.transform(df)
        return _vectorised(df, self.levels)

    def predict(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(self._prepare(df))
        return out.withColumn("prediction", index_label(self.levels, "prediction")).drop(
            "features", "label_index", "rawPrediction", "probability"
        )

    def save(self, path: str) -> None:
        self.model.write().save(path + "/model")
        meta = {
            "kind": type(self.model).__name__,
            "levels": self.levels,
            "scaler": None if self.scaler is None else json.loads(self.scaler.to_json()),
            "kernel": None if self.kernel is None else self.kernel.to_dict(),
            "note": self.note,
        }
        write_json(path + "/meta", meta)


def write_json(path: str, obj: dict) -> None:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(obj),)], "meta string").coalesce(1).write.mode("errorifexists").text(path)


class RandomForest:
    name = "random_forest"

    def __init__(self, num_trees: int, max_depth: int | None, seed: int = 42):
        self.num_trees = num_trees
        self.max_depth = max_depth
        self.seed = seed

    def params(self) -> str:
        depth = "unlimited" if self.max_depth is None else self.max_depth
        return json.dumps({"num_trees": self.num_trees, "max_depth": depth})

    def fit(self, train: DataFrame, levels: list[str]) -> _SparkModelFit:
        # Deep trees need many passes; with node ids kept, none of them walks every row down its trees again.
        est = RandomForestClassifier(
            cacheNodeIds=True, labelCol="label_index", featuresCol="features", numTrees=self.num_trees,
            maxDepth=MAX_TREE_DEPTH if self.max_depth is None else self.max_depth,
            featureSubsetStrategy="sqrt", seed=self.seed, predictionCol="prediction",
        )
        return _SparkModelFit(est.fit(_vectorised(_spread(train), levels)), levels, None)


def _spread(train: DataFrame) -> DataFrame:
    """``train`` in enough partitions to grow a forest: every row passes through all trees once for each level."""
    parts = min(FOREST_TASKS, -(-train.count() // FOREST_ROWS_PER_TASK))
    return train.repartition(parts) if parts > train.rdd.getNumPartitions() else train


class Inputs:
    """What linear machines see of a matrix of inputs: standardised values, or their kernel features."""

    def __init__(self, scaler: FittedScaler, kernel: FourierFeatures | None = None):
        self.scaler = scaler
        self.kernel = kernel

    def __call__(self, x: np.ndarray) -> np.ndarray:
        x = self.scaler.scaled(x)
        return x if self.kernel is None else self.kernel.features(x)


class LinearFit:
    """Linear machines, one for each level; the highest score wins, the first level on ties."""

    def __init__(self, levels: list[str], inputs: Inputs, weights: np.ndarray, note: str = ""):
        self.levels = levels
        self.inputs = inputs
        self.weights = weights
        self.note = note

    def predict(self, df: DataFrame) -> DataFrame:
        levels, inputs, weights = np.array(self.levels, dtype=object), self.inputs, self.weights

        @F.pandas_udf(T.StringType())
        def best(x: pd.Series) -> pd.Series:
            if x.empty:
                return pd.Series([], dtype=object)
            scores = inputs(np.stack(x.to_numpy())) @ weights[:, :-1].T + weights[:, -1]
            return pd.Series(levels[scores.argmax(axis=1)])

        return df.withColumn("prediction", best("x")).drop("features")

    def save(self, path: str) -> None:
        kernel = self.inputs.kernel
        meta = {
            "kind": "LinearFit",
            "levels": self.levels,
            "scaler": json.loads(self.inputs.scaler.to_json()),
            "kernel": None if kernel is None else kernel.to_dict(),
            "note": self.note,
            "machines": self.weights.tolist(),
        }
        write_json(path + "/meta", meta)


class _Linear:
    """A candidate made of linear machines, which :func:`fit_linear` fits together with others."""

    one_for_each_level = True
    hinge = False
    tolerance = 1e-6

    def kernel(self, scaler: FittedScaler) -> FourierFeatures | None:
        return None

    def note(self, inputs: Inputs) -> str:
        return ""

    def fit(self, train: DataFrame, levels: list[str]) -> LinearFit:
        return fit_linear([self], train, levels)[0][0]


def fit_linear(candidates: list[_Linear], train: DataFrame, levels: list[str], folds: list[int | None] = [None]) -> list[list[LinearFit]]:
    """Each candidate fitted on the rows outside each of ``folds`` (None: on all rows), all at the same time."""
    prepare, machines, plans = [], [], []
    for fold in folds:
        rows = train if fold is None else train.where(F.col("fold") != fold)
        scaler, present = fit_scaler(rows), present_levels(rows, levels)
        indexes = [levels.index(level) for level in present]
        for candidate in candidates:
            inputs = Inputs(scaler, candidate.kernel(scaler))
            if inputs.kernel is None and prepare and prepare[-1].scaler is scaler and prepare[-1].kernel is None:
                inputs = prepare[-1]
            else:
                prepare.append(inputs)
            own = [[i] for i in indexes] if candidate.one_for_each_level else [indexes]
            plans.append((candidate, present, inputs, len(machines), len(machines) + len(own)))
            machines += [Machine(candidate.c, labels, len(prepare) - 1, fold, candidate.hinge, candidate.tolerance) for labels in own]
    fold = F.col("fold") if "fold" in train.columns else F.lit(0)
    weights = fit_machines(train.select(label_index(levels).cast("int").alias("y"), fold.alias("fold"), "x"), prepare, machines)
    fits = [LinearFit(present, inputs, np.concatenate(weights[a:b]), c.note(inputs)) for c, present, inputs, a, b in plans]
    return [fits[i :: len(candidates)] for i in range(len(candidates))]


class Logistic(_Linear):
    """L2 logistic regression with inverse strength C, one model for each level or one for all (``multinomial``)."""

    name = "logistic_regression"

    def __init__(self, c: float, form: str):
        self.c = c
        self.form = form
        self.one_for_each_level = form != "multinomial"

    def params(self) -> str:
        return json.dumps({"C": self.c, "form": self.form})


class LinearSVM(_Linear):
    """One-against-rest linear hinge-loss machines with inverse strength C."""

    name = "svm_linear"
    hinge = True
    tolerance = 1e-4

    def __init__(self, c: float):
        self.c = c

    def params(self) -> str:
        return json.dumps({"C": self.c})


class FourierFeatures:
    """Random Fourier features approximating exp(-gamma |x - y|^2) (Rahimi and Recht, 2007).

    z(x) = sqrt(2 / D) cos(W x + b), with W ~ N(0, 2 gamma) and b ~ U(0, 2 pi);
    the map is one matrix product for each batch of rows.
    """

    def __init__(self, width: int, gamma: float, components: int = 256, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.gamma = gamma
        self.w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, width))
        self.b = rng.uniform(0.0, 2.0 * math.pi, size=components)
        self.scale = math.sqrt(2.0 / components)

    def to_dict(self) -> dict:
        return {"gamma": self.gamma, "weights": self.w.tolist(), "offsets": self.b.tolist()}

    @classmethod
    def from_dict(cls, saved: dict) -> FourierFeatures:
        """The very projection that ``to_dict`` described, not a new draw."""
        found = cls(0, saved["gamma"], len(saved["offsets"]))
        found.w, found.b = np.array(saved["weights"]), np.array(saved["offsets"])
        return found

    def features(self, x: np.ndarray) -> np.ndarray:
        return self.scale * np.cos(x @ self.w.T + self.b)

    def transform(self, df: DataFrame, col: str = "x") -> DataFrame:
        features = self.features

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def fourier(x: pd.Series) -> pd.Series:
            return pd.Series(list(features(np.stack(x.to_numpy()))) if len(x) else [])

        return df.withColumn(col, fourier(F.col(col)))


class RbfSVM(LinearSVM):
    """Radial-basis machine: Fourier features with gamma = 1 / (d var(X)), then linear machines."""

    name = "svm_rbf"

    def __init__(self, c: float, components: int = 128, seed: int = 42):
        super().__init__(c)
        self.components = components
        self.seed = seed

    def params(self) -> str:
        return json.dumps({"C": self.c, "kernel": "rbf", "approximation": f"random Fourier features, D={self.components}"})

    def kernel(self, scaler: FittedScaler) -> FourierFeatures:
        # Standardised inputs have variance 1, constant ones 0.
        varied = len(scaler.mean) - sum(scaler.constant)
        return FourierFeatures(len(scaler.mean), 1.0 / max(varied, 1), self.components, self.seed)

    def note(self, inputs: Inputs) -> str:
        return f"kernel approximated by {self.components} random Fourier features, gamma={inputs.kernel.gamma:.6g}"


class NaiveBayesFit:
    """Gaussian naive Bayes from per-label means and variances, predicted by a column expression."""

    def __init__(self, levels, priors, means, variances):
        self.levels = levels
        self.priors = priors
        self.means = means
        self.variances = variances

    def scores(self, x: Column) -> list[Column]:
        out = []
        for lv in self.levels:
            s = F.lit(math.log(self.priors[lv]))
            for j, (m, v) in enumerate(zip(self.means[lv], self.variances[lv])):
                s = s + F.lit(-0.5 * math.log(2.0 * math.pi * v)) - (x[j] - F.lit(m)) * (x[j] - F.lit(m)) / F.lit(2.0 * v)
            out.append(s)
        return out

    def predict(self, df: DataFrame) -> DataFrame:
        scores = self.scores(F.col("x"))
        best = F.greatest(*scores) if len(scores) > 1 else scores[0]
        pick = F.lit(None).cast("string")
        for lv, s in reversed(list(zip(self.levels, scores))):
            pick = F.when(s == F.col("_best"), F.lit(lv)).otherwise(pick)
        return df.withColumn("_best", best).withColumn("prediction", pick).drop("_best")

    def save(self, path: str) -> None:
        write_json(path + "/meta", {"kind": "NaiveBayesFit", "levels": self.levels, "priors": self.priors, "means": self.means, "variances": self.variances})


class GaussianNaiveBayes:
    """Priors are label shares; variances get 1e-9 times the largest input variance added."""

    name = "gaussian_naive_bayes"

    def __init__(self, var_smoothing: float = 1e-9):
        self.var_smoothing = var_smoothing

    def params(self) -> str:
        return json.dumps({"var_smoothing": self.var_smoothing})

    def fit(self, train: DataFrame, levels: list[str]) -> NaiveBayesFit:
        cells = train.select("label", F.posexplode("x").alias("pos", "v"))
        overall = cells.groupBy("pos").agg(F.var_pop("v").alias("var")).collect()
        eps = self.var_smoothing * max((r["var"] or 0.0) for r in overall)
        width = len(overall)
        stats = cells.groupBy("label", "pos").agg(
            F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"), F.var_pop("v").alias("var")
        ).collect()
        by_label: dict[str, dict[int, object]] = {}
        for r in stats:
            by_label.setdefault(r["label"], {})[r["pos"]] = r
        present = [lv for lv in levels if lv in by_label]
        counts = {lv: by_label[lv][0]["n"] for lv in present}
        n = sum(counts.values())
        priors = {lv: counts[lv] / n for lv in present}
        means = {lv: [by_label[lv][j]["m"] for j in range(width)] for lv in present}
        variances = {}
        for lv in present:
            vs = [(by_label[lv][j]["var"] or 0.0) + eps for j in range(width)]
            variances[lv] = [v if v > 0 else 1e-300 for v in vs]
        return NaiveBayesFit(present, priors, means, variances)
