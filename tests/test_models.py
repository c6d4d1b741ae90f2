"""Classifier, clustering, sketch and streaming laws on rows built here or on the test tables.

The points, rings and blobs below are made up for the tests.
"""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.ml import clustering, training
from cartwheel.ml.classifiers import GaussianNaiveBayes, LinearSVM, Logistic, RandomForest
from cartwheel.operators import sketches
from cartwheel.sources.raw import RawTables
from cartwheel.sources.runs import LatestRun
from cartwheel.streaming import transactions as st
from tests.conftest import duck


def _frame(spark, xs, labels):
    return spark.createDataFrame(
        [(i, lab, [float(v) for v in x]) for i, (x, lab) in enumerate(zip(xs, labels))],
        "customer_id long, label string, x array<double>",
    )


def _blobs(n=120, seed=0):
    rng = np.random.default_rng(seed)
    centres = {"a": (0.0, 0.0), "b": (6.0, 0.0), "c": (0.0, 6.0)}
    xs, labels = [], []
    for i in range(n):
        lab = "abc"[i % 3]
        xs.append(rng.normal(centres[lab], 1.0))
        labels.append(lab)
    return xs, labels


def _rings(n=160, seed=0):
    rng = np.random.default_rng(seed)
    xs, labels = [], []
    for i in range(n):
        r = 1.0 if i % 2 == 0 else 3.0
        t = rng.uniform(0, 2 * math.pi)
        xs.append((r * math.cos(t) + rng.normal(0, 0.1), r * math.sin(t) + rng.normal(0, 0.1)))
        labels.append("inner" if i % 2 == 0 else "outer")
    return xs, labels


def test_grid_search_picks_best_mean_and_refits(spark):
    xs, labels = _blobs(150)
    rows = _frame(spark, xs, labels)
    train = rows.where(F.col("customer_id") < 120).withColumn("fold", (F.col("customer_id") % 5).cast("int"))
    data = training.SplitData(train.persist(), rows.where(F.col("customer_id") >= 120).persist(), ["a", "b", "c"])
    res = training.grid_search([GaussianNaiveBayes(), Logistic(0.1, "ovr")], data)
    assert 0.0 <= res.cv_accuracy <= 1.0 and res.test_accuracy > 0.9


def test_forests_keep_the_node_of_each_row_between_passes(spark):
    rows = _frame(spark, *_blobs(60))
    assert RandomForest(3, None).fit(rows, ["a", "b", "c"]).model.getCacheNodeIds()


def test_forest_search_fits_once_for_each_fold(spark, monkeypatch):
    fits = []
    fit = RandomForest.fit
    monkeypatch.setattr(RandomForest, "fit", lambda self, *a: fits.append((self.num_trees, self.max_depth)) or fit(self, *a))
    xs, labels = _blobs(150)
    rows = _frame(spark, xs, labels)
    train = rows.where(F.col("customer_id") < 120).withColumn("fold", (F.col("customer_id") % 5).cast("int"))
    data = training.SplitData(train.persist(), rows.where(F.col("customer_id") >= 120).persist(), ["a", "b", "c"])
    found = training.forest_search(data, [RandomForest(t, d) for t in (5, 10) for d in (None, 1, 3)])
    assert fits[:5] == [(10, 30)] * 5 and len(fits) == 6
    assert found.cv_accuracy > 0.9 and found.test_accuracy > 0.9


@pytest.mark.parametrize("c", [0.1, 10.0])
def test_linear_machines_reach_the_least_loss(spark, c):
    xs, labels = _blobs(150)
    rows = _frame(spark, np.array(xs) * 0.4, labels)
    own = np.array(labels) == "a"
    for model, loss in (
        (Logistic(c, "ovr"), lambda s: np.logaddexp(0, s) - own * s), (LinearSVM(c), lambda s: np.maximum(0, 1 - np.where(own, s, -s))),
    ):
        fit = model.fit(rows, ["a", "b", "c"])
        z = np.hstack([fit.inputs(np.array([r["x"] for r in rows.orderBy("customer_id").collect()])), np.ones((150, 1))])
        value = lambda w: c * loss(z @ w).sum() + (w[:-1] ** 2).sum() / 2
        w = fit.weights[0]
        near = [w + size * d for d in np.random.default_rng(1).normal(size=(300, 3)) for size in (0.01, 0.1, 1.0)]
        assert value(w) <= min(map(value, near)) * 1.003


def test_kmeans_law_on_planted_clusters(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(180):
        c = i % 6
        base = np.zeros(10)
        base[c] = 8.0
        rows.append((i, *[float(v) for v in base + rng.normal(0, 0.5, 10)]))
    cols = clustering.BEHAVIOUR_COLUMNS
    feats = spark.createDataFrame(rows, "customer_id long, " + ", ".join(f"{c} double" for c in cols))
    assignment, _ = clustering.kmeans_segments(feats, restarts=3)
    got = {r["customer_id"]: r["cluster"] for r in assignment.collect()}
    # Every planted group lands in one cluster of its own.
    groups = {}
    for i, cl in got.items():
        groups.setdefault(i % 6, set()).add(cl)
    assert all(len(v) == 1 for v in groups.values()) and len({next(iter(v)) for v in groups.values()}) == 6
    x = clustering.behaviour_vectors(feats).select("customer_id", "x").collect()
    vec = {r["customer_id"]: np.array(r["x"]) for r in x}
    centres = {c: np.mean([vec[i] for i, cl in got.items() if cl == c], axis=0) for c in set(got.values())}
    for i, cl in got.items():
        d = {c: ((vec[i] - m) ** 2).sum() for c, m in centres.items()}
        assert d[cl] <= min(d.values()) + 1e-9


def test_approx_quantiles_within_rank_error(spark, sf001):
    r = RawTables(spark, sf001)
    run = LatestRun(r.store_transactions, r.store_transaction_details)
    vals = np.sort(np.array([x[0] for x in run.transactions.where("total_price is not null").select("total_price").collect()]))
    n = len(vals)
    for row in sketches.approx_spend_quantiles(run).collect():
        lo = np.searchsorted(vals, row["value"], side="left") + 1
        hi = np.searchsorted(vals, row["value"], side="right")
        assert row["value"] in vals
        assert lo <= (row["p"] + 0.005) * n and hi >= (row["p"] - 0.005) * n


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    r = RawTables(spark, sf001)
    run = LatestRun(r.store_transactions, r.store_transaction_details)
    exact = {
        str(d): n
        for d, n in duck(sf001).sql(
            """SELECT CAST(purchase_time AS DATE), count(DISTINCT customer_id) FROM
               (SELECT transaction_id, any_value(customer_id) AS customer_id, any_value(purchase_time) AS purchase_time
                FROM store_transactions WHERE run_id = (SELECT max(run_id) FROM store_transaction_details)
                GROUP BY 1) WHERE purchase_time IS NOT NULL GROUP BY 1"""
        ).fetchall()
    }
    for row in sketches.approx_daily_distinct_customers(run).collect():
        want = exact[str(row["sale_date"])]
        assert abs(row["customers_estimate"] - want) <= 0.05 * want
        assert row["customers_estimate"] <= 1.05 * row["transactions"]


def test_stream_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    out = str(tmp_path / "out")
    table = f"read_parquet('{sf001}/store_transactions.parquet')"
    total = duckdb.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]
    half = total // 2
    duckdb.sql(f"COPY (SELECT * FROM {table} LIMIT {half}) TO '{src}/a_store_transactions.parquet' (FORMAT PARQUET)")
    first = st.run_transaction_dedup(st.stream_table(spark, str(src), "*store_transactions", _tx_schema()), out).count()
    # The second file repeats the last 50 rows of the first, as re-saved copies would.
    duckdb.sql(
        f"COPY (SELECT * FROM {table} LIMIT {total - half + 50} OFFSET {half - 50}) "
        f"TO '{src}/b_store_transactions.parquet' (FORMAT PARQUET)"
    )
    result = st.run_transaction_dedup(st.stream_table(spark, str(src), "*store_transactions", _tx_schema()), out)
    want = duckdb.sql(f"SELECT count(DISTINCT transaction_id) FROM {table}").fetchall()[0][0]
    assert 0 < first < want
    assert result.count() == want
    assert result.select("transaction_id").distinct().count() == want


def _tx_schema():
    from cartwheel.schemas import STORE_TRANSACTIONS

    return STORE_TRANSACTIONS


def test_kmeans_job_law_on_store_data(spark, sf001):
    from cartwheel.plans import jobs

    feats = jobs.features(jobs.raw(spark, sf001))
    assignment, _ = clustering.kmeans_segments(feats, restarts=2)
    got = {r["customer_id"]: r["cluster"] for r in assignment.collect()}
    assert 1 <= len(set(got.values())) <= 6 and set(got.values()) == set(range(len(set(got.values()))))
    vec = {r["customer_id"]: np.array(r["x"]) for r in clustering.behaviour_vectors(feats).select("customer_id", "x").collect()}
    centres = {c: np.mean([vec[i] for i, cl in got.items() if cl == c], axis=0) for c in set(got.values())}
    for i, cl in got.items():
        d = {c: ((vec[i] - m) ** 2).sum() for c, m in centres.items()}
        assert d[cl] <= min(d.values()) + 1e-9
