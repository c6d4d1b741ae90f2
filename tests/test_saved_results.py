"""Saved models and results reopen as they were; points and shoppers are made up for the tests."""

from __future__ import annotations

import pytest

from cartwheel.ml import training
from cartwheel.ml.classifiers import GaussianNaiveBayes, LinearSVM, Logistic, RandomForest, RbfSVM
from cartwheel.plans import jobs, segments

MODELS = [GaussianNaiveBayes(), Logistic(1.0, "multinomial"), Logistic(1.0, "ovr"), RandomForest(5, 4), LinearSVM(1.0), RbfSVM(1.0, components=32)]


def predictions(model, rows):
    return {r["customer_id"]: r["prediction"] for r in model.predict(rows).collect()}


def test_approximate_votes_agree_with_exact_ones(spark, sf001):
    data = training.prepare(jobs.customer_feature_table(spark, sf001))
    exact = {r["customer_id"]: r for r in training.knn_search(data).predictions.collect()}
    found = segments.approx_knn_classifier(spark, sf001).collect()
    right = lambda rows: sum(r["prediction"] == r["label"] for r in rows) / len(exact)
    assert {r["customer_id"] for r in found} == set(exact)
    assert sum(r["prediction"] == exact[r["customer_id"]]["prediction"] for r in found) >= 0.9 * len(exact)
    assert abs(right(found) - right(exact.values())) <= 0.02
