"""Reports whose rules show best on a few made-up rows."""

from __future__ import annotations

import math

import pytest
from cartwheel.operators.campaigns import campaign_effect
from cartwheel.plans import segments
from cartwheel.schemas import STORE_TRANSACTIONS
from cartwheel.sources.runs import LatestRun


def test_model_reports_add_up(spark, sf001):
    rows = segments.segment_model_report(spark, sf001, models=["gaussian_naive_bayes"]).collect()
    features = segments.features(segments.raw(spark, sf001))
    t = math.ceil(0.25 * features.count())
    assert sum(r["test_customers"] for r in rows) == sum(r["predicted_customers"] for r in rows) == t
    assert {r["label"] for r in rows} == {r[0] for r in features.select("buyer_habit_spend").distinct().collect()}


@pytest.mark.parametrize("arms", [["offer"] * 4, ["holdout", "offer", "offer", "offer"]])
def test_effects_need_a_control_and_several_shoppers(spark, arms):
    empty = spark.createDataFrame([], STORE_TRANSACTIONS)
    run = LatestRun(empty, empty, 1)
    rows = campaign_effect(run, spark.createDataFrame(list(enumerate(arms)), "customer_id long, arm string")).collect()
    found = {r["arm"]: (r["shoppers"], r["corrected_mean"], r["effect"], r["margin"]) for r in rows}
    assert found["offer"] == (arms.count("offer"), 0.0, 0.0 if "holdout" in arms else None, None)
