"""Forecasts: counted columns against SQL, no leak from the forecast window, and errors below simple rules."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from cartwheel.ml import forecasting
from cartwheel.plans import forecasts
from cartwheel.sources.runs import LatestRun
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck

TX = "transaction_id string, run_id int, customer_id long, purchase_time timestamp_ntz, total_price double, payment string"
LINES = "transaction_id string, run_id int, product_id long, product_price double, product_sale boolean, product_display boolean"
LAST = dt.datetime(2022, 6, 30, 12)


def made_up_run(spark, late_seed: int, days: int = 150) -> LatestRun:
    """Invented purchases of four products by 20 customers; only those of the last 28 dates depend on the seed."""
    transactions, lines = [], []
    for age in range(days):
        for k in range(6):
            rng = random.Random(f"{late_seed if age < 28 else 0}:{age}:{k}")
            key = f"{age}-{k}"
            transactions.append((key, 1, rng.randint(1, 20), LAST - dt.timedelta(days=age), rng.choice([None, 5.0, 20.0]), "card"))
            lines += [(key, 1, rng.choice([1, 2, 2, 3, 9]), 1.0, True, True) for _ in range(3)]
    transactions.append(("undated", 1, 1, None, 10.0, "card"))
    return LatestRun(spark.createDataFrame(transactions, TX), spark.createDataFrame(lines + [("undated", 1, 1, 1.0, True, True)], LINES), 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counted_columns_match_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    demand = forecasts.product_demand_forecast(spark, tables)
    assert_same_rows(demand.select("product_id", "actual_units"), duck(tables), forecasting.ACTUAL_UNITS_SQL)
    assert demand.where("forecast_units >= 0 and next_units >= 0 and next_units < 1e9").count() == demand.count()
    spend = forecasts.customer_spend_prediction(spark, tables)
    assert_same_rows(spend.select("customer_id", "actual_spent"), duck(tables), forecasting.ACTUAL_SPEND_SQL)
    assert spend.where("predicted_spent >= 0 and predicted_spent < 1e9").count() == spend.count()


def test_forecasts_beat_simple_means(spark, sf001):
    run = LatestRun(*(spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("store_transactions", "store_transaction_details")))
    first, last = forecasting.purchase_dates(run)
    rows = forecasts.product_demand_forecast(spark, sf001).agg(F.sum("actual_units"), F.sum("forecast_units")).first()
    dated = run.known_lines.join(run.transactions, "transaction_id").where(F.to_date("purchase_time") <= last - dt.timedelta(days=28))
    earlier = dated.agg(F.sum("occurrences")).first()[0] / ((last - first).days + 1 - 28)
    assert abs(rows[1] - rows[0]) < abs(28 * earlier - rows[0])

    spend = forecasts.customer_spend_prediction(spark, sf001).toPandas()
    before = forecasting.spending_examples(run, last).where("window = 0").agg(F.avg(F.col("last_spent") * F.col("usual"))).first()[0]
    error = lambda guess: (spend.actual_spent - guess).abs().mean()
    assert error(spend.predicted_spent) < error(before)


def test_the_forecast_window_changes_no_forecast(spark, tmp_path):
    catalog = spark.createDataFrame([(1,), (2,), (3,), (4,)], "product_id long")
    demand, spend = [], []
    for seed in (1, 2):
        run = made_up_run(spark, seed)
        demand.append({r["product_id"]: r for r in forecasting.product_demand_forecast(run, catalog).collect()})
        found = forecasting.customer_spend_prediction(run, f"{tmp_path}/{seed}", days=28)
        spend.append({r["customer_id"]: r for r in found.collect()})
    assert [demand[0][p]["actual_units"] for p in (1, 2, 3)] != [demand[1][p]["actual_units"] for p in (1, 2, 3)]
    assert all(demand[0][p]["forecast_units"] == demand[1][p]["forecast_units"] for p in demand[0])
    assert tuple(demand[0][4])[1:] == (0, 0.0, 0.0)
    assert sum(r["actual_spent"] for r in spend[0].values()) != sum(r["actual_spent"] for r in spend[1].values())
    assert {c: r["predicted_spent"] for c, r in spend[0].items()} == {c: r["predicted_spent"] for c, r in spend[1].items()}
    assert RandomForestRegressionModel.load(f"{tmp_path}/1").getNumTrees == 40


@pytest.mark.parametrize("days", [5, 28, 40])
def test_short_runs_have_forecasts(spark, tmp_path, days):
    catalog = spark.createDataFrame([(1,), (2,)], "product_id long")
    rows = forecasting.product_demand_forecast(made_up_run(spark, 1, days), catalog).collect()
    assert all(r["next_units"] > 0 and (r["forecast_units"] > 0) == (days > 28) for r in rows)
    spend = forecasting.customer_spend_prediction(made_up_run(spark, 1, days), f"{tmp_path}/model").collect()
    assert bool(spend) == (days > 30)


def test_steady_growth_is_carried_on():
    totals = np.array([130.0, 120.0, 110.0, 100.0])
    units = np.stack([totals * 0.25, totals * 0.75, np.zeros(4)])
    assert forecasting.coming_units(units, totals) == pytest.approx([35.0, 105.0, 0.0])


def test_a_run_without_dates(spark, tmp_path):
    run = made_up_run(spark, 1, 0)
    catalog = spark.createDataFrame([(1,)], "product_id long")
    assert [tuple(r) for r in forecasting.product_demand_forecast(run, catalog).collect()] == [(1, 0, 0.0, 0.0)]
    with pytest.raises(ValueError):
        forecasting.customer_spend_prediction(run, f"{tmp_path}/model")
