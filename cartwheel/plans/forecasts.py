"""Forecasting jobs over a folder of raw store tables: demand for products and spend of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.ml import forecasting
from cartwheel.plans.jobs import latest_run, raw
from cartwheel.session import new_workspace


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units each product will sell in the next four weeks, with the same forecast checked on the last four."""
    r = raw(spark, tables_dir)
    return forecasting.product_demand_forecast(latest_run(r), r.product_catalog)


def customer_spend_prediction(spark: SparkSession, tables_dir: str, save_path: str | None = None) -> DataFrame:
    """What each customer spends in 30 days, predicted from earlier purchases and scored on the last 30 days of the run.

    The model is saved under ``save_path``, by default a fresh folder of the work area.
    """
    path = save_path or new_workspace(spark, "models") + "/customer_spend"
    return forecasting.customer_spend_prediction(latest_run(raw(spark, tables_dir)), path)
