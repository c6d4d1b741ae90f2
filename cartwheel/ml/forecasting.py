"""Forecasts from past sales: units per product, and what each customer will spend.

Both cut the run into windows of equal length, counted back from its last
purchase date, so that the window to forecast and the earlier ones to learn from
cover the same number of days.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.ml.matrix import ROWS_PER_PARTITION
from cartwheel.session import broadcast_if_small
from cartwheel.sources.runs import LATEST_RUN_CTES_SQL, LatestRun

DEMAND_DAYS = 28
# Share of its weight that a window keeps when it gets one window older. Each product uses the one that served it best.
FADING = (0.5, 0.8, 1.0)
# Windows that the trend of all sales is taken from, and that the fading is chosen on.
TREND_WINDOWS = 3
TRIAL_WINDOWS = 3

SPEND_DAYS = 30
# Earlier windows whose outcome the spending model learns from.
LEARNED_WINDOWS = 12


def purchase_dates(run: LatestRun) -> tuple[dt.date, dt.date] | None:
    """First and last purchase date of the run, or None when no purchase is dated."""
    day = F.to_date("purchase_time")
    row = run.raw_transactions.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    return None if row["last"] is None else (row["first"], row["last"])


def window_number(last: dt.date, days: int) -> Column:
    """0 for the purchases of the ``days`` dates that end with ``last``, 1 for those before, and so on."""
    return F.floor(F.date_diff(F.lit(last), F.to_date("purchase_time")) / days).cast("int")


# ---------------------------------------------------------------- units per product


def coming_total(totals: np.ndarray) -> float:
    """Units of all products in the next window, from those of earlier ones, newest first: the last plus the recent trend."""
    if len(totals) < 2:
        return float(totals.sum())
    steps = min(TREND_WINDOWS, len(totals) - 1)
    return max(0.0, float(totals[0] + (totals[0] - totals[steps]) / steps))


def coming_units(units: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Forecast of each product's next window.

    ``units`` has a row per product and a column per earlier window, newest
    first; ``totals`` are the units of all products. A product's share of the total
    is an average over its windows in which older ones fade. How fast is chosen
    for each product by the squared error of forecasting its latest windows.
    """

    def forecast(skip: int, fading: float) -> np.ndarray:
        weights = fading ** np.arange(len(totals) - skip)
        return units[:, skip:] @ weights / max(totals[skip:] @ weights, 1.0) * coming_total(totals[skip:])

    trials = range(1, min(TRIAL_WINDOWS, len(totals) - 1) + 1)
    errors = [sum(((forecast(t, f) - units[:, t - 1]) ** 2 for t in trials), np.zeros(len(units))) for f in FADING]
    return np.choose(np.argmin(errors, axis=0), [forecast(0, f) for f in FADING])


def product_demand_forecast(run: LatestRun, catalog: DataFrame, days: int = DEMAND_DAYS) -> DataFrame:
    """Units that each catalogue product sells in the next ``days`` dates, and the same forecast checked on the last ones.

    Returns ``product_id``, ``actual_units`` of the last ``days`` dates of the run,
    ``forecast_units`` for them made from earlier dates alone, and ``next_units``
    for the dates after the run, made from all dates. Lines without a date are
    left out. Only the totals per window reach the Spark driver.
    """
    dates = purchase_dates(run)
    if dates is None:
        none = F.lit(0.0)
        return catalog.select("product_id", F.lit(0).cast("long").alias("actual_units"), none.alias("forecast_units"), none.alias("next_units"))
    first, last = dates
    span = (last - first).days + 1
    # The oldest window is used only if it is whole, or the only one before the last.
    windows = max(span // days, min(2, -(-span // days)))
    scale = np.ones(windows)
    scale[-1] = days / min(days, span - days * (windows - 1))

    dated = run.transactions.where("purchase_time is not null").select("transaction_id", window_number(last, days).alias("window"))
    known = broadcast_if_small(catalog.select("product_id"))
    sold = (
        run.known_lines.join(dated.where(F.col("window") < windows), "transaction_id")
        .join(known, "product_id", "left_semi")
        .groupBy("product_id", "window")
        .agg(F.sum("occurrences").alias("units"))
        .persist()
    )
    totals = np.zeros(windows)
    for row in sold.groupBy("window").agg(F.sum("units").alias("units")).collect():
        totals[row["window"]] = row["units"]
    totals *= scale

    @F.pandas_udf("forecast_units double, next_units double")
    def forecasts(history: pd.Series) -> pd.DataFrame:
        units = np.stack(history.to_numpy()) * scale if len(history) else np.zeros((0, windows))
        earlier = coming_units(units[:, 1:], totals[1:]) if windows > 1 else np.zeros(len(units))
        return pd.DataFrame({"forecast_units": earlier, "next_units": coming_units(units, totals)})

    by_window = [F.coalesce(F.sum(F.when(F.col("window") == w, F.col("units"))), F.lit(0)) for w in range(windows)]
    history = sold.groupBy("product_id").agg(F.array(*by_window).cast("array<double>").alias("history"))
    unsold = F.array_repeat(F.lit(0.0), windows)
    every = catalog.select("product_id").join(history, "product_id", "left").withColumn("history", F.coalesce("history", unsold))
    return every.withColumn("found", forecasts("history")).select(
        "product_id", F.element_at("history", 1).cast("long").alias("actual_units"), "found.forecast_units", "found.next_units"
    )


# ---------------------------------------------------------------- spend per customer

SPEND_INPUTS = ["last_spent", "recent_spent", "last_count", "recent_count", "mean_count", "active_windows", "known_windows", "idle_days"]


def spending_examples(run: LatestRun, last: dt.date, days: int = SPEND_DAYS, learned: int = LEARNED_WINDOWS) -> DataFrame:
    """What each customer spent in a window, with their behaviour before it.

    One row per customer and window 0 to ``learned`` for customers with a purchase
    before the window: ``spent`` in it, ``usual`` (mean spend per earlier window since their first
    purchase) and :data:`SPEND_INPUTS`, the spends as multiples of ``usual``.
    """
    tx = run.transactions.where("customer_id is not null and purchase_time is not null")
    window = window_number(last, days)
    history = tx.groupBy("customer_id", window.alias("past")).agg(
        F.round(F.coalesce(F.sum("total_price"), F.lit(0.0)), 6).alias("spent"),  # without the noise of the order of addition
        F.count(F.lit(1)).alias("n"),
        F.min(F.date_diff(F.lit(last), F.to_date("purchase_time"))).alias("age"),
    )
    rows = history.withColumn("window", F.explode(F.sequence(F.lit(0), F.least("past", F.lit(learned)))))
    back = F.col("past") - F.col("window")

    def total(value: str, low: int, high: int | None = None) -> Column:
        inside = (back >= low) if high is None else back.between(low, high)
        return F.coalesce(F.sum(F.when(inside, F.col(value))), F.lit(0)).cast("double")

    known = (F.max("past") - F.col("window")).cast("double")
    found = rows.groupBy("customer_id", "window").agg(
        total("spent", 0, 0).alias("spent"),
        known.alias("known_windows"),
        (total("spent", 1) / F.greatest(known, F.lit(1.0))).alias("usual"),
        total("spent", 1, 1).alias("last_spent"),
        (total("spent", 1, 3) / F.least(F.greatest(known, F.lit(1.0)), F.lit(3.0))).alias("recent_spent"),
        total("n", 1, 1).alias("last_count"),
        (total("n", 1, 3) / F.least(F.greatest(known, F.lit(1.0)), F.lit(3.0))).alias("recent_count"),
        (total("n", 1) / F.greatest(known, F.lit(1.0))).alias("mean_count"),
        F.count_if(back >= 1).cast("double").alias("active_windows"),
        (F.min(F.when(back >= 1, F.col("age"))) - (F.col("window") + 1) * days + 1).cast("double").alias("idle_days"),
    )
    multiple = lambda c: F.when(F.col("usual") > 0, F.col(c) / F.col("usual")).otherwise(0.0)
    return found.where("known_windows > 0").withColumns({c: multiple(c) for c in ("last_spent", "recent_spent")})


def customer_spend_prediction(run: LatestRun, save_path: str, days: int = SPEND_DAYS) -> DataFrame:
    """Predicted and actual spend of each customer in the last ``days`` dates of the run.

    Returns ``customer_id``, ``actual_spent`` and ``predicted_spent`` for everyone with a purchase before these
    dates. A forest learns from up to :data:`LEARNED_WINDOWS` earlier windows how far spend departs from a customer's
    usual one, weighted by that usual spend. Large and small buyers are thus on one scale. The model is saved
    under ``save_path``. Without earlier windows to learn from, the usual spend itself is predicted.
    """
    dates = purchase_dates(run)
    if dates is None:
        raise ValueError("the run has no dated purchase to learn from")
    rows = spending_examples(run, dates[1], days).persist()
    inputs = VectorAssembler(inputCols=SPEND_INPUTS, outputCol="inputs")
    test = rows.where("window = 0")
    usable = rows.where("window > 0 and usual > 0").withColumn("change", F.col("spent") / F.col("usual"))
    if usable.isEmpty():
        predicted = test.withColumn("expected", F.lit(1.0))
    else:
        forest = RandomForestRegressor(
            featuresCol="inputs", labelCol="change", weightCol="usual", predictionCol="expected", numTrees=40, maxDepth=6, seed=42
        )
        # A forest draws rows by their place, so a fixed order makes reruns learn the same.
        parts = max(1, usable.count() // ROWS_PER_PARTITION)
        placed = usable.repartition(parts, "customer_id").sortWithinPartitions("customer_id", "window")
        model = forest.fit(inputs.transform(placed))
        model.write().save(save_path)
        predicted = model.transform(inputs.transform(test))
    return predicted.select(
        "customer_id", F.col("spent").alias("actual_spent"), F.greatest(F.col("usual") * F.col("expected"), F.lit(0.0)).alias("predicted_spent")
    )


# Equivalent SQL (DuckDB dialect) of the columns that are counted, not forecast.
ACTUAL_UNITS_SQL = (
    "WITH "
    + LATEST_RUN_CTES_SQL
    + f"""
SELECT c.product_id, CAST(coalesce(sum(l.occurrences), 0) AS BIGINT) AS actual_units
FROM product_catalog c LEFT JOIN (
  SELECT l.product_id, l.occurrences FROM run_lines l JOIN run_tx t ON l.transaction_id = t.transaction_id
  WHERE CAST(t.purchase_time AS DATE) > (SELECT CAST(max(purchase_time) AS DATE) FROM run_tx) - {DEMAND_DAYS}
) l ON c.product_id = l.product_id
GROUP BY c.product_id
"""
)

ACTUAL_SPEND_SQL = (
    "WITH "
    + LATEST_RUN_CTES_SQL
    + f""",
dated AS (
  SELECT customer_id, total_price, CAST(purchase_time AS DATE) > (SELECT CAST(max(purchase_time) AS DATE) FROM run_tx) - {SPEND_DAYS} AS late
  FROM run_tx WHERE customer_id IS NOT NULL AND purchase_time IS NOT NULL
)
SELECT customer_id, CAST(coalesce(sum(total_price) FILTER (WHERE late), 0) AS DOUBLE) AS actual_spent
FROM dated GROUP BY customer_id HAVING bool_or(NOT late)
"""
)
