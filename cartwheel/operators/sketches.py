"""Sketch-based summaries for inputs too large to sort or to hold every key.

Quantiles come from Spark's Greenwald-Khanna summary (``percentile_approx``),
whose rank error is at most ``1 / accuracy`` of the row count; distinct
counts come from HyperLogLog sketches (``hll_sketch_agg``) of a chosen
precision. Both merge partial sketches map-side, so hot
days or amounts never concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.runs import LatestRun

QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# Rank error bound 1 / QUANTILE_ACCURACY, well inside a half percent.
QUANTILE_ACCURACY = 10_000

# The sketch keeps 2**14 registers: counts are off by less than one percent, small ones hardly at all.
DISTINCT_PRECISION = 14


def approx_spend_quantiles(run: LatestRun, probs=QUANTILE_PROBS, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of non-null transaction totals: one row per probability."""
    q = run.transactions.where(F.col("total_price").isNotNull()).agg(
        F.percentile_approx("total_price", list(probs), accuracy).alias("q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value"))
    return q.select(F.explode(pairs).alias("r")).select(F.col("r.p").alias("p"), F.col("r.value").cast("double").alias("value"))


def approx_daily_distinct_customers(run: LatestRun, precision: int = DISTINCT_PRECISION) -> DataFrame:
    """Exact transactions and estimated distinct buying customers per purchase date."""
    return (
        run.transactions.where(F.col("purchase_time").isNotNull())
        .groupBy(F.to_date("purchase_time").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("transactions"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)), F.lit(0)).cast("long").alias("customers_estimate"),
        )
    )
