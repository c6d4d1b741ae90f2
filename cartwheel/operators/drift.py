"""How far the model inputs of one feature snapshot have moved from those of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.ml.matrix import INPUT_COLUMNS, input_array
from cartwheel.operators.features import CUSTOMER_FEATURES_SQL


def _input_statistics(features: DataFrame) -> DataFrame:
    """``feature, customers, mean, spread`` (population standard deviation), also for a snapshot without rows."""
    inputs = features.select(input_array().alias("x"))
    measured = [F.struct(F.lit(c).alias("feature"), F.avg(F.col("x")[i]).alias("mean"), F.stddev_pop(F.col("x")[i]).alias("spread")) for i, c in enumerate(INPUT_COLUMNS)]
    one_row = inputs.agg(F.count(F.lit(1)).alias("customers"), F.array(*measured).alias("found"))
    return one_row.select("customers", F.inline("found"))


def snapshot_drift(older: DataFrame, newer: DataFrame) -> DataFrame:
    """One row per model input: its mean in both snapshots, and the change in standard deviations of the older one.

    ``shift`` is null where the older snapshot's values don't vary or a snapshot has no rows.
    """
    old = _input_statistics(older).select("feature", F.col("customers").alias("old_customers"), F.col("mean").alias("old_mean"), "spread")
    new = _input_statistics(newer).select("feature", F.col("customers").alias("new_customers"), F.col("mean").alias("new_mean"))
    shift = F.when(F.col("spread") > 0, (F.col("new_mean") - F.col("old_mean")) / F.col("spread"))
    return old.join(new, "feature").select("feature", "old_customers", "new_customers", "old_mean", "new_mean", shift.alias("shift"))


def snapshot_drift_sql(split: str) -> str:
    """Equivalent SQL (DuckDB dialect) for snapshots of the purchases before ``split`` and from then on."""
    parts = []
    for name, test in (("older", f"< TIMESTAMP '{split}'"), ("newer", f">= TIMESTAMP '{split}'")):
        statistics = " UNION ALL ".join(
            f"SELECT '{c}' AS feature, count(*) AS n, avg(CAST({c} AS DOUBLE)) AS mean, stddev_pop(CAST({c} AS DOUBLE)) AS spread FROM kept" for c in INPUT_COLUMNS
        )
        features = CUSTOMER_FEATURES_SQL.replace("WHERE run_id = (SELECT run_id FROM latest)\n  GROUP BY transaction_id\n", f"WHERE run_id = (SELECT run_id FROM latest) AND purchase_time {test}\n  GROUP BY transaction_id\n", 1)
        parts.append(f"{name} AS (WITH kept AS ({features}) {statistics})")
    return (
        "WITH "
        + ", ".join(parts)
        + """
SELECT o.feature, o.n AS old_customers, n.n AS new_customers, o.mean AS old_mean, n.mean AS new_mean,
       CASE WHEN o.spread > 0 THEN (n.mean - o.mean) / o.spread END AS shift
FROM older o JOIN newer n ON o.feature = n.feature
"""
    )
