"""What a campaign changed in the spend of those who got it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.runs import LATEST_RUN_CTES_SQL, LatestRun

CAMPAIGN_START = "2022-10-01"


def campaign_effect(run: LatestRun, arms: DataFrame, start: str = CAMPAIGN_START, control: str = "holdout") -> DataFrame:
    """Spend per shopper of each campaign arm since ``start``, compared with the ``control`` arm.

    ``arms`` has one row per shopper, ``customer_id`` and ``arm``. Shoppers who spent more than others before the campaign would have
    done so anyway. Their later spend is therefore corrected by what the earlier one foretells over all shoppers, which
    also narrows the margin. ``effect`` is the difference of the corrected means and ``margin`` half its 95% interval; both are
    null for the control arm, or without one, and the margin where an arm has a single shopper.
    """
    earlier = F.col("purchase_time") < F.lit(start).cast("timestamp_ntz")
    spent = run.transactions.where("customer_id is not null").groupBy("customer_id").agg(
        F.sum(F.when(earlier, F.col("total_price"))).alias("before"), F.sum(F.when(~earlier, F.col("total_price"))).alias("after")
    )
    rows = arms.select("customer_id", "arm").join(spent, "customer_id", "left").fillna(0.0, ["before", "after"]).persist()
    slope = F.coalesce(F.try_divide(F.covar_pop("before", "after"), F.var_pop("before")), F.lit(0.0))
    overall = rows.agg(slope.alias("slope"), F.avg("before").alias("usual"))
    corrected = F.col("after") - F.col("slope") * (F.col("before") - F.col("usual"))
    measured = (
        rows.join(F.broadcast(overall))  # one row
        .withColumn("corrected", corrected)
        .groupBy("arm")
        .agg(
            F.count(F.lit(1)).alias("shoppers"),
            F.avg("before").alias("mean_before"),
            F.avg("after").alias("mean_after"),
            F.avg("corrected").alias("corrected_mean"),
            (F.when(F.count(F.lit(1)) > 1, F.var_samp("corrected")) / F.count(F.lit(1))).alias("error"),
        )
    )
    base = measured.where(F.col("arm") == control).select(F.col("corrected_mean").alias("base_mean"), F.col("error").alias("base_error"))
    treated = F.col("arm") != control
    return measured.join(F.broadcast(base), how="left").select(
        "arm",
        "shoppers",
        "mean_before",
        "mean_after",
        "corrected_mean",
        F.when(treated, F.col("corrected_mean") - F.col("base_mean")).alias("effect"),
        F.when(treated, 1.96 * F.sqrt(F.col("error") + F.col("base_error"))).alias("margin"),
    )


def campaign_effect_sql(arms_sql: str) -> str:
    """Equivalent SQL (DuckDB dialect), given a query for the arms."""
    return (
        "WITH "
        + LATEST_RUN_CTES_SQL
        + f""",
arms AS ({arms_sql}),
spent AS (
  SELECT a.arm, a.customer_id, coalesce(sum(total_price) FILTER (WHERE purchase_time < DATE '{CAMPAIGN_START}'), 0) AS before,
         coalesce(sum(total_price) FILTER (WHERE purchase_time >= DATE '{CAMPAIGN_START}'), 0) AS after
  FROM arms a LEFT JOIN run_tx t ON a.customer_id = t.customer_id GROUP BY 1, 2
),
fit AS (
  SELECT CASE WHEN var_pop(before) > 0 THEN covar_pop(before, after) / var_pop(before) ELSE 0 END AS b, avg(before) AS m FROM spent
),
measured AS (
  SELECT arm, count(*) AS n, avg(before) AS mean_before, avg(after) AS mean_after, avg(after - b * (before - m)) AS corrected,
         CASE WHEN count(*) > 1 THEN var_samp(after - b * (before - m)) / count(*) END AS error
  FROM spent, fit GROUP BY 1
)
SELECT a.arm, a.n AS shoppers, a.mean_before, a.mean_after, a.corrected AS corrected_mean,
       a.corrected - h.corrected AS effect, 1.96 * sqrt(a.error + h.error) AS margin
FROM measured a LEFT JOIN measured h ON h.arm = 'holdout' AND a.arm <> 'holdout'
"""
    )
