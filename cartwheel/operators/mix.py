"""Long-form category and payment mixes per customer, ranked within each customer.

Rankings partition by customer_id; a partition holds at most one row per
category or payment method, so even the busiest customer's window is tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.codes import normalized_payment
from cartwheel.operators.features import canonical_catalog
from cartwheel.session import broadcast_if_small
from cartwheel.sources.runs import LATEST_RUN_CTES_SQL, LatestRun


def category_ranking(run: LatestRun, catalog: DataFrame) -> DataFrame:
    """Items per customer and category, ranked from most to fewest, ties by name.

    Categories outside the canonical ones count under their trimmed name.
    """
    cat = broadcast_if_small(
        canonical_catalog(catalog)
        .where(F.col("category").isNotNull())
        .select("product_id", "category")
    )
    tx = run.transactions.where(F.col("customer_id").isNotNull()).select("transaction_id", "customer_id")
    counts = (
        run.known_lines.join(tx, "transaction_id")
        .join(cat, "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("occurrences").alias("category_count"))
    )
    w = Window.partitionBy("customer_id").orderBy(F.desc("category_count"), F.asc("category"))
    return counts.select(
        "customer_id", "category", F.col("category_count").cast("long"),
        F.row_number().over(w).cast("int").alias("category_rank"),
    )


def payment_ranking(run: LatestRun) -> DataFrame:
    """Transactions per customer and normalised payment method, ranked from most to fewest."""
    counts = (
        run.transactions.where(F.col("customer_id").isNotNull() & F.col("payment").isNotNull())
        .groupBy("customer_id", normalized_payment(F.col("payment")).alias("payment"))
        .agg(F.count(F.lit(1)).alias("payment_count"))
    )
    w = Window.partitionBy("customer_id").orderBy(F.desc("payment_count"), F.asc("payment"))
    return counts.select(
        "customer_id", "payment", F.col("payment_count").cast("long"),
        F.row_number().over(w).cast("int").alias("payment_rank"),
    )


def _category_ranking_sql() -> str:
    from cartwheel.operators.features import CANONICAL_CATEGORY_SQL, with_customers

    return with_customers(
        f"""
, cat AS (SELECT product_id, {CANONICAL_CATEGORY_SQL("category")} AS category FROM product_catalog),
counts AS (
  SELECT t.customer_id, c.category, CAST(sum(l.occurrences) AS BIGINT) AS category_count
  FROM run_lines l JOIN run_tx t ON l.transaction_id = t.transaction_id
  JOIN cat c ON l.product_id = c.product_id
  WHERE t.customer_id IS NOT NULL AND c.category IS NOT NULL
  GROUP BY t.customer_id, c.category
)
SELECT customer_id, category, category_count,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY category_count DESC, category) AS INT)
         AS category_rank
FROM counts
"""
    )


# Equivalent SQL (DuckDB dialect).
CATEGORY_RANKING_SQL = _category_ranking_sql()

PAYMENT_RANKING_SQL = (
    "WITH "
    + LATEST_RUN_CTES_SQL
    + """
, counts AS (
  SELECT customer_id, lower(trim(payment)) AS payment, CAST(count(*) AS BIGINT) AS payment_count
  FROM run_tx WHERE customer_id IS NOT NULL AND payment IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, payment, payment_count,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY payment_count DESC, payment) AS INT)
         AS payment_rank
FROM counts
"""
)
