"""Basket operators: item totals per transaction, reconciliation, flattening and offer bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.features import distinct_shoppers
from cartwheel.session import broadcast_if_small
from cartwheel.sources.runs import LATEST_RUN_CTES_SQL, LatestRun

# Offer budget in dollars for each spending tier.
TIER_BUDGETS = {"heavy": 150, "moderate": 100, "light": 50}

# Largest gap, in dollars, still treated as float noise when reconciling totals.
RECONCILE_TOLERANCE = 0.005


def basket_totals(run: LatestRun) -> DataFrame:
    """Item count and item total per transaction of the run; 0 for an empty basket."""
    per_tx = run.known_lines.groupBy("transaction_id").agg(
        F.sum("occurrences").alias("item_count"),
        F.sum(F.col("product_price") * F.col("occurrences")).alias("items_total"),
    )
    return run.transactions.select("transaction_id").join(per_tx, "transaction_id", "left").select(
        "transaction_id",
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        F.coalesce("items_total", F.lit(0.0)).cast("double").alias("items_total"),
    )


def basket_total_reconciliation(run: LatestRun, tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Transactions whose total is missing or differs from the item sum by more than ``tolerance``."""
    totals = basket_totals(run)
    joined = run.transactions.select("transaction_id", "total_price").join(totals, "transaction_id")
    diff = F.col("total_price") - F.col("items_total")
    reason = F.when(F.col("total_price").isNull(), F.lit("missing_total")).when(
        F.abs(diff) > F.lit(tolerance), F.lit("mismatch")
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("transaction_id", "total_price", "items_total", diff.alias("difference"), "reason")
    )


def basket_lines(run: LatestRun) -> DataFrame:
    """One row per item with its 1-based position in the basket; empty baskets give no rows.

    Nested baskets (an array of item structs per transaction) are built and
    then flattened with ``posexplode``, as a consumer of nested orders would.
    """
    item = F.struct("product_id", "product_price", "product_sale", "product_display")
    lines = run.known_lines.select(
        "transaction_id", item.alias("item"), F.explode(F.sequence(F.lit(1), F.col("occurrences"))).alias("_copy")
    )
    ordered = Window.partitionBy("transaction_id").orderBy(
        F.col("item.product_id").asc_nulls_last(),
        F.col("item.product_price").asc_nulls_last(),
        F.col("item.product_sale").asc_nulls_last(),
        F.col("item.product_display").asc_nulls_last(),
    )
    baskets = (
        lines.withColumn("_pos", F.row_number().over(ordered))
        .groupBy("transaction_id")
        .agg(F.array_sort(F.collect_list(F.struct("_pos", "item"))).alias("basket"))
    )
    flat = baskets.select("transaction_id", F.posexplode("basket").alias("_p", "entry"))
    return flat.select(
        "transaction_id",
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("entry.item.product_id").alias("product_id"),
        F.col("entry.item.product_price").alias("product_price"),
        F.col("entry.item.product_sale").alias("product_sale"),
        F.col("entry.item.product_display").alias("product_display"),
    )


def budget_selection(shoppers: DataFrame, catalog: DataFrame, run: LatestRun, budgets: dict = TIER_BUDGETS) -> DataFrame:
    """Greedy offer bundle per shopper within the tier budget.

    Candidates are the distinct products the shopper bought, most items first,
    then by product_id. Each is visited once and taken when its price fits the
    remaining budget; a miss does not stop the scan. Sums run in integer cents.
    A shopper's candidate list holds distinct catalogue products, so its length
    is bounded by the catalogue size.
    """
    budget_rows = list(budgets.items())
    budget = F.lit(None).cast("long")
    for tier, dollars in reversed(budget_rows):
        budget = F.when(F.col("buyer_spending") == F.lit(tier), F.lit(int(dollars) * 100)).otherwise(budget)
    people = (
        distinct_shoppers(shoppers)
        .where(F.col("buyer_spending").isNotNull())
        .select("customer_id", budget.alias("budget_cents"))
        .where(F.col("budget_cents").isNotNull())
    )
    prices = broadcast_if_small(catalog.where(F.col("price").isNotNull()).select("product_id", "price"))
    tx = run.transactions.where(F.col("customer_id").isNotNull()).select("transaction_id", "customer_id")
    bought = (
        run.known_lines.join(tx, "transaction_id")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("occurrences").alias("items"))
        .join(prices, "product_id")
    )
    cand = bought.select(
        "customer_id",
        F.struct(
            (-F.col("items")).alias("k1"),
            F.col("product_id").alias("k2"),
            F.round(F.col("price") * 100).cast("long").alias("cents"),
            F.col("price").alias("price"),
        ).alias("c"),
    )
    lists = cand.groupBy("customer_id").agg(F.array_sort(F.collect_list("c")).alias("cands")).join(people, "customer_id")
    pick_t = "array<struct<product_id:bigint,price:double,remaining:bigint>>"
    init = F.struct(F.col("budget_cents").alias("left"), F.array().cast(pick_t).alias("picks"))

    def step(acc, x):
        fits = x["cents"] <= acc["left"]
        taken = F.struct(
            (acc["left"] - x["cents"]).alias("left"),
            F.concat(
                acc["picks"],
                F.array(
                    F.struct(
                        x["k2"].alias("product_id"), x["price"].alias("price"),
                        (acc["left"] - x["cents"]).alias("remaining"),
                    )
                ),
            ).alias("picks"),
        )
        return F.when(fits, taken).otherwise(acc)

    chosen = lists.select("customer_id", F.aggregate("cands", init, step)["picks"].alias("picks"))
    flat = chosen.select("customer_id", F.posexplode("picks").alias("_p", "pick"))
    return flat.select(
        "customer_id",
        (F.col("_p") + 1).cast("int").alias("pick_order"),
        F.col("pick.product_id").alias("product_id"),
        F.col("pick.price").alias("price"),
        (F.col("pick.remaining") / 100.0).alias("remaining"),
    )


# Equivalent SQL (DuckDB dialect).
BASKET_TOTALS_SQL = (
    "WITH "
    + LATEST_RUN_CTES_SQL
    + """
, per_tx AS (
  SELECT transaction_id, sum(occurrences) AS item_count, sum(product_price * occurrences) AS items_total
  FROM run_lines WHERE copies IS NOT NULL GROUP BY transaction_id
)
SELECT t.transaction_id, CAST(coalesce(p.item_count, 0) AS BIGINT) AS item_count,
       CAST(coalesce(p.items_total, 0) AS DOUBLE) AS items_total
FROM run_tx t LEFT JOIN per_tx p ON t.transaction_id = p.transaction_id
"""
)

BASKET_TOTAL_RECONCILIATION_SQL = (
    "WITH "
    + LATEST_RUN_CTES_SQL
    + """
, per_tx AS (
  SELECT transaction_id, sum(product_price * occurrences) AS items_total
  FROM run_lines WHERE copies IS NOT NULL GROUP BY transaction_id
),
j AS (
  SELECT t.transaction_id, t.total_price, CAST(coalesce(p.items_total, 0) AS DOUBLE) AS items_total
  FROM run_tx t LEFT JOIN per_tx p ON t.transaction_id = p.transaction_id
)
SELECT transaction_id, total_price, items_total, total_price - items_total AS difference,
       CASE WHEN total_price IS NULL THEN 'missing_total' ELSE 'mismatch' END AS reason
FROM j WHERE total_price IS NULL OR abs(total_price - items_total) > 0.005
"""
)

BASKET_LINES_SQL = (
    "WITH "
    + LATEST_RUN_CTES_SQL
    + """
, items AS (
  SELECT l.transaction_id, l.product_id, l.product_price, l.product_sale, l.product_display
  FROM run_lines l, range(l.occurrences) r(i)
  WHERE l.copies IS NOT NULL
)
SELECT transaction_id,
       CAST(row_number() OVER (PARTITION BY transaction_id ORDER BY product_id NULLS LAST,
            product_price NULLS LAST, product_sale NULLS LAST, product_display NULLS LAST) AS INT) AS position,
       product_id, product_price, product_sale, product_display
FROM items
"""
)
