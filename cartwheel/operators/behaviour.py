"""How customers and products do over time: retention by cohort, moves between spending tiers, sales per product.

Transactions are first added up per customer and month, with partial sums before any exchange, so a house
account is one row a month from then on. Months are numbered without gaps across years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.features import CANONICAL_CATEGORY_SQL, canonical_catalog
from cartwheel.session import broadcast_if_small
from cartwheel.sources.runs import LATEST_RUN_CTES_SQL, LatestRun

# Mean amounts, in cents, from which a customer's month counts as moderate and as heavy.
MODERATE, HEAVY = 5_000, 10_000


def _month_number(time: str) -> Column:
    return 12 * F.year(time) + F.month(time) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def cohort_retention(run: LatestRun) -> DataFrame:
    """Customers by the month of their first purchase: how many still buy, and how much, in each later month.

    One row per ``cohort_month`` and ``months_since``, up to the month of the latest purchase of all; months in which
    nobody of the cohort bought have zeros. Purchases without a customer or a time are left out.
    """
    bought = run.transactions.where("customer_id is not null and purchase_time is not null")
    monthly = bought.groupBy("customer_id", _month_number("purchase_time").alias("month")).agg(F.sum("total_price").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    cells = (
        monthly.withColumn("cohort", cohort)
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
        .persist()
    )
    last = cells.agg(F.max(F.col("cohort") + F.col("months_since")).alias("last"))
    sizes = cells.where("months_since = 0").select("cohort", F.col("active_customers").alias("cohort_customers"))
    every = sizes.join(F.broadcast(last)).withColumn("months_since", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort"))))
    active = F.coalesce("active_customers", F.lit(0))
    return every.join(cells, ["cohort", "months_since"], "left").select(
        _first_day(F.col("cohort")).alias("cohort_month"),
        "months_since",
        "cohort_customers",
        active.alias("active_customers"),
        (active / F.col("cohort_customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def spending_tier_changes(run: LatestRun) -> DataFrame:
    """How many customers moved from one spending tier to another each month, and what they spent before and after.

    The tier follows from the mean purchase of a month, in whole cents: light, moderate from 50 dollars, heavy from 100, or none
    without a purchase. A customer is ``new`` before their first month and counts in each later one. Purchases
    without a customer, a time or an amount are left out.
    """
    bought = run.transactions.where("customer_id is not null and purchase_time is not null and total_price is not null")
    cents, n = F.sum(F.round(F.col("total_price") * 100).cast("long")), F.count(F.lit(1))
    tier = F.when(cents < MODERATE * n, "light").when(cents < HEAVY * n, "moderate").otherwise("heavy")
    monthly = bought.groupBy("customer_id", _month_number("purchase_time").alias("month"))
    monthly = monthly.agg(tier.alias("tier"), F.sum("total_price").alias("spend")).persist()
    last = monthly.agg(F.max("month").alias("last"))
    months = F.map_from_entries(F.collect_list(F.struct("month", F.struct("tier", "spend"))))
    histories = monthly.groupBy("customer_id").agg(F.min("month").alias("first"), months.alias("months"))
    every = histories.join(F.broadcast(last)).select("first", "months", F.explode(F.sequence("first", "last")).alias("month"))
    before, now = F.try_element_at("months", F.col("month") - 1), F.try_element_at("months", F.col("month"))
    return (
        every.select(
            _first_day(F.col("month")).alias("month"),
            F.when(F.col("month") == F.col("first"), "new").otherwise(F.coalesce(before["tier"], F.lit("none"))).alias("from_tier"),
            F.coalesce(now["tier"], F.lit("none")).alias("to_tier"),
            F.coalesce(before["spend"], F.lit(0.0)).alias("before"),
            F.coalesce(now["spend"], F.lit(0.0)).alias("now"),
        )
        .groupBy("month", "from_tier", "to_tier")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("before").alias("from_spend"), F.sum("now").alias("to_spend"))
    )


def product_sales(run: LatestRun, catalog: DataFrame) -> DataFrame:
    """Units, baskets, buyers and revenue of every catalogue product, unsold ones included.

    ``revenue`` is what was charged, ``list_value`` the same units at the catalogue price, and ``promoted_units`` were on sale or on
    display when bought. ``units_rank`` is 1 for the most units; equal products share a rank.

    Lines are added up per basket, then per buyer, then per product, so baskets and buyers are counted without a distinct count.
    """
    units = F.col("occurrences")
    promoted = F.coalesce("product_sale", F.lit(False)) | F.coalesce("product_display", F.lit(False))
    sums = [F.sum(c).alias(c) for c in ("units", "revenue", "promoted_units")]
    sold = run.lines.join(broadcast_if_small(catalog.select("product_id")), "product_id", "left_semi")
    baskets = sold.groupBy("transaction_id", "product_id").agg(
        F.sum(units).alias("units"), F.sum(F.col("product_price") * units).alias("revenue"), F.sum(F.when(promoted, units).otherwise(0)).alias("promoted_units")
    )
    buyers = baskets.join(run.transactions.select("transaction_id", "customer_id"), "transaction_id", "left")
    buyers = buyers.groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("baskets"), *sums)
    products = buyers.groupBy("product_id").agg(F.count("customer_id").alias("buyers"), F.sum("baskets").alias("baskets"), *sums)
    counts = ("units", "baskets", "buyers", "promoted_units")
    every = canonical_catalog(catalog).select("product_id", "category", "price").join(products, "product_id", "left")
    every = every.fillna(0, [*counts, "revenue"]).persist()
    above = Window.orderBy(F.desc("units")).rowsBetween(Window.unboundedPreceding, -1)  # over one row per number of units
    ranks = every.groupBy("units").count().select("units", (F.coalesce(F.sum("count").over(above), F.lit(0)) + 1).cast("int").alias("units_rank"))
    return every.join(ranks, "units").select(
        "product_id", "category", "units", "baskets", "buyers", "revenue", (F.col("units") * F.col("price")).alias("list_value"), "promoted_units", "units_rank"
    )


# Equivalent SQL (DuckDB dialect).
COHORT_RETENTION_SQL = (
    "WITH "
    + LATEST_RUN_CTES_SQL
    + """,
bought AS (
  SELECT customer_id, date_trunc('month', purchase_time) AS month, total_price,
         min(date_trunc('month', purchase_time)) OVER (PARTITION BY customer_id) AS cohort
  FROM run_tx WHERE customer_id IS NOT NULL AND purchase_time IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS n FROM bought GROUP BY 1),
every AS (
  SELECT cohort, n, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(month) FROM bought)))) AS since FROM sizes
)
SELECT CAST(e.cohort AS DATE) AS cohort_month, CAST(e.since AS INT) AS months_since, e.n AS cohort_customers,
       count(DISTINCT b.customer_id) AS active_customers, count(DISTINCT b.customer_id) / e.n AS retention,
       CAST(coalesce(sum(b.total_price), 0) AS DOUBLE) AS revenue
FROM every e LEFT JOIN bought b ON b.cohort = e.cohort AND date_diff('month', e.cohort, b.month) = e.since
GROUP BY e.cohort, e.since, e.n
"""
)

SPENDING_TIER_CHANGES_SQL = (
    "WITH "
    + LATEST_RUN_CTES_SQL
    + f""",
bought AS (
  SELECT customer_id, date_trunc('month', purchase_time) AS month, sum(total_price) AS spend,
         avg(round(total_price * 100)) AS cents
  FROM run_tx WHERE customer_id IS NOT NULL AND purchase_time IS NOT NULL AND total_price IS NOT NULL GROUP BY 1, 2
),
every AS (
  SELECT customer_id, min(month) AS first,
         unnest(generate_series(min(month), (SELECT max(month) FROM bought), INTERVAL 1 MONTH)) AS month
  FROM bought GROUP BY 1
),
tiers AS (
  SELECT e.customer_id, e.first, e.month, coalesce(b.spend, 0) AS spend,
         CASE WHEN b.cents IS NULL THEN 'none' WHEN b.cents < {MODERATE} THEN 'light' WHEN b.cents < {HEAVY} THEN 'moderate' ELSE 'heavy' END AS tier
  FROM every e LEFT JOIN bought b ON e.customer_id = b.customer_id AND e.month = b.month
),
moves AS (
  SELECT month, lag(tier, 1, 'new') OVER w AS from_tier, tier AS to_tier, lag(spend, 1, 0) OVER w AS before, spend
  FROM tiers WINDOW w AS (PARTITION BY customer_id ORDER BY month)
)
SELECT CAST(month AS DATE) AS month, from_tier, to_tier, count(*) AS customers, CAST(sum(before) AS DOUBLE) AS from_spend,
       CAST(sum(spend) AS DOUBLE) AS to_spend
FROM moves GROUP BY ALL
"""
)

PRODUCT_SALES_SQL = (
    "WITH "
    + LATEST_RUN_CTES_SQL
    + f""",
sold AS (
  SELECT l.product_id, sum(l.occurrences) AS units, count(DISTINCT l.transaction_id) AS baskets,
         count(DISTINCT t.customer_id) AS buyers, sum(l.occurrences * l.product_price) AS revenue,
         sum(l.occurrences) FILTER (WHERE l.product_sale OR l.product_display) AS promoted
  FROM run_lines l LEFT JOIN run_tx t ON l.transaction_id = t.transaction_id GROUP BY 1
)
SELECT c.product_id, {CANONICAL_CATEGORY_SQL("c.category")} AS category, CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       coalesce(s.baskets, 0) AS baskets, coalesce(s.buyers, 0) AS buyers, coalesce(s.revenue, 0) AS revenue,
       coalesce(s.units, 0) * c.price AS list_value, CAST(coalesce(s.promoted, 0) AS BIGINT) AS promoted_units,
       CAST(rank() OVER (ORDER BY coalesce(s.units, 0) DESC) AS INT) AS units_rank
FROM product_catalog c LEFT JOIN sold s ON c.product_id = s.product_id
"""
)
