"""Per-customer feature table: purchase frequency, spend, category, payment and promotion mix.

The plan aggregates twice, never more:

1. item lines are rolled up per transaction (they already sit hash-partitioned
   on transaction_id after the copy division), then attached to their
   transaction row without another shuffle;
2. the transaction rows, each carrying its line totals, are grouped once by
   customer_id, with map-side partial aggregation absorbing hot customers such
   as the house account.

The customer table is then joined on customer_id and incomplete rows dropped.
The product catalogue joins as a size-checked broadcast, so the hot carrier-bag
product never forms a skewed shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.codes import canonical_category, normalized_payment, zero_pad
from cartwheel.functions.text import segment_label
from cartwheel.schemas import (
    CATEGORIES,
    CATEGORY_COLUMNS,
    GENDER_COLUMNS,
    GENDERS,
    PAYMENT_COLUMNS,
    PAYMENTS,
    PROMOTION_COLUMNS,
)
from cartwheel.session import broadcast_if_small
from cartwheel.sources.runs import LATEST_RUN_CTES_SQL, LatestRun

CUSTOMER_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "age",
    "gender",
    "buyer_habit",
    "buyer_spending",
    "zip",
]

FEATURE_COLUMNS = (
    ["customer_id", "first_name", "last_name", "age", "buyer_habit", "buyer_spending", "zip", "state_name"]
    + ["purchase_count", "total_spent", "avg_spent", "avg_var"]
    + CATEGORY_COLUMNS
    + ["products_purchased"]
    + PAYMENT_COLUMNS
    + ["payment_count", "avg_price"]
    + PROMOTION_COLUMNS
    + ["buyer_habit_spend"]
    + GENDER_COLUMNS
)


def distinct_shoppers(shoppers: DataFrame) -> DataFrame:
    """Shoppers once per customer_id; rows equal in customer_id are re-sent copies."""
    return shoppers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *[F.any_value(c).alias(c) for c in CUSTOMER_COLUMNS[1:]]
    )


def padded_postal_codes(postal_codes: DataFrame) -> DataFrame:
    """Postal codes keyed by their five-digit text form."""
    return postal_codes.select(zero_pad(F.col("zip"), 5).alias("zip"), "state_name")


def customers_with_state(shoppers: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Deduplicated shoppers with a trimmed, zero-padded zip and its state_name.

    Every shopper stays; state_name is null when the zip matches no postal code.
    """
    zips = broadcast_if_small(padded_postal_codes(postal_codes))
    return (
        distinct_shoppers(shoppers)
        .withColumn("zip", zero_pad(F.col("zip"), 5))
        .join(zips, "zip", "left")
        .select(*CUSTOMER_COLUMNS, "state_name")
    )


def canonical_catalog(catalog: DataFrame) -> DataFrame:
    """Catalogue with categories in their canonical spelling."""
    return catalog.withColumn("category", canonical_category(F.col("category")))


def _count_if(cond, weight) -> F.Column:
    return F.sum(F.when(cond, weight).otherwise(F.lit(0)))


def transaction_line_totals(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per transaction: items by category and promotion cell, using catalogue prices and flags.

    ``lines`` carries ``occurrences`` (copies divided out). Only lines whose
    product_id is in the catalogue count.
    """
    cat = broadcast_if_small(
        canonical_catalog(catalog).select("product_id", "category", "price", "on_sale", "on_display")
    )
    occ = F.col("occurrences")
    s, d = F.col("on_sale"), F.col("on_display")
    aggs = [F.sum(occ).alias("items")]
    aggs += [_count_if(F.col("category") == F.lit(c), occ).alias(n) for c, n in zip(CATEGORIES, CATEGORY_COLUMNS)]
    aggs += [
        F.sum(F.col("price") * occ).alias("price_sum"),
        F.sum(F.when(F.col("price").isNotNull(), occ)).alias("price_n"),
        _count_if(s & d, occ).alias(PROMOTION_COLUMNS[0]),
        _count_if(s & ~d, occ).alias(PROMOTION_COLUMNS[1]),
        _count_if(~s & d, occ).alias(PROMOTION_COLUMNS[2]),
        _count_if(~s & ~d, occ).alias(PROMOTION_COLUMNS[3]),
    ]
    return lines.join(cat, "product_id").groupBy("transaction_id").agg(*aggs)


def customer_purchase_blocks(run: LatestRun, catalog: DataFrame) -> DataFrame:
    """All purchase aggregates per customer_id in one grouping over transaction rows."""
    tx = run.transactions.where(F.col("customer_id").isNotNull())
    per_tx = tx.join(transaction_line_totals(run.known_lines, catalog), "transaction_id", "left")
    pay = normalized_payment(F.col("payment"))
    aggs = [
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("total_price").alias("total_spent"),
        F.avg("total_price").alias("avg_spent"),
        F.var_pop("total_price").alias("avg_var"),
    ]
    aggs += [F.sum(c).alias(c) for c in CATEGORY_COLUMNS]
    aggs += [F.sum("items").alias("products_purchased")]
    aggs += [F.count_if(pay == F.lit(p)).alias(n) for p, n in zip(PAYMENTS, PAYMENT_COLUMNS)]
    aggs += [
        F.count(F.lit(1)).alias("payment_count"),
        (F.sum("price_sum") / F.sum("price_n")).alias("avg_price"),
    ]
    aggs += [F.sum(c).alias(c) for c in PROMOTION_COLUMNS]
    return per_tx.groupBy("customer_id").agg(*aggs)


def gender_indicators(gender: F.Column, levels: list[str] = GENDERS) -> list[F.Column]:
    """0/1 columns for every level but the first; null gives all zeros."""
    return [
        gender.eqNullSafe(F.lit(level)).cast("int").alias(name)
        for level, name in zip(levels[1:], GENDER_COLUMNS)
    ]


def customer_features(
    shoppers: DataFrame,
    catalog: DataFrame,
    transactions: DataFrame,
    details: DataFrame,
    postal_codes: DataFrame,
    keep_incomplete: bool = False,
) -> DataFrame:
    """The feature table of the latest complete run; see :func:`run_features`."""
    return run_features(LatestRun(transactions, details), shoppers, catalog, postal_codes, keep_incomplete)


def run_features(
    run: LatestRun, shoppers: DataFrame, catalog: DataFrame, postal_codes: DataFrame, keep_incomplete: bool = False
) -> DataFrame:
    """The feature table: one row per active shopper of a run.

    Columns are :data:`FEATURE_COLUMNS`. Rows with any null are dropped unless
    ``keep_incomplete`` is set; customers without transactions or items thus
    leave the table, while a null gender survives as all-zero indicators.
    """
    blocks = customer_purchase_blocks(run, catalog)
    customers = customers_with_state(shoppers, postal_codes)
    out = customers.join(blocks, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        "age",
        "buyer_habit",
        "buyer_spending",
        "zip",
        "state_name",
        F.col("purchase_count").cast("long"),
        F.col("total_spent").cast("double"),
        F.col("avg_spent").cast("double"),
        F.col("avg_var").cast("double"),
        *[F.col(c).cast("long") for c in CATEGORY_COLUMNS],
        F.col("products_purchased").cast("long"),
        *[F.col(c).cast("long") for c in PAYMENT_COLUMNS],
        F.col("payment_count").cast("long"),
        F.col("avg_price").cast("double"),
        *[F.col(c).cast("long") for c in PROMOTION_COLUMNS],
        segment_label(F.col("buyer_habit"), F.col("buyer_spending")).alias("buyer_habit_spend"),
        *gender_indicators(F.col("gender")),
    )
    return out if keep_incomplete else out.na.drop("any")


def _sql_canonical_category(expr: str) -> str:
    whens = " ".join(f"WHEN '{c.lower()}' THEN '{c}'" for c in CATEGORIES)
    return f"CASE lower(trim({expr})) {whens} ELSE trim({expr}) END"


def _sql_pad5(expr: str) -> str:
    return f"CASE WHEN length(trim({expr})) < 5 THEN lpad(trim({expr}), 5, '0') ELSE trim({expr}) END"


# Equivalent SQL (DuckDB dialect): deduplicated customers with padded zip and state.
CUSTOMERS_CTE_SQL = f"""
shopper_rows AS (
  SELECT customer_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
         any_value(age) AS age, any_value(gender) AS gender, any_value(buyer_habit) AS buyer_habit,
         any_value(buyer_spending) AS buyer_spending, any_value(zip) AS raw_zip
  FROM shoppers WHERE customer_id IS NOT NULL GROUP BY customer_id
),
zips AS (
  SELECT {_sql_pad5("CAST(zip AS VARCHAR)")} AS zip, state_name FROM postal_codes
),
customers AS (
  SELECT s.customer_id, s.first_name, s.last_name, s.age, s.gender, s.buyer_habit,
         s.buyer_spending, {_sql_pad5("s.raw_zip")} AS zip, z.state_name
  FROM shopper_rows s LEFT JOIN zips z ON {_sql_pad5("s.raw_zip")} = z.zip
)
"""

_CATEGORY_SUMS_SQL = ",\n         ".join(
    f"sum(CASE WHEN category = '{c}' THEN w ELSE 0 END) AS {n}" for c, n in zip(CATEGORIES, CATEGORY_COLUMNS)
)
_PAYMENT_COUNTS_SQL = ",\n         ".join(
    f"count(*) FILTER (WHERE lower(trim(payment)) = '{p}') AS {n}" for p, n in zip(PAYMENTS, PAYMENT_COLUMNS)
)
_GENDER_SQL = ",\n       ".join(
    f"CAST(c.gender IS NOT DISTINCT FROM '{g}' AS INT) AS {n}" for g, n in zip(GENDERS[1:], GENDER_COLUMNS)
)
_OUTPUT_NOT_NULL_SQL = " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS)

# Equivalent SQL (DuckDB dialect) for the feature table, as a CTE named features;
# it needs the latest-run CTEs before it.
FEATURES_CTE_SQL = (
    CUSTOMERS_CTE_SQL
    + f""",
catalog AS (
  SELECT product_id, {_sql_canonical_category("category")} AS category, price, on_sale, on_display
  FROM product_catalog
),
tx_block AS (
  SELECT customer_id, count(*) AS purchase_count, sum(total_price) AS total_spent,
         avg(total_price) AS avg_spent, var_pop(total_price) AS avg_var,
         {_PAYMENT_COUNTS_SQL},
         count(*) AS payment_count
  FROM run_tx WHERE customer_id IS NOT NULL GROUP BY customer_id
),
item_rows AS (
  SELECT t.customer_id, l.occurrences AS w, c.category, c.price, c.on_sale, c.on_display
  FROM run_lines l
  JOIN run_tx t ON l.transaction_id = t.transaction_id
  JOIN catalog c ON l.product_id = c.product_id
  WHERE t.customer_id IS NOT NULL
),
item_block AS (
  SELECT customer_id,
         {_CATEGORY_SUMS_SQL},
         sum(w) AS products_purchased,
         sum(price * w) / sum(CASE WHEN price IS NOT NULL THEN w END) AS avg_price,
         sum(CASE WHEN on_sale AND on_display THEN w ELSE 0 END) AS both_on_sale_and_display,
         sum(CASE WHEN on_sale AND NOT on_display THEN w ELSE 0 END) AS on_sale_only,
         sum(CASE WHEN NOT on_sale AND on_display THEN w ELSE 0 END) AS on_display_only,
         sum(CASE WHEN NOT on_sale AND NOT on_display THEN w ELSE 0 END) AS neither_on_sale_nor_display
  FROM item_rows GROUP BY customer_id
),
features_all AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.age, c.buyer_habit, c.buyer_spending, c.zip,
       c.state_name,
       CAST(t.purchase_count AS BIGINT) AS purchase_count, CAST(t.total_spent AS DOUBLE) AS total_spent,
       CAST(t.avg_spent AS DOUBLE) AS avg_spent, CAST(t.avg_var AS DOUBLE) AS avg_var,
       {", ".join(f"CAST(i.{n} AS BIGINT) AS {n}" for n in CATEGORY_COLUMNS)},
       CAST(i.products_purchased AS BIGINT) AS products_purchased,
       {", ".join(f"CAST(t.{n} AS BIGINT) AS {n}" for n in PAYMENT_COLUMNS)},
       CAST(t.payment_count AS BIGINT) AS payment_count, CAST(i.avg_price AS DOUBLE) AS avg_price,
       {", ".join(f"CAST(i.{n} AS BIGINT) AS {n}" for n in PROMOTION_COLUMNS)},
       c.buyer_habit || ' ' || c.buyer_spending AS buyer_habit_spend,
       {_GENDER_SQL}
  FROM customers c
  LEFT JOIN tx_block t ON c.customer_id = t.customer_id
  LEFT JOIN item_block i ON c.customer_id = i.customer_id
),
features AS (
  SELECT * FROM features_all WHERE {_OUTPUT_NOT_NULL_SQL}
)
"""
)

CUSTOMER_FEATURES_SQL = "WITH " + LATEST_RUN_CTES_SQL + "," + FEATURES_CTE_SQL + "\nSELECT * FROM features\n"


def with_features(select_sql: str) -> str:
    """Equivalent SQL (DuckDB dialect) of a query over the feature table CTE ``features``."""
    return "WITH " + LATEST_RUN_CTES_SQL + "," + FEATURES_CTE_SQL + select_sql


def with_customers(select_sql: str) -> str:
    """Equivalent SQL over the latest-run CTEs plus ``shopper_rows``, ``zips`` and ``customers``."""
    return "WITH " + LATEST_RUN_CTES_SQL + "," + CUSTOMERS_CTE_SQL + select_sql


CANONICAL_CATEGORY_SQL = _sql_canonical_category
PAD5_SQL = _sql_pad5


def purchase_lines(run: LatestRun, catalog: DataFrame) -> DataFrame:
    """One row per distinct item line bought, with its buyer, catalogue attributes and occurrences.

    This is the transactions-lines-catalogue join the item features aggregate;
    lines of null customers or of products outside the catalogue are left out.
    """
    cat = broadcast_if_small(canonical_catalog(catalog).select("product_id", "category", "price", "on_sale", "on_display"))
    tx = run.transactions.where(F.col("customer_id").isNotNull()).select("transaction_id", "customer_id")
    return (
        run.known_lines.join(tx, "transaction_id")
        .join(cat, "product_id")
        .select(
            "transaction_id", "customer_id", "product_id", "product_price", "category", "price", "on_sale",
            "on_display", F.col("occurrences").cast("long"),
        )
    )


PURCHASE_LINES_SQL = with_features(
    f"""
SELECT l.transaction_id, t.customer_id, l.product_id, l.product_price, c.category, c.price, c.on_sale,
       c.on_display, CAST(l.occurrences AS BIGINT) AS occurrences
FROM run_lines l JOIN run_tx t ON l.transaction_id = t.transaction_id
JOIN catalog c ON l.product_id = c.product_id
WHERE t.customer_id IS NOT NULL AND l.copies IS NOT NULL
"""
)

CUSTOMER_STATE_LOOKUP_SQL = with_customers(
    """
SELECT customer_id, first_name, last_name, age, gender, buyer_habit, buyer_spending, zip, state_name FROM customers
"""
)


def purchase_frequency(run: LatestRun, catalog: DataFrame) -> DataFrame:
    """Transactions per buying customer (known or not) of the run."""
    return customer_purchase_blocks(run, catalog).select("customer_id", F.col("purchase_count").cast("long"))


def category_mix(run: LatestRun, catalog: DataFrame) -> DataFrame:
    """Items per customer in each canonical category, zero-filled, with the item total; buyers with items only."""
    blocks = customer_purchase_blocks(run, catalog).where(F.col("products_purchased").isNotNull())
    return blocks.select("customer_id", *[F.col(c).cast("long") for c in CATEGORY_COLUMNS + ["products_purchased"]])


def payment_mix(run: LatestRun, catalog: DataFrame) -> DataFrame:
    """Transactions per customer and normalised payment method, zero-filled, with the transaction total."""
    return customer_purchase_blocks(run, catalog).select(
        "customer_id", *[F.col(c).cast("long") for c in PAYMENT_COLUMNS + ["payment_count"]]
    )


def promotion_mix(run: LatestRun, catalog: DataFrame) -> DataFrame:
    """Items per customer in the four catalogue promotion cells; buyers with items only."""
    blocks = customer_purchase_blocks(run, catalog).where(F.col("products_purchased").isNotNull())
    return blocks.select("customer_id", *[F.col(c).cast("long") for c in PROMOTION_COLUMNS])


def _block_sql(select_sql: str) -> str:
    return with_features(select_sql)


PURCHASE_FREQUENCY_SQL = _block_sql("SELECT customer_id, CAST(purchase_count AS BIGINT) AS purchase_count FROM tx_block\n")
CATEGORY_MIX_SQL = _block_sql(
    "SELECT customer_id, "
    + ", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in CATEGORY_COLUMNS + ["products_purchased"])
    + " FROM item_block\n"
)
PAYMENT_MIX_SQL = _block_sql(
    "SELECT customer_id, "
    + ", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in PAYMENT_COLUMNS + ["payment_count"])
    + " FROM tx_block\n"
)
PROMOTION_MIX_SQL = _block_sql(
    "SELECT customer_id, " + ", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in PROMOTION_COLUMNS) + " FROM item_block\n"
)
