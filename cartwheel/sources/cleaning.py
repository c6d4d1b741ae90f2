"""Bring the raw tables to consistent formats and set broken rows aside with a reason.

Rows are judged in an order: surplus copies first, then what refers to nothing. Clean rows
go to one table each, the others to a quarantine; every cleaning run replaces what readers of
both see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.codes import canonical_category, zero_pad
from cartwheel.schemas import RAW_TABLES
from cartwheel.session import broadcast_if_small
from cartwheel.sources.runs import LINE_COLUMNS, line_partitions
from cartwheel.sources.versioned import VersionedTable

TABLES = ["shoppers", "product_catalog", "store_transactions", "store_transaction_details"]
SPACES = " \u00a0"  # space and no-break space
REASONS = ["unknown_customer", "unknown_transaction", "unknown_product"]


def cleaned_text(name: str) -> Column:
    """A text column without spaces at its ends and in its consistent form."""
    text = F.btrim(name, F.lit(SPACES))
    if name == "zip":
        return zero_pad(text, 5)
    if name == "payment":
        return F.lower(text)
    return canonical_category(text) if name == "category" else text


class CleanStore:
    """Clean and quarantined rows of the raw tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def clean(self, name: str) -> VersionedTable:
        """Clean rows of a raw table; ``text_changed`` tells whether cleaning altered any of a row's text."""
        return VersionedTable(self.spark, f"{self.path}/clean/{name}", _with(name, "text_changed", T.BooleanType()))

    def quarantine(self, name: str) -> VersionedTable:
        """Rows of a raw table as they were, with the ``reason`` that they are unusable."""
        return VersionedTable(self.spark, f"{self.path}/quarantine/{name}", _with(name, "reason", T.StringType()))

    def save(self, name: str, rows: DataFrame) -> None:
        """Replace both tables with ``rows``, whose ``reason`` is null where they are clean."""
        texts = [f.name for f in RAW_TABLES[name].fields if f.dataType == T.StringType()]
        changed = F.lit(False)
        for c in texts:
            changed = changed | ~cleaned_text(c).eqNullSafe(F.col(c))
        clean = rows.where("reason is null").withColumn("text_changed", changed)
        self.clean(name).write(clean.withColumns({c: cleaned_text(c) for c in texts}))
        self.quarantine(name).write(rows.where("reason is not null"))


def _with(name: str, column: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*RAW_TABLES[name].fields, T.StructField(column, kind)])


def _once(rows: DataFrame, key: str) -> DataFrame:
    """One row per key, with ``copies``; rows equal in the key are copies."""
    others = [F.any_value(c).alias(c) for c in rows.columns if c != key]
    return rows.groupBy(key).agg(*others, F.count(F.lit(1)).alias("copies"))


def judged_tables(shoppers: DataFrame, catalog: DataFrame, transactions: DataFrame, details: DataFrame) -> dict[str, DataFrame]:
    """The rows that remain of each table without surplus copies, with the ``reason`` why a row is broken, or null.

    Transactions need a known customer, lines a clean transaction and a known product. A transaction
    saved k times has each line k times over, so a line stays once for every k times that it was saved, rounded up.
    Both are spread alike, by the number of lines, so that a task's share doesn't grow with the tables.
    """
    parts = line_partitions(details)
    fine = F.lit(None).cast("string")
    customers = _once(shoppers, "customer_id").drop("copies")
    known = broadcast_if_small(customers.select("customer_id", F.lit(True).alias("known")))
    bought = _once(transactions.repartition(parts, "transaction_id"), "transaction_id").join(known, "customer_id", "left")
    bought = bought.withColumn("reason", F.when(F.col("known").isNull(), "unknown_customer")).drop("known")

    keys = ["transaction_id", "run_id"]
    counted = details.repartition(parts, "transaction_id").groupBy(*keys, *LINE_COLUMNS).agg(F.count(F.lit(1)).alias("saved"))
    sold = bought.select("transaction_id", F.col("run_id").alias("sold_in"), "copies", F.col("reason").isNull().alias("clean"))
    products = broadcast_if_small(catalog.select("product_id", F.lit(True).alias("listed")))
    copies = F.when(F.col("sold_in") == F.col("run_id"), F.col("copies")).otherwise(1)
    reason = F.when(~F.coalesce("clean", F.lit(False)), "unknown_transaction").when(F.col("listed").isNull(), "unknown_product")
    lines = (
        counted.join(sold, "transaction_id", "left")
        .join(products, "product_id", "left")
        .withColumn("reason", reason)
        .withColumn("time", F.explode(F.sequence(F.lit(1), F.ceil(F.col("saved") / copies).cast("int"))))
    )
    return {
        "shoppers": customers.withColumn("reason", fine),
        "product_catalog": catalog.withColumn("reason", fine),
        "store_transactions": bought,
        "store_transaction_details": lines,
    }


def clean_store(
    shoppers: DataFrame, catalog: DataFrame, transactions: DataFrame, details: DataFrame, path: str
) -> DataFrame:
    """Clean the four tables into ``path`` and account for every raw row.

    One row per table and outcome found: ``copy``, one of :data:`REASONS` or ``clean``, with ``row_count``
    and ``changed_rows``, the clean rows in which any text changed. The counts come from what was written, and a
    table's add up to its raw rows. Earlier output stays readable by version; see :class:`CleanStore`.
    """
    spark = shoppers.sparkSession
    store = CleanStore(spark, path)
    raw = dict(zip(TABLES, (shoppers, catalog, transactions, details)))
    outcomes = []
    for name, rows in judged_tables(*raw.values()).items():
        store.save(name, rows)
        clean = store.clean(name).read().agg(F.count(F.lit(1)).alias("n"), F.count_if("text_changed").alias("changed")).first()
        broken = {r["reason"]: r["count"] for r in store.quarantine(name).read().groupBy("reason").count().collect()}
        outcomes.append((name, "copy", raw[name].count() - clean["n"] - sum(broken.values()), 0))
        outcomes += [(name, reason, n, 0) for reason, n in broken.items()]
        outcomes.append((name, "clean", clean["n"], clean["changed"]))
    return spark.createDataFrame([o for o in outcomes if o[2]], "table_name string, outcome string, row_count long, changed_rows long")


def _trimmed(c: str) -> str:
    return f"trim({c}, ' ' || chr(160))"


def _store_cleaning_sql() -> str:
    from cartwheel.operators.features import CANONICAL_CATEGORY_SQL, PAD5_SQL

    forms = {"zip": PAD5_SQL(_trimmed("zip")), "payment": f"lower({_trimmed('payment')})", "category": CANONICAL_CATEGORY_SQL(_trimmed("category"))}

    def changed(name: str) -> str:
        texts = [f.name for f in RAW_TABLES[name].fields if f.dataType == T.StringType()]
        return " OR ".join(f"{forms.get(c, _trimmed(c))} IS DISTINCT FROM {c}" for c in texts)

    return f"""
WITH people AS (SELECT * FROM shoppers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1),
bought AS (
  SELECT t.*, count(*) OVER (PARTITION BY transaction_id) AS copies,
         row_number() OVER (PARTITION BY transaction_id) AS r,
         t.customer_id IS NOT NULL AND t.customer_id IN (SELECT customer_id FROM shoppers) AS fine
  FROM store_transactions t
),
lines AS (
  SELECT l.*, CAST(ceil(l.saved / CASE WHEN t.run_id = l.run_id THEN t.copies ELSE 1 END) AS BIGINT) AS kept,
         coalesce(t.fine, false) AS sold, l.product_id IS NOT NULL AND l.product_id IN (SELECT product_id FROM product_catalog) AS listed
  FROM (SELECT transaction_id, run_id, product_id, product_price, product_sale, product_display, count(*) AS saved
        FROM store_transaction_details GROUP BY ALL) l
  LEFT JOIN bought t ON l.transaction_id = t.transaction_id AND t.r = 1
),
outcomes AS (
  SELECT 'shoppers' AS table_name, 'clean' AS outcome, 1 AS n, {changed("shoppers")} AS changed FROM people
  UNION ALL SELECT 'shoppers', 'copy', (SELECT count(*) FROM shoppers) - (SELECT count(*) FROM people), false
  UNION ALL SELECT 'product_catalog', 'clean', 1, {changed("product_catalog")} FROM product_catalog
  UNION ALL SELECT 'store_transactions', CASE WHEN r > 1 THEN 'copy' WHEN fine THEN 'clean' ELSE 'unknown_customer' END, 1,
                   r = 1 AND fine AND ({changed("store_transactions")}) FROM bought
  UNION ALL SELECT 'store_transaction_details', 'copy', saved - kept, false FROM lines
  UNION ALL SELECT 'store_transaction_details',
                   CASE WHEN NOT sold THEN 'unknown_transaction' WHEN listed THEN 'clean' ELSE 'unknown_product' END, kept,
                   sold AND listed AND ({changed("store_transaction_details")}) FROM lines
)
SELECT table_name, outcome, CAST(sum(n) AS BIGINT) AS row_count, CAST(coalesce(sum(n) FILTER (WHERE changed), 0) AS BIGINT) AS changed_rows
FROM outcomes GROUP BY ALL HAVING sum(n) > 0
"""


# Equivalent SQL (DuckDB dialect) of the accounts that a cleaning run returns.
STORE_CLEANING_SQL = _store_cleaning_sql()
