"""Saved simulation runs: the latest complete run, re-saved copies and line counts.

Runs save every transaction row and every item line; a transaction re-saved k
times has each of its lines k times over. The helpers here pick the newest run
present in both fact tables, collapse re-saved transaction rows and divide line
occurrences by the copy count, so every downstream job sees one basket per
transaction.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TX_COLUMNS = ["transaction_id", "run_id", "customer_id", "purchase_time", "total_price", "payment"]
# Item lines that one task groups and joins to their transactions.
LINES_PER_PARTITION = 250_000
LINE_COLUMNS = ["product_id", "product_price", "product_sale", "product_display"]


def latest_complete_run(transactions: DataFrame, details: DataFrame) -> int | None:
    """Highest run_id present in both fact tables, or None when they share none.

    Only the distinct run ids of each table are compared, a tiny aggregate.
    The id reaches the driver so later scans filter on a literal, which Spark
    pushes into the Parquet reader and uses for partition pruning.
    """
    t = transactions.select("run_id").where(F.col("run_id").isNotNull()).distinct()
    d = details.select("run_id").where(F.col("run_id").isNotNull()).distinct()
    row = t.join(d, "run_id").agg(F.max("run_id").alias("run_id")).first()
    return None if row is None else row["run_id"]


def require_latest_run(transactions: DataFrame, details: DataFrame) -> int:
    run = latest_complete_run(transactions, details)
    if run is None:
        raise ValueError("no run is present in both store_transactions and store_transaction_details")
    return run


def line_partitions(details: DataFrame) -> int:
    """Partitions for ``details``, so that a task's lines stay as many however large the table is."""
    return max(1, -(-details.count() // LINES_PER_PARTITION))


def distinct_transactions(transactions: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per transaction_id with its columns and ``copies``, the number of saved rows.

    Rows equal in transaction_id are exact copies, so any row's values stand for all. With ``parts``, the rows
    are hash-partitioned on transaction_id into so many partitions, where lines spread alike join them in place.
    """
    spread = transactions if parts is None else transactions.repartition(parts, "transaction_id")
    return spread.groupBy("transaction_id").agg(
        *[F.any_value(c).alias(c) for c in TX_COLUMNS[1:]],
        F.count(F.lit(1)).alias("copies"),
    )


def divided_lines(details: DataFrame, tx: DataFrame, parts: int | None = None) -> DataFrame:
    """Distinct item lines with ``occurrences``: raw occurrences divided by the transaction's copies.

    ``tx`` is the output of :func:`distinct_transactions`. Division rounds up, so
    a line seen fewer times than its transaction was saved still counts once.
    A line without a transaction row keeps its raw count. The lines are
    hash-partitioned on transaction_id first, so grouping the line and joining
    the transaction need a single shuffle of the detail table, if ``tx`` has as
    many partitions. Their number is ``parts``, or follows the number of lines.
    """
    counted = (
        details.repartition(parts or line_partitions(details), "transaction_id")
        .groupBy("transaction_id", *LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("raw_occurrences"))
    )
    k = F.coalesce(F.col("copies"), F.lit(1))
    return (
        counted.join(tx.select("transaction_id", "copies"), "transaction_id", "left")
        .withColumn("occurrences", ((F.col("raw_occurrences") + k - 1) / k).cast("long"))
        .drop("raw_occurrences")
    )


def require_run(transactions: DataFrame, details: DataFrame, run_id: int) -> int:
    """``run_id``, or an error if either fact table lacks it."""
    for name, rows in (("transactions", transactions), ("details", details)):
        if rows.where(F.col("run_id") == run_id).isEmpty():
            raise ValueError(f"run {run_id} has no {name}")
    return run_id


class LatestRun:
    """The newest complete run of a pair of fact tables, or the one named by ``run_id``, deduplicated."""

    def __init__(self, transactions: DataFrame, details: DataFrame, run_id: int | None = None):
        self.run_id = require_latest_run(transactions, details) if run_id is None else run_id
        self.raw_transactions = transactions.where(F.col("run_id") == F.lit(self.run_id))
        self.raw_details = details.where(F.col("run_id") == F.lit(self.run_id))

    @cached_property
    def parts(self) -> int:
        """Partitions of both tables by transaction_id; lines and transactions then meet without another shuffle."""
        return line_partitions(self.raw_details)

    @property
    def transactions(self) -> DataFrame:
        """One row per transaction_id of the run, with ``copies``."""
        return distinct_transactions(self.raw_transactions, self.parts)

    @property
    def lines(self) -> DataFrame:
        """Distinct lines of the run with ``occurrences`` and the transaction's ``copies``."""
        return divided_lines(self.raw_details, self.transactions, self.parts)

    @property
    def known_lines(self) -> DataFrame:
        """Lines of transactions that have a transaction row in the run."""
        return self.lines.where(F.col("copies").isNotNull())


    def between(self, start: str | None = None, end: str | None = None) -> LatestRun:
        """The run's purchases from the time ``start`` on and before ``end``, with their lines; undated ones are left out."""
        kept = self.raw_transactions.where("purchase_time is not null")
        if start is not None:
            kept = kept.where(F.col("purchase_time") >= F.lit(start).cast("timestamp_ntz"))
        if end is not None:
            kept = kept.where(F.col("purchase_time") < F.lit(end).cast("timestamp_ntz"))
        return LatestRun(kept, self.raw_details, self.run_id)


def run_inventory(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """One row per run_id in either table with raw and distinct row counts.

    Columns: run_id, transaction_rows, distinct_transactions, line_rows, complete, next_run_id.
    """
    t = transactions.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("transaction_rows"),
        F.count_distinct("transaction_id").alias("distinct_transactions"),
        F.lit(True).alias("_in_t"),
    )
    d = details.groupBy("run_id").agg(F.count(F.lit(1)).alias("line_rows"), F.lit(True).alias("_in_d"))
    upcoming = next_run_id(transactions, details)
    return t.join(d, "run_id", "full").select(
        F.col("run_id").cast("int").alias("run_id"),
        F.coalesce("transaction_rows", F.lit(0)).cast("long").alias("transaction_rows"),
        F.coalesce("distinct_transactions", F.lit(0)).cast("long").alias("distinct_transactions"),
        F.coalesce("line_rows", F.lit(0)).cast("long").alias("line_rows"),
        (F.coalesce("_in_t", F.lit(False)) & F.coalesce("_in_d", F.lit(False))).alias("complete"),
        F.lit(upcoming).cast("int").alias("next_run_id"),
    )


def next_run_id(transactions: DataFrame, details: DataFrame | None = None) -> int:
    """Highest run_id in the given tables plus one; 1 when there are no runs."""
    ids = transactions.select("run_id")
    if details is not None:
        ids = ids.unionByName(details.select("run_id"))
    row = ids.agg(F.max("run_id")).first()
    return 1 if row is None or row[0] is None else int(row[0]) + 1


def latest_run_scan(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """Transactions of the newest complete run, once each, with their line counts."""
    run = LatestRun(transactions, details)
    per_tx = run.lines.groupBy("transaction_id").agg(F.sum("occurrences").alias("line_count"))
    return run.transactions.join(per_tx, "transaction_id", "left").select(
        *TX_COLUMNS, F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count")
    )


# Equivalent SQL (DuckDB dialect) for the latest complete run, as common table
# expressions: latest(run_id), run_tx (one row per transaction with copies) and
# run_lines (distinct lines with occurrences divided by copies, rounded up).
LATEST_RUN_CTES_SQL = """
latest AS (
  SELECT max(t.run_id) AS run_id
  FROM (SELECT DISTINCT run_id FROM store_transactions WHERE run_id IS NOT NULL) t
  JOIN (SELECT DISTINCT run_id FROM store_transaction_details WHERE run_id IS NOT NULL) d
    ON t.run_id = d.run_id
),
run_tx AS (
  SELECT transaction_id, any_value(run_id) AS run_id, any_value(customer_id) AS customer_id,
         any_value(purchase_time) AS purchase_time, any_value(total_price) AS total_price,
         any_value(payment) AS payment, count(*) AS copies
  FROM store_transactions
  WHERE run_id = (SELECT run_id FROM latest)
  GROUP BY transaction_id
),
run_lines AS (
  SELECT l.transaction_id, l.product_id, l.product_price, l.product_sale, l.product_display,
         t.copies, CAST(ceil(l.n / coalesce(t.copies, 1)) AS BIGINT) AS occurrences
  FROM (SELECT transaction_id, product_id, product_price, product_sale, product_display,
               count(*) AS n
        FROM store_transaction_details
        WHERE run_id = (SELECT run_id FROM latest)
        GROUP BY transaction_id, product_id, product_price, product_sale, product_display) l
  LEFT JOIN run_tx t ON l.transaction_id = t.transaction_id
)
"""

LATEST_RUN_SCAN_SQL = (
    "WITH "
    + LATEST_RUN_CTES_SQL
    + """
SELECT t.transaction_id, t.run_id, t.customer_id, t.purchase_time, t.total_price, t.payment,
       CAST(coalesce(l.line_count, 0) AS BIGINT) AS line_count
FROM run_tx t
LEFT JOIN (SELECT transaction_id, sum(occurrences) AS line_count FROM run_lines GROUP BY 1) l
  ON t.transaction_id = l.transaction_id
"""
)

RUN_INVENTORY_SQL = """
WITH t AS (SELECT run_id, count(*) AS transaction_rows,
                  count(DISTINCT transaction_id) AS distinct_transactions
           FROM store_transactions GROUP BY run_id),
d AS (SELECT run_id, count(*) AS line_rows FROM store_transaction_details GROUP BY run_id),
m AS (SELECT coalesce(max(run_id), 0) + 1 AS next_run_id
      FROM (SELECT run_id FROM store_transactions UNION ALL
            SELECT run_id FROM store_transaction_details))
SELECT CAST(coalesce(t.run_id, d.run_id) AS INT) AS run_id,
       CAST(coalesce(t.transaction_rows, 0) AS BIGINT) AS transaction_rows,
       CAST(coalesce(t.distinct_transactions, 0) AS BIGINT) AS distinct_transactions,
       CAST(coalesce(d.line_rows, 0) AS BIGINT) AS line_rows,
       (t.run_id IS NOT NULL AND d.run_id IS NOT NULL) AS complete,
       CAST((SELECT next_run_id FROM m) AS INT) AS next_run_id
FROM t FULL OUTER JOIN d ON t.run_id = d.run_id
"""
