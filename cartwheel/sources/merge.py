"""Keyed upserts into a versioned table.

Each merge writes a new version: stored rows whose key is not in the incoming
rows, plus one incoming row per key. Incoming rows equal in the key are
copies, so any one stands for all; merging the same rows again reproduces
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.versioned import VersionedTable


class KeyedTable:
    """A table with one row per key, changed only by :meth:`merge`."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str):
        self.key = key
        self.table = VersionedTable(spark, path, schema)
        self.schema = schema

    def current(self) -> DataFrame:
        if self.table.latest_version() is None:
            return self.table.spark.createDataFrame([], self.schema)
        return self.table.read()

    def merge(self, updates: DataFrame) -> str:
        """Upsert ``updates`` by key; returns the new version id."""
        cols = [f.name for f in self.schema.fields]
        incoming = updates.groupBy(self.key).agg(*[F.any_value(c).alias(c) for c in cols if c != self.key])
        kept = self.current().join(incoming.select(self.key), self.key, "left_anti")
        return self.table.write(kept.select(*cols).unionByName(incoming.select(*cols)))

    def read(self) -> DataFrame:
        return self.current()


# Equivalent SQL (DuckDB dialect): the transaction table after merging every saved row.
TRANSACTIONS_MERGE_SQL = """
SELECT transaction_id, any_value(run_id) AS run_id, any_value(customer_id) AS customer_id,
       any_value(purchase_time) AS purchase_time, any_value(total_price) AS total_price,
       any_value(payment) AS payment
FROM store_transactions GROUP BY transaction_id
"""
