"""Streaming jobs over a folder of raw store tables, each run to the end of the available input.

Each job runs its stream twice on the same checkpoint, as a stopped and
restarted deployment would; the second run finds no new input, so the result
shows that a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import new_workspace
from cartwheel.streaming import transactions as st


def streaming_transaction_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_workspace(spark, "stream-dedup")
    for _ in range(2):
        tx, _, _ = st.stream_sources(spark, tables_dir)
        result = st.run_transaction_dedup(tx, out)
    return result


def streaming_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_workspace(spark, "stream-totals")
    for _ in range(2):
        tx, _, _ = st.stream_sources(spark, tables_dir)
        result = st.run_customer_totals(tx, out)
    return result


def streaming_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_workspace(spark, "stream-daily")
    for _ in range(2):
        tx, _, _ = st.stream_sources(spark, tables_dir)
        result = st.run_daily_revenue(tx, out)
    return result


def streaming_feature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_workspace(spark, "stream-features")
    for _ in range(2):
        tx, lines, catalog = st.stream_sources(spark, tables_dir)
        result = st.run_feature_upsert(st.transaction_events(tx, lines, catalog), out)
    return result
