"""Rows that clean tables don't have: unknown categories, constant features, broken writes, odd text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.ml import classifiers, matrix
from cartwheel.operators import mix, reports, sketches
from cartwheel.plans.jobs import latest_run, raw
from cartwheel.schemas import STORE_TRANSACTION_DETAILS, STORE_TRANSACTIONS
from cartwheel.sources import csv
from cartwheel.sources.versioned import VersionedTable
from cartwheel.streaming.transactions import run_feature_upsert, run_transaction_dedup, stream_table, transaction_events


def test_unknown_category_is_ranked(spark, sf0001):
    run = latest_run(raw(spark, sf0001))
    catalog = spark.read.parquet(f"{sf0001}/product_catalog.parquet").withColumn(
        "category", F.when(F.col("product_id") == 17, " Toys ").otherwise(F.col("category"))
    )
    assert mix.category_ranking(run, catalog).where("category = 'Toys'").count() > 0


def test_constant_feature_has_no_correlation(spark):
    rows = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0)], "a double, b double, c double")
    found = {(r[0], r[1]): r[2] for r in reports.feature_correlation(rows, ["a", "b", "c"]).collect()}
    assert found["a", "b"] is None and found["a", "c"] == pytest.approx(1.0)


def test_daily_customers_are_close_on_every_day(spark, odd):
    run = latest_run(raw(spark, odd))
    exact = run.transactions.where("purchase_time is not null").groupBy(F.to_date("purchase_time").alias("sale_date"))
    exact = {r[0]: r[1] for r in exact.agg(F.count_distinct("customer_id")).collect()}
    for r in sketches.approx_daily_distinct_customers(run).collect():
        assert abs(r["customers_estimate"] - exact[r["sale_date"]]) <= 0.05 * exact[r["sale_date"]]


def test_replayed_version_holds_each_row_once(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "a long")
    table = VersionedTable(spark, str(tmp_path / "t"), rows.schema)
    # What a write leaves behind when it stops before its commit.
    rows.withColumn("version", F.lit("0001")).write.partitionBy("version").parquet(table.path)
    table.write(rows, "0001")
    table.write(rows, "0002")
    assert [table.read(v).count() for v in ("0001", "0002")] == [2, 2]


def test_csv_keeps_newlines_empty_text_and_nulls(spark, tmp_path):
    rows = [("two\nlines", ""), (None, ' a "b", '), ("", None)]
    csv.csv_sink(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "c"))
    found = csv.csv_scan(spark, str(tmp_path / "c"), spark.createDataFrame([], "a string, b string").schema)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows))


def test_missing_model_input_is_an_error(spark):
    rows = spark.createDataFrame([(7, "a", None)], "customer_id long, segment string, age double")
    rows = rows.withColumnRenamed("segment", matrix.LABEL_COLUMN)
    with pytest.raises(Exception, match="missing model input for customer 7"):
        matrix.feature_matrix(rows, ["age"]).collect()


def test_svm_fits_a_fold_without_a_label(spark):
    rows = [(i, "a" if i % 2 else "c", [float(i % 2), float(i)]) for i in range(20)]
    train = spark.createDataFrame(rows, "customer_id long, label string, x array<double>")
    assert classifiers.present_levels(train, ["a", "b", "c"]) == ["a", "c"]
    classifiers.LinearSVM(1.0).fit(train, ["a", "b", "c"])


def test_stream_reads_a_table_saved_as_a_folder(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/store_transactions.parquet")
    table.repartition(4).write.parquet(str(tmp_path / "in/store_transactions.parquet"))
    counts = []
    for name, folder in (("file", sf0001), ("folder", str(tmp_path / "in"))):
        stream = stream_table(spark, folder, "store_transactions", STORE_TRANSACTIONS, files_per_batch=2)
        counts.append(run_transaction_dedup(stream, str(tmp_path / name)).count())
    assert counts[0] == counts[1] == table.select("transaction_id").distinct().count()


def test_feature_stream_takes_rows_in_any_order_and_restarts(spark, sf0001, tmp_path):
    """Copies, and lines before or after their transaction, arrive over several micro-batches and two runs."""
    tables = {"store_transactions": STORE_TRANSACTIONS, "store_transaction_details": STORE_TRANSACTION_DETAILS}
    catalog = spark.read.parquet(f"{sf0001}/product_catalog.parquet")

    def features(folder, out, files_per_batch=None):
        tx, lines = (stream_table(spark, folder, name, schema, files_per_batch) for name, schema in tables.items())
        rows = run_feature_upsert(transaction_events(tx, lines, catalog), out).collect()
        return {r["customer_id"]: (r["purchase_count"], r["products_purchased"], r["promoted_items"], round(r["total_spent"] or 0, 4)) for r in rows}

    for seed in (1, 2):  # the second half arrives after the first run has ended
        for name in tables:
            half = spark.read.parquet(f"{sf0001}/{name}.parquet").where(f"pmod(xxhash64(*), 2) = {seed - 1}")
            half.repartition(2).write.mode("append").parquet(str(tmp_path / "in" / f"{name}.parquet"))
        found = features(str(tmp_path / "in"), str(tmp_path / "parts"), files_per_batch=1)
    assert found == features(sf0001, str(tmp_path / "whole")) and found
