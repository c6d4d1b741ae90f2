"""Rows are spread and packed so that each task's work fits it. All rows here are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from cartwheel.ml import classifiers, clustering, training
from cartwheel.ml.matrix import INPUT_COLUMNS, LABEL_COLUMN
from cartwheel.ml.neighbours import nearest_neighbours
from cartwheel.operators import ranking, sampling
from cartwheel.sources import cleaning, runs


def test_lines_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(runs, "LINES_PER_PARTITION", 100)
    lines = spark.range(1000).select(
        F.col("id").alias("transaction_id"), F.lit(1).alias("product_id"), F.lit(2.0).alias("product_price"),
        F.lit(True).alias("product_sale"), F.lit(False).alias("product_display"),
    )
    transactions = spark.range(1000).select(F.col("id").alias("transaction_id"), F.lit(1).alias("copies"))
    divided = runs.divided_lines(lines, transactions)
    assert divided.rdd.getNumPartitions() == 10 and divided.count() == 1000


def test_transactions_and_their_lines_are_spread_alike(spark, monkeypatch):
    monkeypatch.setattr(runs, "LINES_PER_PARTITION", 100)
    monkeypatch.setattr(cleaning, "broadcast_if_small", F.broadcast)
    bought = spark.range(1000).select(
        F.col("id").cast("string").alias("transaction_id"), F.lit(1).alias("run_id"), F.col("id").alias("customer_id"),
        F.lit(None).cast("timestamp_ntz").alias("purchase_time"), F.lit(2.0).alias("total_price"), F.lit("card").alias("payment"),
    )
    sold = bought.select(
        "transaction_id", "run_id", F.lit(1).cast("long").alias("product_id"), F.lit(2.0).alias("product_price"),
        F.lit(True).alias("product_sale"), F.lit(False).alias("product_display"),
    )
    run = runs.LatestRun(bought, sold, 1)
    assert run.transactions.rdd.getNumPartitions() == run.lines.rdd.getNumPartitions() == 10
    assert run.lines.where("copies = 1 and occurrences = 1").count() == 1000
    people = bought.select("customer_id")
    judged = cleaning.judged_tables(people, sold.select("product_id").distinct(), bought, sold)
    assert [judged[t].rdd.getNumPartitions() for t in ("store_transactions", "store_transaction_details")] == [10, 10]
    assert judged["store_transaction_details"].where("reason is null").count() == 1000


def test_clustering_packs_small_inputs(spark, monkeypatch):
    seen = []

    class Watched(KMeans):
        def fit(self, dataset):
            seen.append(dataset.rdd.getNumPartitions())
            return super().fit(dataset)

    monkeypatch.setattr(clustering, "KMeans", Watched)
    columns = [(F.col("id") % (i + 7)).cast("double").alias(c) for i, c in enumerate(clustering.BEHAVIOUR_COLUMNS)]
    rows = spark.range(200).repartition(16).select(F.col("id").alias("customer_id"), *columns)
    assignment, _ = clustering.kmeans_segments(rows, restarts=2)
    assert seen == [1, 1] and assignment.count() == 200


def test_split_rows_do_not_carry_the_plan_that_made_them(spark, capsys):
    inputs = [(F.col("id") % (i + 2)).alias(c) for i, c in enumerate(INPUT_COLUMNS)]
    label = F.concat(F.lit("label "), F.col("id") % 2).alias(LABEL_COLUMN)
    data = training.prepare(spark.range(100).select(F.col("id").alias("customer_id"), *inputs, label))
    data.train.explain()
    plan = capsys.readouterr().out
    assert "parquet" in plan and "Join" not in plan
    assert (data.train.count(), data.test.count(), data.levels) == (80, 20, ["label 0", "label 1"])


def test_neighbours_at_equal_distance_come_by_id(spark):
    rng = np.random.default_rng(3)
    points = rng.integers(0, 4, size=(300, 3)).astype(float)
    queries = spark.createDataFrame([(0, i, p.tolist()) for i, p in enumerate(points[:40])], "part long, qid long, x array<double>")
    reference = spark.createDataFrame([(0, i, "a", p.tolist()) for i, p in enumerate(points)], "part long, tid long, label string, x array<double>")
    found = nearest_neighbours(queries, reference, 5, block_rows=70).orderBy("qid", "rank").collect()
    for q in range(40):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        wanted = np.lexsort((np.arange(300), distance))[:5]
        assert [(r["tid"], r["dist"]) for r in found if r["qid"] == q] == [(t, distance[t]) for t in wanted]


def test_draws_are_made_in_many_tasks(spark):
    requests = spark.range(40).select("id", F.lit(1000).alias("n"))
    draws = sampling.explode_counts(requests, "n", "draw_no")
    tasks = draws.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 40_000


def test_buckets_follow_the_order_of_values(spark):
    rows = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (5.0,), (9.0,), (float("nan"),), (None,)], "v double")
    found = rows.select(ranking._bucket_expr(F.col("v"), [2.0, 5.0]).alias("b")).collect()
    assert [r["b"] for r in found] == [1, 2, 3, 4, 5, 5, 6]


def test_forests_spread_their_rows(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "FOREST_ROWS_PER_TASK", 50)
    rows = spark.range(200).coalesce(1)
    assert classifiers._spread(rows).rdd.getNumPartitions() == 4 and classifiers._spread(rows).count() == 200
    assert classifiers._spread(rows.limit(50)).rdd.getNumPartitions() == 1
