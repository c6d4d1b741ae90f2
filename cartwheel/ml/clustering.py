"""Behaviour clusters of customers: k-means and divisive (bisecting) k-means.

The behaviour vector is standardised with population statistics (a constant
input becomes 0). k-means restarts from several seeds and keeps the lowest
within-cluster sum of squares; restarts run at the same time, with zero tolerance, so the returned
assignment is a fixed point where every customer's own centre is nearest.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.ml.classifiers import fit_scaler
from cartwheel.ml.matrix import packed
from cartwheel.ml.training import search_parallelism
from cartwheel.schemas import PROMOTION_COLUMNS
from cartwheel.session import new_workspace

BEHAVIOUR_COLUMNS = [
    "purchase_count", "total_spent", "avg_spent", "avg_var", "products_purchased", "avg_price",
] + PROMOTION_COLUMNS


def behaviour_vectors(features: DataFrame, cols: list[str] = BEHAVIOUR_COLUMNS) -> DataFrame:
    """``customer_id, x, features``: the standardised behaviour vector of each customer."""
    rows = features.select("customer_id", F.array(*[F.col(c).cast("double") for c in cols]).alias("x"))
    scaler = fit_scaler(rows)
    return scaler.transform(rows).withColumn("features", array_to_vector("x"))


def _compact_ids(assigned: DataFrame, col: str = "prediction") -> DataFrame:
    """Renumber the non-empty clusters 0, 1, ... in the order of their original ids."""
    ids = assigned.select(col).distinct()
    ids = ids.withColumn("cluster", (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int"))
    return assigned.join(F.broadcast(ids), col).drop(col)


def kmeans_segments(features: DataFrame, k: int = 6, seed: int = 42, restarts: int = 10, save_path: str | None = None):
    """Cluster assignment ``customer_id, cluster`` and the fitted model with its centres."""
    path = new_workspace(features.sparkSession, "behaviour")
    behaviour_vectors(features).write.parquet(path)
    saved = features.sparkSession.read.parquet(path)
    data = packed(saved)

    def fit(restart: int):
        return KMeans(k=k, seed=seed + restart, tol=0.0, maxIter=300, featuresCol="features").fit(data)

    with ThreadPoolExecutor(max_workers=search_parallelism(features.sparkSession)) as pool:
        best = min(pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost)
    if save_path is not None:
        best.write().save(save_path)
    assigned = best.transform(saved).select("customer_id", "prediction")
    return _compact_ids(assigned), best


def _cluster_sse(assigned: DataFrame) -> dict[int, tuple[int, float]]:
    """Rows and within-cluster sum of squares per cluster, from per-position sums."""
    cells = assigned.select("cluster", F.posexplode("x").alias("pos", "v"))
    per = cells.groupBy("cluster", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"), F.sum(F.col("v") * F.col("v")).alias("ss")
    )
    out: dict[int, list] = {}
    for r in per.collect():
        n, sse = out.get(r["cluster"], (r["n"], 0.0))
        out[r["cluster"]] = (r["n"], sse + r["ss"] - r["s"] * r["s"] / r["n"])
    return out


def divisive_kmeans(data: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Top-down clustering: repeatedly split the cluster with the largest sum of squares by 2-means.

    Returns ``data`` with a ``cluster`` column; stops early when no cluster can be split.
    """
    assigned = data.withColumn("cluster", F.lit(0)).persist()
    for new_id in range(1, k):
        sse = _cluster_sse(assigned)
        splittable = [(v[1], c) for c, v in sse.items() if v[0] >= 2 and v[1] > 1e-12]
        if not splittable:
            break
        _, target = max(splittable)
        rows = assigned.where(F.col("cluster") == target)
        model = KMeans(k=2, seed=seed, featuresCol="features", predictionCol="_half").fit(rows)
        nxt = (
            model.transform(assigned)
            .withColumn("cluster", F.when((F.col("cluster") == target) & (F.col("_half") == 1), F.lit(new_id)).otherwise(F.col("cluster")))
            .drop("_half")
            .persist()
        )
        nxt.count()
        assigned.unpersist()
        assigned = nxt
    return assigned


def hierarchical_segments(features: DataFrame, k: int = 6, seed: int = 42, save_path: str | None = None):
    """Divisive clustering into up to ``k`` groups with each group's size and spending profile."""
    data = behaviour_vectors(features).persist()
    clustered = divisive_kmeans(data, k, seed)
    if save_path is not None:
        centres = clustered.select("cluster", F.posexplode("x").alias("pos", "v")).groupBy("cluster", "pos").agg(
            F.avg("v").alias("centre")
        )
        centres.write.mode("errorifexists").parquet(save_path + "/centres")
    assigned = _compact_ids(clustered.select("customer_id", F.col("cluster").alias("prediction")))
    model = None
    prof = assigned.join(features.select("customer_id", "total_spent", "purchase_count"), "customer_id")
    # Cluster profiles are aggregated first and joined back: a window per
    # cluster would put a whole (possibly huge) cluster into one task.
    sizes = prof.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("cluster_customers"),
        F.avg("total_spent").alias("mean_total_spent"),
        F.avg("purchase_count").alias("mean_purchase_count"),
    )
    return assigned.join(F.broadcast(sizes), "cluster").select(
        "customer_id", "cluster", "cluster_customers", "mean_total_spent", "mean_purchase_count"
    ), model


def cluster_profile(assignment: DataFrame, features: DataFrame) -> DataFrame:
    """Per cluster and recorded segment: customers, share of the cluster and the cluster's spending means."""
    rows = assignment.join(features, "customer_id")
    per_cluster = rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_customers"),
        F.avg("total_spent").alias("mean_total_spent"),
        F.avg("purchase_count").alias("mean_purchase_count"),
        F.avg("avg_price").alias("mean_avg_price"),
    )
    per_seg = rows.groupBy("cluster", "buyer_habit_spend").agg(F.count(F.lit(1)).alias("customers"))
    return per_seg.join(per_cluster, "cluster").select(
        F.col("cluster").cast("int"), "buyer_habit_spend", F.col("customers").cast("long"),
        F.col("cluster_customers").cast("long"), (F.col("customers") / F.col("cluster_customers")).alias("share"),
        "mean_total_spent", "mean_purchase_count", "mean_avg_price",
    )
