"""Nearest-neighbour search and voting.

Exact search is a blocked nested loop: query rows and reference rows are
hashed into blocks of bounded size, every (query block, reference block) pair
is cogrouped, and a vectorised NumPy kernel keeps only the k nearest per
query. Each query therefore leaves at most k candidates per reference block,
and a last ranking per query keeps the overall k. No row pair is ever
materialised as a Spark row, and no group exceeds two blocks.

Approximate search (inverted-file style) clusters the reference rows, sends
each query only to its nearest cells, and runs the same blocked kernel inside
them, so the work per query falls by the share of cells it skips.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows in one block of queries or of reference rows.
BLOCK_ROWS = 4096

NEIGHBOUR_SCHEMA = "part long, qid long, tid long, label string, dist double"


def _top_k_kernel(k: int):
    def kernel(key, q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        cols = {"part": [], "qid": [], "tid": [], "label": [], "dist": []}
        if q.empty or t.empty:
            return _typed(cols)
        qx = np.stack(q["x"].to_numpy()).astype(float)
        tx = np.stack(t["x"].to_numpy()).astype(float)
        tid = t["tid"].to_numpy()
        lab = t["label"].to_numpy()
        part = q["part"].to_numpy()
        qid = q["qid"].to_numpy()
        kk = min(k, len(t))
        tt, qq = (tx**2).sum(axis=1), (qx**2).sum(axis=1)
        found = []
        # Half a million distances at a time. A matrix product finds all that may belong to the k nearest, with room for
        # its rounding; only those get their exact distance.
        step = max(1, 500_000 // len(t))
        for s in range(0, len(q), step):
            chunk = slice(s, s + step)
            rough = qq[chunk, None] + tt - 2 * qx[chunk] @ tx.T
            room = 1e-12 * (qq[chunk] + tt.max())
            cut = np.partition(rough, kk - 1, axis=1)[:, kk - 1] + room
            row, col = np.nonzero(rough <= cut[:, None])
            d2 = ((qx[s + row] - tx[col]) ** 2).sum(axis=1)
            order = np.lexsort((tid[col], d2, row))
            row, col, d2 = row[order], col[order], d2[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < kk
            found.append((s + row[kept], col[kept], np.sqrt(d2[kept])))
        row, col, dist = (np.concatenate(c) for c in zip(*found))
        return _typed({"part": part[row], "qid": qid[row], "tid": tid[col], "label": lab[col], "dist": dist})

    return kernel


def _typed(cols: dict) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "part": pd.Series(cols["part"], dtype="int64"),
            "qid": pd.Series(cols["qid"], dtype="int64"),
            "tid": pd.Series(cols["tid"], dtype="int64"),
            "label": pd.Series(cols["label"], dtype="object"),
            "dist": pd.Series(cols["dist"], dtype="float64"),
        }
    )


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def nearest_neighbours(
    queries: DataFrame, reference: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The k nearest reference rows of every query, within the same ``part``.

    ``queries``: part, qid, x (array<double>); ``reference``: part, tid, label, x.
    Result: part, qid, rank (1..k), tid, label, dist; distance ties go to the smaller tid.
    """
    nq = queries.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    nt = reference.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    if nq == 0 or nt == 0:
        spark = queries.sparkSession
        return spark.createDataFrame([], "part long, qid long, rank int, tid long, label string, dist double")
    qb, tb = _blocks(nq, block_rows), _blocks(nt, block_rows)
    # Both sides need block numbers of the same type: equal numbers of different types hash to different tasks.
    q = queries.select(
        "part", "qid", "x", F.pmod(F.xxhash64("qid"), F.lit(qb)).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(tb - 1))).alias("tb"),
    )
    t = reference.select(
        "part", "tid", "label", "x", F.pmod(F.xxhash64("tid"), F.lit(tb)).cast("int").alias("tb"),
        F.explode(F.sequence(F.lit(0), F.lit(qb - 1))).alias("qb"),
    )
    # The rows are few but each pair of blocks is much work, so the number of tasks must not follow from the size of the rows.
    tasks = 4 * queries.sparkSession.sparkContext.defaultParallelism
    cand = (
        q.repartition(tasks, "part", "qb", "tb")
        .groupBy("part", "qb", "tb")
        .cogroup(t.repartition(tasks, "part", "qb", "tb").groupBy("part", "qb", "tb"))
        .applyInPandas(_top_k_kernel(k), NEIGHBOUR_SCHEMA)
    )
    w = Window.partitionBy("part", "qid").orderBy("dist", "tid")
    return cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def vote(neighbours: DataFrame, k: int, weighting: str) -> DataFrame:
    """Prediction per (part, qid) from the first k neighbours.

    Uniform votes count neighbours; distance votes weigh them by 1 / d, and
    neighbours at distance 0 take the whole vote. Ties go to the label ascending.
    """
    nb = neighbours.where(F.col("rank") <= k)
    if weighting == "distance":
        has_exact = F.max(F.when(F.col("dist") == 0, 1).otherwise(0)).over(Window.partitionBy("part", "qid"))
        nb = nb.withColumn("_exact", has_exact).withColumn(
            "w",
            F.when(F.col("_exact") == 1, F.when(F.col("dist") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
                1.0 / F.col("dist")
            ),
        )
    else:
        nb = nb.withColumn("w", F.lit(1.0))
    tally = nb.groupBy("part", "qid", "label").agg(F.sum("w").alias("w"))
    best = Window.partitionBy("part", "qid").orderBy(F.desc("w"), F.asc("label"))
    return (
        tally.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("part", "qid", F.col("label").alias("prediction"))
    )
