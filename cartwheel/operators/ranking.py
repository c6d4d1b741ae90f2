"""Exact ranks and quantiles without funnelling a large group through one task.

A window partitioned by a label with six values runs in at most six tasks, and
a global ``row_number`` runs in one. Instead, rows are cut into buckets that
are monotone in the sort order; a window ranks rows only inside each
(group, bucket), and a running count over the small (group, bucket) table
turns local ranks into exact global ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import broadcast_if_small

# Buckets used when the sort key is a uniform hash value in (0, 1).
HASH_BUCKETS = 4096


def hash_bucket(u: Column, buckets: int = HASH_BUCKETS) -> Column:
    """Bucket of a uniform value in (0, 1); monotone in ``u``."""
    return F.least(F.floor(u * F.lit(buckets)).cast("int"), F.lit(buckets - 1))


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    bucket: Column,
    order_cols: list[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: 1-based row number within ``group_cols`` in ``order_cols`` order.

    ``bucket`` must be an integer expression that never decreases along the
    sort order; rows are ranked locally per (group, bucket) and shifted by the
    number of rows in earlier buckets of the same group.
    """
    b = "_rank_bucket"
    keyed = df.withColumn(b, bucket)
    keys = group_cols + [b]
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*keys).orderBy(*order_cols)
    return (
        keyed.withColumn("_local", F.row_number().over(local))
        .join(broadcast_if_small(offsets), keys)
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop(b, "_local", "_offset")
    )


def value_buckets(df: DataFrame, value_col: str, buckets: int = 256, accuracy: int = 100_000) -> tuple[Column, list]:
    """A monotone bucket expression for a numeric column from approximate quantile cuts.

    Every cut value gets a bucket of its own, so a value shared by many rows
    lands in a bucket of equal values and never inflates its neighbours.
    Returns the bucket column (over ``value_col``; nulls get the last bucket)
    and the cut list.
    """
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(value_col).cast("double"), probs, accuracy).alias("q")).first()
    cuts = sorted(set(v for v in (row["q"] or []) if v is not None and not math.isnan(v)))
    return _bucket_expr(F.col(value_col).cast("double"), cuts), cuts


def _bucket_expr(x: Column, cuts: list[float]) -> Column:
    # Interval buckets have odd ids, the bucket of the i-th cut value, from 0, has id 2i + 2. The cuts are compared in an
    # array, as an expression that names each of them is too long for Spark to compile and costs far more per row.
    if not cuts:
        return F.when(x.isNull(), F.lit(1)).otherwise(F.lit(0))
    passed = F.aggregate(
        F.array(*[F.lit(float(c)) for c in cuts]), F.lit(1), lambda n, c: n + (c <= x).cast("int") + (c < x).cast("int")
    )
    return F.when(x.isNull(), F.lit(2 * len(cuts) + 2)).otherwise(passed)


def exact_quantiles(df: DataFrame, value_col: str, probs: list[float]) -> dict[float, float | None]:
    """Exact quantiles of the non-null values, linear interpolation at position 1 + p (n - 1).

    Only bucket summaries and the few rows at the needed ranks reach the
    driver; a window ranks rows inside the handful of buckets that hold them.
    """
    vals = df.select(F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull())
    bucket, _ = value_buckets(vals, "v")
    keyed = vals.withColumn("_b", bucket)
    summary = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    rows = sorted(summary.collect(), key=lambda r: r["_b"])
    n = sum(r["n"] for r in rows)
    if n == 0:
        return {p: None for p in probs}
    starts, acc = [], 0
    for r in rows:
        starts.append(acc)
        acc += r["n"]
    wanted: set[int] = set()
    for p in probs:
        pos = 1 + p * (n - 1)
        wanted.update({int(math.floor(pos)), int(math.ceil(pos))})
    at_rank: dict[int, float] = {}
    lookups: dict[int, list[tuple[int, int]]] = {}
    for r_ in sorted(wanted):
        i = next(j for j, r in enumerate(rows) if starts[j] < r_ <= starts[j] + r["n"])
        if rows[i]["lo"] == rows[i]["hi"]:
            at_rank[r_] = rows[i]["lo"]
        else:
            lookups.setdefault(rows[i]["_b"], []).append((r_, r_ - starts[i]))
    if lookups:
        w = Window.partitionBy("_b").orderBy("v")
        cond = F.lit(False)
        for b, pairs in lookups.items():
            cond = cond | ((F.col("_b") == b) & F.col("_r").isin([loc for _, loc in pairs]))
        picked = (
            keyed.where(F.col("_b").isin(list(lookups)))
            .withColumn("_r", F.row_number().over(w))
            .where(cond)
            .collect()
        )
        by_local = {(r["_b"], r["_r"]): r["v"] for r in picked}
        for b, pairs in lookups.items():
            for global_rank, loc in pairs:
                at_rank[global_rank] = by_local[(b, loc)]
    out = {}
    for p in probs:
        pos = 1 + p * (n - 1)
        lo_r, hi_r = int(math.floor(pos)), int(math.ceil(pos))
        lo_v, hi_v = at_rank[lo_r], at_rank[hi_r]
        out[p] = lo_v + (pos - lo_r) * (hi_v - lo_v)
    return out


def id_order_bucket(df: DataFrame, id_col: str, buckets: int = 256) -> Column:
    """A monotone bucket expression over an integer id column, from approximate cuts."""
    expr, _ = value_buckets(df, id_col, buckets)
    return expr


def positions_by_id(df: DataFrame, id_col: str, group_cols: list[str] | None = None, pos_col: str = "position") -> DataFrame:
    """1-based positions of rows ordered by ``id_col`` within ``group_cols``."""
    return rank_within(df, group_cols or [], id_order_bucket(df, id_col), [F.col(id_col)], pos_col)

