"""Reproducible sampling: stratified splits and folds, panels, rebalancing, arms and bootstraps.

All randomness comes from :func:`cartwheel.functions.keyhash.key_uniform`,
a hash of a salt and the row key, so every result is independent of row
order, repeats and partitioning, and can be recomputed in plain SQL. Ranks
inside strata use :func:`cartwheel.operators.ranking.rank_within`, which never
sends a whole stratum to one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.keyhash import key_uniform
from cartwheel.operators.catalog import is_promoted
from cartwheel.operators.features import distinct_shoppers
from cartwheel.operators.ranking import hash_bucket, positions_by_id, rank_within
from cartwheel.session import broadcast_if_small
from cartwheel.sources.runs import LatestRun

# Draws generated per row before a repartition spreads the next level.
DRAW_CHUNK = 10_000


def _literal_map(key: Column, mapping: dict, default=None) -> Column:
    out = F.lit(default)
    for k, v in mapping.items():
        out = F.when(key == F.lit(k), F.lit(v)).otherwise(out)
    return out


def largest_remainder_quotas(class_counts: dict[str, int], test_size: float) -> dict[str, int]:
    """Test rows per class: ``ceil(test_size * n)`` shared out by largest remainder.

    Each class gets ``floor(t * n_c / n)``; the rest go one each to the largest
    fractional parts, ties to the larger class, then the label ascending.
    Arithmetic is exact, so 0.2 of 5 rows is one row, not two.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {}
    t = math.ceil(Fraction(str(test_size)) * n)
    quotas = {c: (t * k) // n for c, k in class_counts.items()}
    rest = t - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), -class_counts[c], c))
    for c in order[:rest]:
        quotas[c] += 1
    return quotas


def stratified_split(
    rows: DataFrame, label_col: str = "buyer_habit_spend", key_col: str = "customer_id",
    test_size: float = 0.2, salt: str = "split",
) -> DataFrame:
    """``key_col, label, is_test``: within each label the rows with the smallest hash are test rows."""
    base = rows.select(F.col(key_col), F.col(label_col).alias("label"))
    counts = {r["label"]: r["n"] for r in base.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = largest_remainder_quotas(counts, test_size)
    u = key_uniform(salt, F.col(key_col))
    ranked = rank_within(base.withColumn("_u", u), ["label"], hash_bucket(F.col("_u")), [F.col("_u"), F.col(key_col)])
    quota = _literal_map(F.col("label"), quotas, 0)
    return ranked.select(key_col, "label", (F.col("rank") <= quota).alias("is_test"))


def stratified_folds(
    train: DataFrame, label_col: str = "label", key_col: str = "customer_id", folds: int = 5, salt: str = "fold",
) -> DataFrame:
    """``key_col, label, fold``: rank r within the label by hash, fold = (r - 1) mod ``folds``."""
    base = train.select(F.col(key_col), F.col(label_col).alias("label"))
    u = key_uniform(salt, F.col(key_col))
    ranked = rank_within(base.withColumn("_u", u), ["label"], hash_bucket(F.col("_u")), [F.col("_u"), F.col(key_col)])
    return ranked.select(key_col, "label", ((F.col("rank") - 1) % folds).cast("int").alias("fold"))


def weighted_assignment(
    rows: DataFrame, arms: list[tuple[str, float]] = (("holdout", 0.1), ("offer", 0.9)),
    key_col: str = "customer_id", salt: str = "arm", out_col: str = "arm",
) -> DataFrame:
    """Each row gets the first arm whose cumulative weight exceeds its key hash."""
    u = key_uniform(salt, F.col(key_col))
    expr, cum = F.lit(arms[-1][0]), 0.0
    bounds = []
    for name, w in arms:
        cum += w
        bounds.append((name, cum))
    for name, c in reversed(bounds):
        expr = F.when(u < F.lit(c), F.lit(name)).otherwise(expr)
    return rows.select(key_col, expr.alias(out_col))


def explode_counts(df: DataFrame, count_col: str, index_col: str, chunk: int = DRAW_CHUNK) -> DataFrame:
    """One row per ``index_col`` in 1..count for every input row; rows with count <= 0 give none.

    Large counts are cut into chunks that are spread over the cluster before
    the inner explode, so no single task generates a huge request. The number of
    tasks is given, since the chunks are so small that Spark would merge them into one.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long")))
    )
    tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
    spread = chunks.repartition(tasks, "_chunk", *[c for c in df.columns if c != count_col])
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(n.cast("long"), (F.col("_chunk") + 1) * chunk)
    return spread.withColumn(index_col, F.explode(F.sequence(lo, hi))).drop("_chunk")


def draws_from_pool(draws: DataFrame, pool: DataFrame, size: Column, key_parts: list[Column], salt: str, pos_join: list[str]) -> DataFrame:
    """Attach pool rows to draws: position ``floor(u(salt, parts) * size) + 1``.

    Draws can outnumber the pool by far, so a pool that is small enough goes to them.
    """
    u = key_uniform(salt, *key_parts)
    picked = draws.withColumn("position", (F.floor(u * size) + 1).cast("long"))
    return picked.join(broadcast_if_small(pool), pos_join + ["position"])


def sample_with_replacement(shoppers: DataFrame, run: LatestRun, salt: str = "draw") -> DataFrame:
    """Daily panel: per purchase date, as many shoppers drawn with replacement as transactions that day."""
    requests = (
        run.transactions.where(F.col("purchase_time").isNotNull())
        .groupBy(F.to_date("purchase_time").alias("draw_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    people = distinct_shoppers(shoppers).select("customer_id")
    pool = positions_by_id(people, "customer_id")
    size = pool.count()
    if size == 0:
        return requests.sparkSession.createDataFrame([], "draw_date date, draw_no int, customer_id bigint")
    draws = explode_counts(requests, "n", "draw_no")
    out = draws_from_pool(
        draws, pool, F.lit(size), [F.date_format("draw_date", "yyyy-MM-dd"), F.col("draw_no")], salt, []
    )
    return out.select("draw_date", F.col("draw_no").cast("int"), "customer_id")


def rebalance_sample(catalog: DataFrame, fraction: float = 0.7, salt: str = "rebalance") -> DataFrame:
    """Resample the catalogue at constant size with ``floor(fraction * P)`` draws from the promoted stratum."""
    strata = catalog.select("product_id", F.when(is_promoted(), "promoted").otherwise("other").alias("stratum"))
    sizes = {r["stratum"]: r["n"] for r in strata.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    promoted = sizes.get("promoted", 0)
    k = math.floor(Fraction(str(fraction)) * promoted)
    wanted = {"promoted": k, "other": total - k}
    spark = catalog.sparkSession
    requests = spark.createDataFrame(
        [(s, n, sizes.get(s, 0)) for s, n in wanted.items() if n > 0 and sizes.get(s, 0) > 0],
        "stratum string, n long, size long",
    )
    pool = positions_by_id(strata, "product_id", ["stratum"])
    draws = explode_counts(requests, "n", "draw_no")
    out = draws_from_pool(draws, pool, F.col("size"), [F.col("stratum"), F.col("draw_no")], salt, ["stratum"])
    return out.select("stratum", F.col("draw_no").cast("int"), "product_id")


def bootstrap_segment_spend(
    features: DataFrame, replicates: int = 200, lower_p: float = 0.025, upper_p: float = 0.975, salt: str = "boot",
) -> DataFrame:
    """Mean total spend per segment with a percentile bootstrap interval from keyed draws."""
    rows = features.select(F.col("buyer_habit_spend").alias("segment"), "customer_id", "total_spent")
    pool = positions_by_id(rows, "customer_id", ["segment"])
    seg = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("size"), F.avg("total_spent").alias("mean_spent"))
    requests = seg.select("segment", "size", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    draws = explode_counts(requests.withColumn("n", F.col("size")), "n", "draw_no")
    picked = draws_from_pool(
        draws, pool.select("segment", "position", "total_spent"), F.col("size"),
        [F.col("segment"), F.col("replicate"), F.col("draw_no")], salt, ["segment"],
    )
    means = picked.groupBy("segment", "replicate").agg(F.avg("total_spent").alias("rep_mean"))
    interval = means.groupBy("segment").agg(
        F.percentile("rep_mean", lower_p).alias("lower"), F.percentile("rep_mean", upper_p).alias("upper")
    )
    return seg.join(interval, "segment").select("segment", "mean_spent", "lower", "upper")


# ---------------------------------------------------------------- equivalent SQL (DuckDB dialect)


def key_uniform_sql(text_expr: str) -> str:
    """SQL for ``u``: the first eight hex digits of md5(text) as an integer, plus a half, over 2^32."""
    return f"((CAST(('0x' || substr(md5({text_expr}), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0)"


def _split_sql_body(salt: str) -> str:
    u = key_uniform_sql(f"'{salt}:' || CAST(customer_id AS VARCHAR)")
    return f"""
, base AS (SELECT customer_id, buyer_habit_spend AS label, {u} AS u FROM features),
c AS (SELECT label, count(*) AS n_c FROM base GROUP BY label),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(sum(n_c) * 0.2) AS BIGINT) AS t FROM c),
q AS (SELECT label, n_c, (t * n_c) // n AS q0, (t * n_c) % n AS rem, t FROM c, tot),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, n_c DESC, label) AS ord FROM q),
quota AS (SELECT label, q0 + CASE WHEN ord <= t - (SELECT sum(q0) FROM q) THEN 1 ELSE 0 END AS quota FROM r),
ranked AS (SELECT customer_id, label, row_number() OVER (PARTITION BY label ORDER BY u, customer_id) AS rk FROM base),
split AS (SELECT ranked.customer_id, ranked.label, ranked.rk <= quota.quota AS is_test
          FROM ranked JOIN quota ON ranked.label = quota.label)
"""





def _sampling_sql() -> dict[str, str]:
    from cartwheel.operators.features import with_customers, with_features

    fold_u = key_uniform_sql("'fold:' || CAST(customer_id AS VARCHAR)")
    out = {
        "stratified_split": with_features(_split_sql_body("split") + "SELECT customer_id, label, is_test FROM split\n"),
        "stratified_folds": with_features(
            _split_sql_body("split")
            + f""", train AS (SELECT customer_id, label, {fold_u} AS u FROM split WHERE NOT is_test)
SELECT customer_id, label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY u, customer_id) - 1) % 5 AS INT) AS fold
FROM train
"""
        ),
        "weighted_assignment": with_customers(
            f"""
SELECT customer_id,
       CASE WHEN {key_uniform_sql("'arm:' || CAST(customer_id AS VARCHAR)")} < 0.1 THEN 'holdout' ELSE 'offer' END AS arm
FROM shopper_rows
"""
        ),
        "sample_with_replacement": with_customers(
            f"""
, req AS (SELECT CAST(purchase_time AS DATE) AS draw_date, count(*) AS n FROM run_tx
          WHERE purchase_time IS NOT NULL GROUP BY 1),
pool AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS position FROM shopper_rows),
size AS (SELECT count(*) AS n_pool FROM pool),
draws AS (
  SELECT draw_date, CAST(j AS INT) AS draw_no,
         CAST(floor({key_uniform_sql("'draw:' || strftime(draw_date, '%Y-%m-%d') || ':' || CAST(j AS VARCHAR)")}
                    * n_pool) + 1 AS BIGINT) AS position
  FROM req, size, range(1, n + 1) r(j)
)
SELECT d.draw_date, d.draw_no, p.customer_id FROM draws d JOIN pool p ON d.position = p.position
"""
        ),
        "rebalance_sample": f"""
WITH s AS (
  SELECT product_id,
         CASE WHEN coalesce(on_sale, false) OR coalesce(on_display, false) THEN 'promoted' ELSE 'other' END AS stratum
  FROM product_catalog
), pos AS (SELECT product_id, stratum, row_number() OVER (PARTITION BY stratum ORDER BY product_id) AS position FROM s),
sizes AS (SELECT stratum, count(*) AS size FROM s GROUP BY stratum),
k AS (SELECT CAST(floor(0.7 * coalesce((SELECT size FROM sizes WHERE stratum = 'promoted'), 0)) AS BIGINT) AS k,
             (SELECT count(*) FROM s) AS total),
req AS (SELECT sizes.stratum, sizes.size, CASE WHEN sizes.stratum = 'promoted' THEN k ELSE total - k END AS n
        FROM sizes, k),
draws AS (
  SELECT stratum, CAST(j AS INT) AS draw_no,
         CAST(floor({key_uniform_sql("'rebalance:' || stratum || ':' || CAST(j AS VARCHAR)")} * size) + 1 AS BIGINT)
           AS position
  FROM req, range(1, n + 1) r(j)
)
SELECT d.stratum, d.draw_no, p.product_id FROM draws d JOIN pos p ON d.stratum = p.stratum AND d.position = p.position
""",
        "bootstrap_segment_spend": with_features(
            f"""
, pos AS (SELECT buyer_habit_spend AS segment, total_spent,
                 row_number() OVER (PARTITION BY buyer_habit_spend ORDER BY customer_id) AS position FROM features),
seg AS (SELECT segment, count(*) AS size, avg(total_spent) AS mean_spent FROM pos GROUP BY segment),
draws AS (
  SELECT segment, b,
         CAST(floor({key_uniform_sql("'boot:' || segment || ':' || CAST(b AS VARCHAR) || ':' || CAST(j AS VARCHAR)")}
                    * size) + 1 AS BIGINT) AS position
  FROM seg, range(1, 201) rb(b), range(1, size + 1) rj(j)
),
means AS (SELECT d.segment, d.b, avg(p.total_spent) AS m FROM draws d
          JOIN pos p ON d.segment = p.segment AND d.position = p.position GROUP BY d.segment, d.b)
SELECT seg.segment, seg.mean_spent, quantile_cont(m, 0.025) AS lower, quantile_cont(m, 0.975) AS upper
FROM means JOIN seg ON means.segment = seg.segment GROUP BY seg.segment, seg.mean_spent
"""
        ),
    }
    return out


SAMPLING_SQL = _sampling_sql()
STRATIFIED_SPLIT_SQL = SAMPLING_SQL["stratified_split"]
STRATIFIED_FOLDS_SQL = SAMPLING_SQL["stratified_folds"]
WEIGHTED_ASSIGNMENT_SQL = SAMPLING_SQL["weighted_assignment"]
SAMPLE_WITH_REPLACEMENT_SQL = SAMPLING_SQL["sample_with_replacement"]
REBALANCE_SAMPLE_SQL = SAMPLING_SQL["rebalance_sample"]
BOOTSTRAP_SEGMENT_SPEND_SQL = SAMPLING_SQL["bootstrap_segment_spend"]
