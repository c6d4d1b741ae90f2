"""Which products are bought together: pair counts, basket rules and recommendations.

Baskets and customers are turned into product sets first. Pairs are counted
inside tasks with NumPy, a bounded number at a time, and only counts leave a
task, at most one per pair of products and batch. A basket or customer with very many
products, such as a house account, costs time but never becomes rows of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import broadcast_if_small
from cartwheel.sources.runs import LATEST_RUN_CTES_SQL, LatestRun

# Pairs written out at a time within a task.
CHUNK_PAIRS = 1 << 22

NEIGHBOURS = 20
PICKS = 10


def product_pairs(products: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs within each sorted set, as smaller product, larger product and number of sets, counted chunk by chunk.

    Set ``i`` is ``products[ends[i - 1]:ends[i]]``. A product pairs with itself
    too, which counts the sets that hold it.
    """
    known, code = np.unique(products, return_inverse=True)
    partners = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(products))
    total = np.cumsum(partners)
    start = 0
    while start < len(products):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + CHUNK_PAIRS, side="right")))
        count = partners[start:stop]
        first = np.repeat(np.arange(start, stop), count)
        second = first + np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
        keys, sets = np.unique(code[first] * len(known) + code[second], return_counts=True)
        yield known[keys // len(known)], known[keys % len(known)], sets
        start = stop


def pair_counts(sets: DataFrame) -> DataFrame:
    """In how many rows of ``sets`` two products occur together: ``product_a``, ``product_b`` and ``together``.

    ``sets`` has one column ``products`` of sorted arrays without repeats or
    nulls. Each pair comes once, smaller id first; the row of a product with
    itself counts the sets that hold it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("products")
            ends = np.cumsum(lists.value_lengths().to_numpy())
            for found in product_pairs(lists.flatten().to_numpy(), ends):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["product_a", "product_b", "n"])

    counted = sets.select("products").mapInArrow(count, "product_a long, product_b long, n long")
    return counted.groupBy("product_a", "product_b").agg(F.sum("n").alias("together"))


def basket_products(run: LatestRun, catalog: DataFrame) -> DataFrame:
    """``transaction_id, product_id`` of the run's lines with a transaction row and a catalogue product.

    Repeated lines and re-saved copies stay; sets built from the rows ignore them.
    """
    known = broadcast_if_small(catalog.select("product_id"))
    return run.raw_details.select("transaction_id", "product_id").join(known, "product_id", "left_semi")


def _product_set() -> F.Column:
    return F.array_sort(F.collect_set("product_id")).alias("products")


def bought_together(run: LatestRun, catalog: DataFrame) -> DataFrame:
    """Pairs of products found in the same basket, with confidence both ways and lift over chance.

    A basket is a transaction with at least one catalogue product; how often
    it holds a product doesn't matter. ``a_to_b`` is the share of baskets with
    product a that also hold b. ``lift`` above 1 means more often together than
    independent purchases would be.
    """
    saved = run.raw_transactions.select("transaction_id")
    sets = basket_products(run, catalog).groupBy("transaction_id").agg(_product_set()).join(saved, "transaction_id", "left_semi")
    counts = pair_counts(sets).persist()
    single = counts.where("product_a = product_b").select(F.col("product_a").alias("product"), F.col("together").alias("baskets"))
    single = broadcast_if_small(single)
    together = F.col("together")
    baskets = sets.agg(F.count(F.lit(1)).alias("all_baskets"))
    return (
        counts.where("product_a < product_b")
        .join(single.select(F.col("product").alias("product_a"), F.col("baskets").alias("with_a")), "product_a")
        .join(single.select(F.col("product").alias("product_b"), F.col("baskets").alias("with_b")), "product_b")
        .join(F.broadcast(baskets))  # one row
        .select(
            "product_a",
            "product_b",
            together.alias("baskets_together"),
            (together / F.col("with_a")).alias("a_to_b"),
            (together / F.col("with_b")).alias("b_to_a"),
            (together * F.col("all_baskets") / (F.col("with_a") * F.col("with_b"))).alias("lift"),
        )
    )


def customer_products(run: LatestRun, catalog: DataFrame) -> DataFrame:
    """``customer_id, products``: the catalogue products that each customer has bought, as a sorted set."""
    buyers = run.raw_transactions.where("customer_id is not null").select("transaction_id", "customer_id")
    bought = basket_products(run, catalog).join(buyers, "transaction_id")
    return bought.groupBy("customer_id").agg(_product_set())


def similar_products(sets: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Up to ``neighbours`` products most similar to each one: ``product_id, neighbour_id, similarity``.

    The similarity of two products is the number of customers who bought both
    over the number who bought either. Ties go to the smaller id.
    """
    counts = pair_counts(sets).persist()
    single = counts.where("product_a = product_b").select(F.col("product_a").alias("product"), F.col("together").alias("buyers"))
    single = broadcast_if_small(single)
    scored = (
        counts.where("product_a < product_b")
        .join(single.select(F.col("product").alias("product_a"), F.col("buyers").alias("with_a")), "product_a")
        .join(single.select(F.col("product").alias("product_b"), F.col("buyers").alias("with_b")), "product_b")
        .withColumn("similarity", F.col("together") / (F.col("with_a") + F.col("with_b") - F.col("together")))
    )
    both_ways = F.array(F.struct("product_a", "product_b"), F.struct(F.col("product_b").alias("product_a"), F.col("product_a").alias("product_b")))
    closest = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "neighbour_id")
    return (
        scored.select(F.explode(both_ways).alias("pair"), "similarity")
        .select(F.col("pair.product_a").alias("product_id"), F.col("pair.product_b").alias("neighbour_id"), "similarity")
        .withColumn("place", F.row_number().over(closest))
        .where(F.col("place") <= neighbours)
        .drop("place")
    )


def product_recommendations(run: LatestRun, catalog: DataFrame, neighbours: int = NEIGHBOURS, picks: int = PICKS) -> DataFrame:
    """Up to ``picks`` products for each customer that they haven't bought, judged by what buyers of their products also buy.

    Every product that a customer has bought gives one vote to each of its
    most similar products. Ties go to the smaller id, and products without a
    vote are never picked. Customers needn't be in the shopper table.

    The votes are counted where the customer's products already are: each
    product also names itself, which marks what has been bought without
    joining the purchases again.
    """
    sets = customer_products(run, catalog).persist()
    similar = similar_products(sets, neighbours).select("product_id", "neighbour_id")
    votes = similar.groupBy("product_id").agg(F.collect_list("neighbour_id").alias("neighbours"))
    bought = sets.select("customer_id", F.explode("products").alias("product_id")).join(broadcast_if_small(votes), "product_id", "left")
    named = F.array_append(F.coalesce("neighbours", F.array().cast("array<long>")), F.col("product_id"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("votes"), "candidate")
    return (
        bought.select("customer_id", "product_id", F.explode(named).alias("candidate"))
        .groupBy("customer_id", "candidate")
        .agg(F.count(F.lit(1)).alias("votes"), F.max(F.col("candidate") == F.col("product_id")).alias("owned"))
        .where(~F.col("owned"))
        .withColumn("pick_rank", F.row_number().over(order))
        .where(F.col("pick_rank") <= picks)
        .select("customer_id", "pick_rank", F.col("candidate").alias("product_id"), "votes")
    )


# Equivalent SQL (DuckDB dialect): products of each basket and customer, then pairs by a self-join.
_BASKETS_CTE_SQL = """
baskets AS (
  SELECT DISTINCT l.transaction_id, t.customer_id, l.product_id
  FROM run_lines l JOIN run_tx t ON l.transaction_id = t.transaction_id
  JOIN product_catalog c ON l.product_id = c.product_id
)
"""

BOUGHT_TOGETHER_SQL = (
    "WITH "
    + LATEST_RUN_CTES_SQL
    + ","
    + _BASKETS_CTE_SQL
    + """,
single AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
  FROM baskets a JOIN baskets b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)
SELECT product_a, product_b, p.n AS baskets_together, p.n / a.n AS a_to_b, p.n / b.n AS b_to_a,
       p.n * (SELECT count(DISTINCT transaction_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs p JOIN single a ON p.product_a = a.product_id JOIN single b ON p.product_b = b.product_id
"""
)

PRODUCT_RECOMMENDATIONS_SQL = (
    "WITH "
    + LATEST_RUN_CTES_SQL
    + ","
    + _BASKETS_CTE_SQL
    + f""",
bought AS (SELECT DISTINCT customer_id, product_id FROM baskets WHERE customer_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT a.product_id, b.product_id AS other, count(*) AS n
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY 1, 2
),
neighbours AS (
  SELECT p.product_id, p.other
  FROM pairs p JOIN single a ON p.product_id = a.product_id JOIN single b ON p.other = b.product_id
  QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY p.n / (a.n + b.n - p.n) DESC, p.other) <= {NEIGHBOURS}
),
votes AS (
  SELECT b.customer_id, n.other AS product_id, count(*) AS votes
  FROM bought b JOIN neighbours n ON b.product_id = n.product_id
  GROUP BY 1, 2
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY votes DESC, product_id) AS INT) AS pick_rank,
       product_id, votes
FROM votes v WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = v.customer_id AND b.product_id = v.product_id)
QUALIFY pick_rank <= {PICKS}
"""
)
