"""Pair counts and recommendations against plain counts, on small made-up product sets."""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np

from cartwheel.operators import affinity
from cartwheel.sources.runs import LatestRun

SETS = [[], [5], [1, 5, 9], [1, 5], list(range(1, 40)), [5, 9, 40]]


def test_pairs_are_counted_in_small_chunks(monkeypatch):
    monkeypatch.setattr(affinity, "CHUNK_PAIRS", 7)
    ends = np.cumsum([len(s) for s in SETS])
    found: Counter = Counter()
    for a, b, n in affinity.product_pairs(np.concatenate(SETS).astype(np.int64), ends):
        for x, y, k in zip(a.tolist(), b.tolist(), n.tolist()):
            found[x, y] += k
    assert found == Counter(p for s in SETS for p in combinations_with_replacement(s, 2))


def run_of(spark, baskets: list[tuple[str, int | None, list[int]]]) -> LatestRun:
    transactions = spark.createDataFrame([(t, 1, c) for t, c, _ in baskets], "transaction_id string, run_id int, customer_id long")
    lines = [(t, 1, p) for t, _, products in baskets for p in products]
    return LatestRun(transactions, spark.createDataFrame(lines, "transaction_id string, run_id int, product_id long"), 1)


def test_lift_of_a_pair(spark):
    """Ten baskets: product 1 in four of them, 2 in five, both in three; lines repeat and one basket was saved twice."""
    baskets = [("a", 1, [1, 2]), ("b", 1, [1, 2, 2]), ("c", None, [2, 1]), ("d", 2, [1]), ("e", 2, [2]), ("f", 3, [2])]
    baskets += [(f"g{i}", 4, [3]) for i in range(4)] + [("a", 1, [1, 2]), ("h", 4, []), ("i", 4, [99])]
    catalog = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    rows = affinity.bought_together(run_of(spark, baskets), catalog).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 3, 0.75, 0.6, 1.5)]


def test_recommendations_leave_out_what_was_bought(spark):
    baskets = [("a", 1, [1, 2]), ("b", 2, [1, 2, 3]), ("c", 3, [1]), ("d", None, [1, 4]), ("e", 5, [4])]
    catalog = spark.createDataFrame([(i,) for i in range(1, 5)], "product_id long")
    rows = affinity.product_recommendations(run_of(spark, baskets), catalog).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 3, 2), (3, 1, 2, 1), (3, 2, 3, 1)]


def test_no_purchases_give_no_pairs(spark):
    catalog = spark.createDataFrame([(1,)], "product_id long")
    run = run_of(spark, [("a", 1, [])])
    assert affinity.bought_together(run, catalog).count() == 0
    assert affinity.product_recommendations(run, catalog).count() == 0
