"""Edge cases and laws of single operators on small rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.functions.codes import zero_pad
from cartwheel.ml.neighbours import nearest_neighbours, vote
from cartwheel.operators import baskets, reports, sampling
from cartwheel.operators.ranking import exact_quantiles
from cartwheel.sources.reference_lists import clean_dotted_list, clean_ranked_list, exclude_regions
from cartwheel.sources.runs import LatestRun, run_inventory
from cartwheel.sources.versioned import VersionedTable

BOM, NBSP = "\ufeff", "\u00a0"


def test_dotted_list_cleaning(spark):
    lines = spark.createDataFrame(
        [(1, BOM + "1. Ada"), (2, ""), (3, '"Latin, meaning sea"'), (4, "2." + NBSP + " Mary Jo"), (5, "3. St. Ives")],
        "line_no long, line string",
    )
    got = [r["value"] for r in clean_dotted_list(lines).orderBy("source_no").collect()]
    assert got == ["Ada", "MaryJo", "Ives"]


def test_ranked_list_cleaning(spark):
    lines = spark.createDataFrame(
        [(1, "1" + NBSP + " Stone,,"), (2, ",,"), (3, "12\u00c2" + NBSP + " Van Dam,,")], "line_no long, line string"
    )
    got = [r["value"] for r in clean_ranked_list(lines).orderBy("source_no").collect()]
    assert got == ["Stone", "VanDam"]


def test_zero_pad_never_truncates(spark):
    df = spark.createDataFrame([(501,), (10001,), (123456,), (None,)], "z int")
    got = [r[0] for r in df.select(zero_pad(F.col("z"), 5)).collect()]
    assert got == ["00501", "10001", "123456", None]


def test_exclude_regions_keeps_null_state(spark):
    df = spark.createDataFrame([(1, "North"), (2, "Puerto Rico"), (3, None)], "zip int, state_name string")
    assert sorted(r["zip"] for r in exclude_regions(df).collect()) == [1, 3]


def test_age_histogram_closed_last_bin(spark):
    shoppers = spark.createDataFrame(
        [(i, a) for i, a in enumerate([0, 1, 9])], "customer_id long, age int"
    ).select("customer_id", *[F.lit(None).cast("string").alias(c) for c in ["first_name", "last_name"]], "age",
             *[F.lit(None).cast("string").alias(c) for c in ["gender", "buyer_habit", "buyer_spending", "zip"]])
    got = [r["customer_count"] for r in reports.age_histogram(shoppers, bins=3).orderBy("bin").collect()]
    assert got == [2, 0, 1]


def test_largest_remainder_quotas():
    assert sampling.largest_remainder_quotas({"a": 50, "b": 30, "c": 21}, 0.2) == {"a": 11, "b": 6, "c": 4}
    assert sum(sampling.largest_remainder_quotas({"a": 3, "b": 2}, 0.2).values()) == 1


def test_split_independent_of_partitioning(spark):
    rows = spark.range(0, 500).select(
        F.col("id").alias("customer_id"), F.when(F.col("id") % 3 == 0, "x").otherwise("y").alias("buyer_habit_spend")
    )
    a = sampling.stratified_split(rows).collect()
    b = sampling.stratified_split(rows.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    assert sum(r["is_test"] for r in a) == 100


def test_folds_balanced(spark):
    rows = spark.range(0, 103).select(F.col("id").alias("customer_id"), F.lit("x").alias("label"))
    sizes = [r["count"] for r in sampling.stratified_folds(rows).groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 103


def test_explode_counts_zero_gives_no_rows(spark):
    req = spark.createDataFrame([("a", 0), ("b", 3)], "k string, n long")
    got = sorted((r["k"], r["j"]) for r in sampling.explode_counts(req, "n", "j", chunk=2).collect())
    assert got == [("b", 1), ("b", 2), ("b", 3)]


def test_rebalance_counts(spark):
    cat = spark.createDataFrame(
        [(i, "Home", 1.0, i < 25, False) for i in range(100)],
        "product_id long, category string, price double, on_sale boolean, on_display boolean",
    )
    got = {r["stratum"]: r["count"] for r in sampling.rebalance_sample(cat).groupBy("stratum").count().collect()}
    assert got == {"promoted": 17, "other": 83}


def _run(spark, tx_rows, line_rows):
    tx = spark.createDataFrame(
        tx_rows, "transaction_id string, run_id int, customer_id long, purchase_time timestamp_ntz, total_price double, payment string"
    )
    lines = spark.createDataFrame(
        line_rows, "transaction_id string, run_id int, product_id long, product_price double, product_sale boolean, product_display boolean"
    )
    return tx, lines


def test_budget_selection_carries_on_after_a_miss(spark):
    t0 = dt.datetime(2022, 1, 1, 9)
    tx, lines = _run(spark, [("t1", 1, 7, t0, 1.0, "card")], [
        *[("t1", 1, 1, 20.0, False, False)] * 4,
        *[("t1", 1, 2, 30.0, False, False)] * 3,
        *[("t1", 1, 3, 10.0, False, False)] * 2,
        ("t1", 1, 4, 5.0, False, False),
    ])
    shoppers = spark.createDataFrame(
        [(7, "A", "B", 30, "Male", "routine", "light", "00501")],
        "customer_id long, first_name string, last_name string, age int, gender string, buyer_habit string, buyer_spending string, zip string",
    )
    catalog = spark.createDataFrame(
        [(1, "Home", 20.0, False, False), (2, "Home", 30.0, False, False), (3, "Home", 10.0, False, False), (4, "Home", 5.0, False, False)],
        "product_id long, category string, price double, on_sale boolean, on_display boolean",
    )
    got = baskets.budget_selection(shoppers, catalog, LatestRun(tx, lines), budgets={"light": 35}).orderBy("pick_order").collect()
    assert [r["product_id"] for r in got] == [1, 3, 4]
    assert got[-1]["remaining"] == pytest.approx(0.0)


def test_line_copies_divided_by_transaction_copies(spark):
    t0 = dt.datetime(2022, 1, 1, 9)
    # t1 was saved twice, so each of its lines appears twice; product 5 really was bought twice.
    tx, lines = _run(spark, [("t1", 3, 1, t0, 2.0, "card")] * 2 + [("t2", 3, 1, t0, 0.0, "cash")], [
        *[("t1", 3, 5, 1.0, False, False)] * 4,
        *[("t1", 3, 6, 2.0, True, False)] * 2,
    ])
    got = {r["transaction_id"]: (r["item_count"], r["items_total"]) for r in baskets.basket_totals(LatestRun(tx, lines)).collect()}
    assert got == {"t1": (3, 4.0), "t2": (0, 0.0)}


def test_run_inventory_next_run(spark):
    tx, lines = _run(spark, [("a", 2, 1, None, 1.0, "card"), ("b", 10, 1, None, 1.0, "card"), ("c", 11, 1, None, 1.0, "card")],
                     [("a", 2, 1, 1.0, False, False), ("b", 10, 1, 1.0, False, False)])
    assert LatestRun(tx, lines).run_id == 10
    inv = {r["run_id"]: r for r in run_inventory(tx, lines).collect()}
    assert not inv[11]["complete"] and inv[10]["complete"] and inv[2]["next_run_id"] == 12


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(100, 30, 3000), np.full(2000, 42.0)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    probs = [0.1, 0.25, 0.5, 0.9, 0.99]
    got = exact_quantiles(df, "v", probs)
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12)


def test_neighbour_vote_example(spark):
    ref = spark.createDataFrame(
        [(0, 1, "a", [0.0]), (0, 2, "b", [2.0]), (0, 3, "b", [3.0])], "part long, tid long, label string, x array<double>"
    )
    q = spark.createDataFrame([(0, 10, [0.0])], "part long, qid long, x array<double>")
    nb = nearest_neighbours(q, ref, 3)
    assert vote(nb, 3, "uniform").first()["prediction"] == "b"
    assert vote(nb, 3, "distance").first()["prediction"] == "a"


def test_neighbours_exact_against_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(300, 4))
    ref = spark.createDataFrame(
        [(0, i, "a", [float(v) for v in p]) for i, p in enumerate(pts[:200])], "part long, tid long, label string, x array<double>"
    )
    q = spark.createDataFrame([(0, i, [float(v) for v in p]) for i, p in enumerate(pts[200:])], "part long, qid long, x array<double>")
    nb = nearest_neighbours(q, ref, 5, block_rows=64)
    got = {}
    for r in nb.collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["tid"]))
    for i, p in enumerate(pts[200:]):
        d = ((pts[:200] - p) ** 2).sum(axis=1)
        want = list(np.lexsort((np.arange(200), d))[:5])
        assert [t for _, t in sorted(got[i])] == want


def test_versioned_table_unknown_version_is_an_error(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), spark.createDataFrame([], "a long").schema)
    v1 = table.write(spark.createDataFrame([(1,)], "a long"))
    table.write(spark.createDataFrame([(2,), (3,)], "a long"))
    assert table.read().count() == 2
    assert table.read(v1).count() == 1
    with pytest.raises(ValueError):
        table.read("no-such-version")


def test_feature_plan_has_no_python_or_cartesian(spark, sf001):
    from cartwheel.plans import jobs

    plan = jobs.customer_feature_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_budget_selection_matches_brute_force(spark, sf0001):
    from cartwheel.plans import jobs
    from cartwheel.sources.runs import LATEST_RUN_CTES_SQL
    from tests.conftest import duck

    con = duck(sf0001)
    cands = con.sql(
        "WITH " + LATEST_RUN_CTES_SQL + """
        , people AS (SELECT customer_id, any_value(buyer_spending) AS tier FROM shoppers
                     WHERE customer_id IS NOT NULL GROUP BY 1)
        SELECT t.customer_id, l.product_id, sum(l.occurrences) AS items, any_value(c.price) AS price, any_value(p.tier)
        FROM run_lines l JOIN run_tx t ON l.transaction_id = t.transaction_id
        JOIN product_catalog c ON l.product_id = c.product_id
        JOIN people p ON p.customer_id = t.customer_id
        WHERE l.copies IS NOT NULL AND c.price IS NOT NULL AND p.tier IS NOT NULL
        GROUP BY 1, 2"""
    ).fetchall()
    budgets = {"heavy": 15000, "moderate": 10000, "light": 5000}
    per: dict = {}
    for cust, prod, items, price, tier in cands:
        if tier in budgets:
            per.setdefault(cust, (budgets[tier], []))[1].append((-items, prod, round(price * 100), price))
    want = set()
    for cust, (left, items) in per.items():
        order = 0
        for _, prod, cents, price in sorted(items):
            if cents <= left:
                left -= cents
                order += 1
                want.add((cust, order, prod, round(left / 100.0, 2)))
    got = {
        (r["customer_id"], r["pick_order"], r["product_id"], round(r["remaining"], 2))
        for r in jobs.budget_selection(spark, sf0001).collect()
    }
    assert got == want
