"""Clusters of customers and their profiles on made-up purchasing behaviour."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from cartwheel.ml import clustering


@pytest.fixture(scope="module")
def features(spark):
    rng = np.random.default_rng(2)
    columns = list(dict.fromkeys([*clustering.BEHAVIOUR_COLUMNS, "total_spent", "purchase_count", "avg_price"]))
    rows = []
    for i in range(90):  # three groups that lie far apart
        rows.append((i, f"label {i % 2}", *(float(v) for v in (i % 3) * 50 + rng.normal(0, 1, len(columns)))))
    return spark.createDataFrame(rows, "customer_id long, buyer_habit_spend string, " + ", ".join(f"{c} double" for c in columns))


def test_divisive_clusters_follow_the_planted_groups(features):
    found, _ = clustering.hierarchical_segments(features, k=3)
    groups = defaultdict(set)
    spent = {r["customer_id"]: r["total_spent"] for r in features.collect()}
    rows = found.collect()
    for r in rows:
        groups[r["cluster"]].add(r["customer_id"] % 3)
        own = [spent[x["customer_id"]] for x in rows if x["cluster"] == r["cluster"]]
        assert r["cluster_customers"] == len(own) == 30 and r["mean_total_spent"] == pytest.approx(np.mean(own))
    assert sorted(map(sorted, groups.values())) == [[0], [1], [2]]


def test_profiles_follow_from_the_assignment(spark, features):
    assignment = spark.createDataFrame([(i, i // 60) for i in range(90)], "customer_id long, cluster int")
    rows = {r["customer_id"]: r for r in features.collect()}
    found = clustering.cluster_profile(assignment, features).collect()
    assert len(found) == 4
    for r in found:
        own = [x for i, x in rows.items() if i // 60 == r["cluster"]]
        labelled = [x for x in own if x["buyer_habit_spend"] == r["buyer_habit_spend"]]
        assert (r["customers"], r["cluster_customers"], r["share"]) == (len(labelled), len(own), len(labelled) / len(own))
        for name in ("total_spent", "purchase_count", "avg_price"):
            assert r[f"mean_{name}"] == pytest.approx(np.mean([x[name] for x in own]))
