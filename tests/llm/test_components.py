"""Connected components of made-up chains and stars."""

from __future__ import annotations

import random

from cartwheel.llm import components


def test_a_long_chain_needs_few_rounds(spark, monkeypatch):
    nodes = list(range(1000))
    random.Random(2).shuffle(nodes)
    links = list(zip(nodes, nodes[1:])) + [(2000 + i, 2500) for i in range(40)] + [(7000, 7000)]
    rounds = []
    saved = components.saved
    monkeypatch.setattr(components, "saved", lambda df, job: rounds.append(job) or saved(df, job))
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = dict.fromkeys(nodes, 0) | dict.fromkeys([*range(2000, 2040), 2500], 2000) | {7000: 7000}
    assert dict(map(tuple, found)) == expected and len(found) == len(expected)
    assert rounds.count("components") <= 20


def test_no_links_give_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
