"""The cleaning run on a few made-up rows, broken on purpose."""

from __future__ import annotations

import datetime as dt

from cartwheel.schemas import RAW_TABLES
from cartwheel.sources.cleaning import CleanStore, clean_store

DAY = dt.datetime(2022, 5, 1)


def test_every_row_has_one_outcome_and_reruns_replace(spark, tmp_path):
    shopper = (1, " Ann ", "Lee", 30, "Female", "routine", "light", " 501")
    rows = {
        "shoppers": [shopper, shopper, (2, "Bo", None, None, None, None, None, "12345")],
        "product_catalog": [(1, " shoes", 5.0, True, False), (2, "Shoes", 5.0, True, False)],
        "store_transactions": [
            ("a", 1, 1, DAY, 1.0, "Card "), ("a", 1, 1, DAY, 1.0, "Card "), ("b", 2, 2, None, None, None),
            ("c", 2, None, DAY, 1.0, "card"), ("d", 2, 99, DAY, 1.0, "card"),
        ],
        "store_transaction_details": [
            *[("a", 1, 1, 5.0, True, True)] * 4,  # two shoes, saved twice
            ("b", 2, 77, 5.0, True, True), ("b", 2, None, 5.0, None, None), ("b", 2, 2, 5.0, None, None),
            ("c", 2, 1, 5.0, True, True), ("none", 2, 77, 5.0, True, True),
        ],
    }
    tables = [spark.createDataFrame(r, RAW_TABLES[name]) for name, r in rows.items()]
    for _ in range(2):
        found = clean_store(*tables, f"{tmp_path}/store").collect()
    assert sorted(map(tuple, found)) == [
        ("product_catalog", "clean", 2, 1),
        ("shoppers", "clean", 2, 1),
        ("shoppers", "copy", 1, 0),
        ("store_transaction_details", "clean", 3, 0),
        ("store_transaction_details", "copy", 2, 0),
        ("store_transaction_details", "unknown_product", 2, 0),
        ("store_transaction_details", "unknown_transaction", 2, 0),
        ("store_transactions", "clean", 2, 1),
        ("store_transactions", "copy", 1, 0),
        ("store_transactions", "unknown_customer", 2, 0),
    ]
    store = CleanStore(spark, f"{tmp_path}/store")
    people = {r["customer_id"]: r for r in store.clean("shoppers").read().collect()}
    assert tuple(people[1])[:-1] == (1, "Ann", "Lee", 30, "Female", "routine", "light", "00501")
    assert {r["payment"] for r in store.clean("store_transactions").read().collect()} == {"card", None}
    assert {r["category"] for r in store.clean("product_catalog").read().collect()} == {"Shoes"}
    broken = store.quarantine("store_transactions").read().collect()
    assert {(r["transaction_id"], r["reason"]) for r in broken} == {("c", "unknown_customer"), ("d", "unknown_customer")}
