"""Explicit schemas for the raw store tables and the canonical value domains.

Every reader in the library passes one of these schemas, so a file with an
unexpected column type fails at read time instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("buyer_habit", T.StringType()),
        T.StructField("buyer_spending", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("on_sale", T.BooleanType()),
        T.StructField("on_display", T.BooleanType()),
    ]
)

STORE_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("purchase_time", T.TimestampNTZType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("payment", T.StringType()),
    ]
)

STORE_TRANSACTION_DETAILS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("product_sale", T.BooleanType()),
        T.StructField("product_display", T.BooleanType()),
    ]
)

POSTAL_CODES = T.StructType(
    [
        T.StructField("zip", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("population", T.LongType()),
    ]
)

NAME_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RAW_TABLES = {
    "shoppers": SHOPPERS,
    "product_catalog": PRODUCT_CATALOG,
    "store_transactions": STORE_TRANSACTIONS,
    "store_transaction_details": STORE_TRANSACTION_DETAILS,
    "postal_codes": POSTAL_CODES,
    "first_name_lines": NAME_LINES,
    "last_name_lines": NAME_LINES,
}

# The nine product categories of the store, with the feature column each becomes.
CATEGORIES = [
    "Accessories",
    "Beauty",
    "Clothing",
    "Electronics",
    "Groceries",
    "Home",
    "Office Supplies",
    "Personal Care",
    "Shoes",
]

# Payment methods in the order their count columns appear in the feature table.
PAYMENTS = ["card", "gift card", "cash"]

# Segment halves: buying habit and spending tier.
HABITS = ["impulse", "routine"]
SPENDING_TIERS = ["heavy", "moderate", "light"]

# Gender levels; the first in sort order (Female) is the dropped reference level.
GENDERS = ["Female", "Male", "Non-Binary", "Prefer Not To Say"]

# Regions left out of the postal-code lookup list.
EXCLUDED_STATES = ["Puerto Rico", "Virgin Islands"]


def column_name(level: str) -> str:
    """Feature column name for a level value: lower case, spaces and dashes to underscores."""
    return level.strip().lower().replace(" ", "_").replace("-", "_")


CATEGORY_COLUMNS = [column_name(c) for c in CATEGORIES]
PAYMENT_COLUMNS = [column_name(p) for p in PAYMENTS]
PROMOTION_COLUMNS = [
    "both_on_sale_and_display",
    "on_sale_only",
    "on_display_only",
    "neither_on_sale_nor_display",
]
GENDER_COLUMNS = ["gender_" + column_name(g) for g in GENDERS[1:]]
