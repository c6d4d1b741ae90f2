"""Catalogue pools: products on promotion and the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_promoted() -> Column:
    """True when on_sale or on_display is true; a null flag counts as not true."""
    return F.coalesce(F.col("on_sale"), F.lit(False)) | F.coalesce(F.col("on_display"), F.lit(False))


def promoted_products(catalog: DataFrame) -> DataFrame:
    """Products on sale or on display."""
    return catalog.where(is_promoted())


def unpromoted_products(catalog: DataFrame) -> DataFrame:
    """The catalogue minus the promoted products, as a set difference on product_id."""
    return catalog.join(promoted_products(catalog).select("product_id"), "product_id", "left_anti").select(
        *catalog.columns
    )


# Equivalent SQL (DuckDB dialect).
PROMOTED_PRODUCTS_SQL = """
SELECT product_id, category, price, on_sale, on_display FROM product_catalog
WHERE coalesce(on_sale, false) OR coalesce(on_display, false)
"""

UNPROMOTED_PRODUCTS_SQL = """
SELECT product_id, category, price, on_sale, on_display FROM product_catalog
WHERE NOT (coalesce(on_sale, false) OR coalesce(on_display, false))
"""
