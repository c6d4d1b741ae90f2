"""Normalisation of codes and category-like text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.schemas import CATEGORIES


def zero_pad(c: Column, width: int) -> Column:
    """Left-pad with zeros to ``width`` after trimming; longer values are kept whole.

    Spark's ``lpad`` truncates longer input, so it is applied only to short values.
    """
    s = F.trim(c.cast("string"))
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


def canonical_category(c: Column, levels: list[str] = CATEGORIES) -> Column:
    """Map a category to its canonical spelling ignoring case and surrounding spaces.

    A value matching no level is returned trimmed; null stays null.
    """
    key = F.lower(F.trim(c))
    out = F.trim(c)
    for level in reversed(levels):
        out = F.when(key == F.lit(level.lower()), F.lit(level)).otherwise(out)
    return out


def normalized_payment(c: Column) -> Column:
    """Payment method trimmed and lower-cased, so 'Card' and 'card ' are one method."""
    return F.lower(F.trim(c))
