"""Cleaning of scraped name lines and the segment label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"
NBSP = "\u00a0"
# UTF-8 no-break space misread as a Windows code page: the two characters 'Â' and NBSP.
MISREAD_NBSP = "\u00c2\u00a0"


def strip_marks(c: Column) -> Column:
    """Remove byte-order marks, the misread no-break space, no-break spaces and spaces."""
    c = F.regexp_replace(c, BOM, "")
    c = F.regexp_replace(c, MISREAD_NBSP, "")
    c = F.regexp_replace(c, NBSP, "")
    return F.regexp_replace(c, " ", "")


def after_last_dot(c: Column) -> Column:
    """Text after the last '.', or the whole text when it has none."""
    return F.substring_index(c, ".", -1)


def after_last_digit(c: Column) -> Column:
    """Text after the last decimal digit (empty when the text ends in a digit)."""
    return F.regexp_extract(c, r"[0-9]([^0-9]*)$", 1)


def segment_label(habit: Column, spending: Column) -> Column:
    """'<habit> <spending>'; null when either half is null (unlike concat_ws)."""
    return F.concat(habit, F.lit(" "), spending)
