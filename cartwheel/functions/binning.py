"""Equal-width histogram bins with a closed last bin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Histogram range: [lo, hi], widened by 0.5 each way when lo equals hi."""
    same = lo == hi
    return (
        F.when(same, lo - 0.5).otherwise(lo).cast("double"),
        F.when(same, hi + 0.5).otherwise(hi).cast("double"),
    )


def equal_width_bin(x: Column, lo: Column, hi: Column, n: int) -> Column:
    """Bin 1..n of ``x`` over [lo, hi]: lower bound included, the last bin also takes hi."""
    width = (hi - lo) / F.lit(n)
    b = F.floor((x - lo) / width).cast("int") + 1
    return F.least(F.greatest(b, F.lit(1)), F.lit(n))


def bin_lower(b: Column, lo: Column, hi: Column, n: int) -> Column:
    return lo + (b - 1) * (hi - lo) / F.lit(n)


def bin_upper(b: Column, lo: Column, hi: Column, n: int) -> Column:
    return lo + b * (hi - lo) / F.lit(n)
