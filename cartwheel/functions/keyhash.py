"""Reproducible pseudo-random numbers from a salt and a row key.

``u(salt, key) = (h + 0.5) / 2**32`` where ``h`` is the first eight hex digits
of ``md5('<salt>:<key>')`` read as an unsigned integer. The value depends only
on the key, never on row order or partitioning, so a sample or split drawn
with it is the same on any cluster and can be checked in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_uniform(salt: str | Column, *key_parts: Column | str) -> Column:
    """Uniform value in (0, 1) from ``md5(salt:part1:part2...)``; parts are cast to text."""
    salt_col = salt if isinstance(salt, Column) else F.lit(salt)
    parts = [salt_col] + [F.col(p) if isinstance(p, str) else p for p in key_parts]
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
