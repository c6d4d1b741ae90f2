"""Row-set comparison of a Spark result with a DuckDB result, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    return sorted(
        (tuple(_norm(v, digits) for v in r) for r in df.collect()),
        key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r),
    )


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> list[tuple]:
    return sorted(
        (tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()),
        key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r),
    )


def assert_same_rows(df: DataFrame, con, sql: str, digits: int = 6) -> None:
    got, want = spark_rows(df, digits), duck_rows(con, sql, digits)
    assert df.columns == [d[0] for d in con.sql(sql).description], (df.columns, con.sql(sql).columns)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
