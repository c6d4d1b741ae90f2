"""CSV exchange: every value survives, later exports replace earlier ones, and wrong input is an error."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from cartwheel.sources.csv import csv_scan, csv_sink

SCHEMA = "code string, note string, amount double, day timestamp_ntz, sold boolean"


def test_every_value_survives(spark, tmp_path):
    texts = ["00501", "", None, " a ", '"', 'say "x", then\ny', "a\r\nb", "a\rb", ",", "\\", '\\"', "#", "é ", "null", "'", "\t"]
    rows = [(t, texts[-i], [0.1 + 0.2, 1e-300, None, -0.5][i % 4], dt.datetime(2022, 1, 1, 0, 0, 1, i), i % 2 == 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    csv_sink(df.limit(3), f"{tmp_path}/out")
    csv_sink(df, f"{tmp_path}/out")
    found = csv_scan(spark, f"{tmp_path}/out", df.schema).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, df.collect()))


def test_plain_files_are_read_and_checked(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,n\n007,1\n,2\n")
    schema = spark.createDataFrame([], "code string, n int").schema
    for multi_line in (True, False):
        assert [tuple(r) for r in csv_scan(spark, f"{tmp_path}/a.csv", schema, multi_line).collect()] == [("007", 1), (None, 2)]
    with pytest.raises(AnalysisException):
        csv_scan(spark, f"{tmp_path}/missing.csv", schema)
    (tmp_path / "b.csv").write_text("n,code\n1,007\n")
    with pytest.raises(Exception, match="header"):
        csv_scan(spark, f"{tmp_path}/b.csv", schema).collect()
