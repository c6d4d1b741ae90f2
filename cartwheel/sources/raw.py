"""Typed reads of the raw store tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema (no inference)."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(tables_dir, name))


class RawTables:
    """Lazy accessors for the raw tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
