"""Headed CSV exchange files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwheel.schemas import RAW_TABLES
from cartwheel.sources.versioned import VersionedTable, new_version_id

# Stands for null, so that empty text stays empty text. A text of just these two characters reads as null.
NULL = "\\N"

# Rows in one file of an export; files whose text may hold line breaks are read by one task each.
FILE_ROWS = 1_000_000

FORMAT = {
    "header": True,
    "escape": '"',
    "nullValue": NULL,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _versions(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, T.StructType())


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read headed CSV: a file, a folder of files, or the newest export that :func:`csv_sink` left in ``path``.

    With a schema nothing is inferred, so codes such as '00501' keep their zeros, and a header with other names is an error; so
    is a missing path. Set ``multi_line`` to False for large files whose text has no line breaks: Spark then splits them over tasks.
    """
    newest = _versions(spark, path).latest_version()
    reader = spark.read.options(**FORMAT, multiLine=multi_line, emptyValue="")
    reader = reader.option("inferSchema", True) if schema is None else reader.schema(schema).option("enforceSchema", False)
    return reader.csv(f"{path.rstrip('/')}/version={newest}" if newest else path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write headed CSV under ``path``; a later save replaces what :func:`csv_scan` finds there, once it is complete.

    Text is written quoted and untrimmed. Earlier exports stay in their own folders.
    """
    version = new_version_id()
    df.write.options(**FORMAT, quoteAll=True, maxRecordsPerFile=FILE_ROWS).csv(f"{path.rstrip('/')}/version={version}")
    _versions(df.sparkSession, path).commit(version)


class CsvTables:
    """The raw tables as CSV exports; ``paths`` maps each table's name to its file or folder."""

    def __init__(self, spark: SparkSession, paths: dict[str, str]):
        self.spark = spark
        self.paths = paths

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return csv_scan(self.spark, self.paths[name], RAW_TABLES[name])
        raise AttributeError(name)
