"""Versioned Parquet tables: every save adds a version, readers see the newest one.

A save appends a new partition ``<version_col>=<id>`` and then records the id
and row count in a small commit log (``_commits`` beside the data, which
Spark's file listing skips because of the leading underscore). Readers take
the newest committed version and filter on it, so Spark prunes every other
partition. Earlier versions are never touched, so "replacing" a table is a
new commit and a half-written save is invisible until it commits.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import broadcast_if_small

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


def new_version_id() -> str:
    """Sortable id: UTC time to the microsecond, then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class VersionedTable:
    """A folder of versions of one table with an explicit schema."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, version_col: str = "version"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.version_col = version_col

    @property
    def commits_path(self) -> str:
        return self.path + "/_commits"

    def _full_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(self.version_col, T.StringType())])

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except Exception as e:  # no commit yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def has_version(self, version: str) -> bool:
        return not self.commits().where(F.col("version") == version).isEmpty()

    def versions(self) -> list[str]:
        """Ids of all committed versions, oldest first; there is one for each save."""
        return sorted(r["version"] for r in self.commits().select("version").distinct().collect())

    def latest_version(self) -> str | None:
        row = self.commits().agg(F.max("version").alias("v")).first()
        return None if row is None else row["v"]

    def write(self, df: DataFrame, version: str | None = None) -> str:
        """Save ``df`` (columns of the schema, in any order) as a new version; returns its id."""
        v = version or new_version_id()
        latest = self.latest_version()
        if latest is not None and v <= latest:
            raise ValueError(f"version {v} is not newer than {latest}")
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        (
            df.select(*cols)
            .withColumn(self.version_col, F.lit(v))
            .write.mode("overwrite")  # of this version only: rows of a write that stopped before its commit go
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.version_col)
            .parquet(self.path)
        )
        self.commit(v, self._partition(v).count())
        return v

    def commit(self, version: str, row_count: int | None = None) -> None:
        """Make a written version visible to readers."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(version, row_count, now)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.commits_path)

    def read(self, version: str | None = None, keep_version: bool = False) -> DataFrame:
        """Rows of ``version`` (default: the newest committed one); an unknown version is an error."""
        if version is None:
            version = self.latest_version()
            if version is None:
                raise ValueError(f"table at {self.path} has no committed version")
        elif not self.has_version(version):
            raise ValueError(f"table at {self.path} has no version {version!r}")
        return self._partition(version, keep_version)

    def read_all(self) -> DataFrame:
        """Rows of every committed version, with the version column."""
        committed = self.commits().select(F.col("version").alias(self.version_col)).distinct()
        return self._rows().join(broadcast_if_small(committed), self.version_col, "left_semi")

    def _rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(self._full_schema()).parquet(self.path)
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return self.spark.createDataFrame([], self._full_schema())
            raise

    def _partition(self, version: str, keep_version: bool = False) -> DataFrame:
        df = self._rows().where(F.col(self.version_col) == F.lit(version))
        return df if keep_version else df.drop(self.version_col)
