"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast; larger ones take a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which on a
    cluster names storage every executor can reach. Where it is unset, the
    folder is placed under the session's warehouse and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_cartwheel"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a row count proves it small.

    Beyond the bound the frame is returned as is, and Spark plans a shuffle
    join (or its own runtime broadcast when adaptive execution measures it small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
