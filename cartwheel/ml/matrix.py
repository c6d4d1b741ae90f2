"""The model input: 24 numeric inputs and the six-class segment label.

Payment counts are left out of the inputs; zip enters as a number.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.schemas import CATEGORY_COLUMNS, GENDER_COLUMNS, PROMOTION_COLUMNS

INPUT_COLUMNS = (
    ["age"]
    + GENDER_COLUMNS
    + ["zip", "purchase_count", "total_spent", "avg_spent", "avg_var", "products_purchased", "avg_price"]
    + CATEGORY_COLUMNS
    + PROMOTION_COLUMNS
)

LABEL_COLUMN = "buyer_habit_spend"

# Rows per partition for iterative solvers. They run one Spark job per iteration, so small inputs are packed into few
# partitions to keep each iteration to a handful of tasks, while large inputs stay spread out.
ROWS_PER_PARTITION = 100_000


def packed(df: DataFrame) -> DataFrame:
    """``df`` in about one partition per :data:`ROWS_PER_PARTITION` rows."""
    parts = max(1, -(-df.count() // ROWS_PER_PARTITION))
    return df.coalesce(parts) if parts <= df.rdd.getNumPartitions() else df.repartition(parts)


def saved_rows(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read again, packed and kept in memory.

    Solvers plan hundreds of jobs over the same rows; read from files, none of those plans repeats how the rows were made.
    """
    df.write.mode("errorifexists").parquet(path)
    return packed(df.sparkSession.read.parquet(path)).persist(StorageLevel.MEMORY_AND_DISK)


def input_array(cols: list[str] = INPUT_COLUMNS) -> Column:
    """The inputs as ``array<double>``; zip text becomes its number."""
    parts = [F.col(c).try_cast("double") if c == "zip" else F.col(c).cast("double") for c in cols]
    return F.array(*parts)


def feature_matrix(features: DataFrame, cols: list[str] = INPUT_COLUMNS) -> DataFrame:
    """``customer_id, label, x (array<double>), features (vector)`` for every feature row.

    A row with a missing input is an error: models can't use it, and dropping it would skew them.
    """
    message = F.concat(F.lit("missing model input for customer "), F.coalesce(F.col("customer_id").cast("string"), F.lit("null")))
    return (
        features.select("customer_id", F.col(LABEL_COLUMN).alias("label"), input_array(cols).alias("x"))
        .withColumn("x", F.when(F.exists("x", lambda v: v.isNull()), F.raise_error(message)).otherwise(F.col("x")))
        .withColumn("features", array_to_vector("x"))
    )


def label_levels(matrix: DataFrame) -> list[str]:
    """Sorted distinct labels; only this short level list reaches the driver."""
    return sorted(r["label"] for r in matrix.select("label").distinct().collect())


def label_index(levels: list[str], col: str = "label") -> Column:
    out = F.lit(None).cast("double")
    for i, lv in reversed(list(enumerate(levels))):
        out = F.when(F.col(col) == F.lit(lv), F.lit(float(i))).otherwise(out)
    return out


def index_label(levels: list[str], col: str) -> Column:
    return F.element_at(F.array(*[F.lit(lv) for lv in levels]), F.col(col).cast("int") + 1)
