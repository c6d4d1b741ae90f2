"""Drop lines that many documents share, such as menus, notices and licence texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.storage import read_table, saved

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case; other letters stay."""
    key = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(key) == F.char_length(key)
    return F.when(plain, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def _mark(line: Column) -> Column:
    """128 bits of hash that stand for the line's key."""
    key = line_key(line)
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def _long(line: Column, min_chars: int) -> Column:
    return F.char_length(F.btrim(line, F.lit(BLANKS))) >= min_chars


def drop_common_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents, except in the largest id that holds them.

    Lines are compared by ``line_key``; keys shorter than ``min_chars`` are
    left alone. A removed key loses all its lines in a document, repeated ones
    included; the last holder keeps all of them. Returns all columns of
    ``docs`` with the cleaned text, then ``n_lines`` (before) and ``n_dropped``
    (which replace columns of the same names).

    A null text is one empty line and comes back as an empty text. Every row
    counts as a document, so rows that repeat an id count each time and are
    cleaned alike. A null id ranks below all others.

    Only hashes are exchanged to find the common lines. The pre-aggregated
    counts leave at most one row per task and line, however common it is.
    """
    names = docs.columns
    # The caller's columns stay apart from those added here, whatever their names.
    docs = docs.select(F.struct(*names).alias("_row"), F.col(id_col).alias("_key"))
    lines = F.split(F.coalesce(F.col("_row")[text_col], F.lit("")), "\n")
    marks = F.array_distinct(F.transform(F.filter(lines, lambda x: _long(x, min_chars)), _mark))
    held = saved(docs.select(F.col("_key").alias("_id"), F.explode(marks).alias("_m")).select("_id", "_m.a", "_m.b"), "line-hashes")
    common = saved(
        held.groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("_id").alias("_keeper"))
        .where(F.col("_n") >= min_docs)
        .drop("_n"),
        "common-lines",
    )
    drops = (
        held.join(common, ["a", "b"])
        .where(~F.col("_id").eqNullSafe(F.col("_keeper")))
        .groupBy("_id")
        .agg(F.collect_set(F.struct("a", "b")).alias("_drop"))
    )
    kept = F.when(F.col("_drop").isNull(), F.col("_lines")).otherwise(
        F.filter("_lines", lambda x: ~(_long(x, min_chars) & F.array_contains("_drop", _mark(x))))
    )
    joined = docs.join(drops, F.col("_key").eqNullSafe(F.col("_id")), "left").withColumn("_lines", lines).withColumn("_kept", kept)
    found = {
        text_col: F.array_join("_kept", "\n"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dropped": (F.size("_lines") - F.size("_kept")).cast("long"),
    }
    given = {c: F.col("_row")[c] for c in names}
    return joined.select(*(c.alias(name) for name, c in (given | found).items()))


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped per document and a digest of the text that remains."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
