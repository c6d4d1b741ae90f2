"""Find licence statements in documents by voting on how a text lines up with known notices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StructType

from cartwheel.llm.license_texts import NOTICES, PHRASES
from cartwheel.llm.resampling import lower_words
from cartwheel.llm.storage import read_table, saved
from cartwheel.llm.words import BYTE_VALUE, blocks, span_hash

GRAM = 3  # words
#: Inserted or missing words that a notice may hold before its parts count as apart.
SLACK = 8
#: Share of a notice's words that a text must hold in the notice's order.
MIN_SHARE = 0.8
#: The phrases that are counted for each document.
COUNTED = ("under the mit license", "apache license version 2", "cc by nc")


def word_grams(texts: pa.Array, width: int = GRAM) -> pa.Array:
    """A 64-bit hash of every ``width`` neighbouring words of each text, A-Z taken in lower case."""
    parts = []
    for block in blocks(texts):
        data, found = lower_words(block)
        hashes = span_hash(BYTE_VALUE[data], found.start, found.end)
        counts = np.maximum(np.diff(found.first) - width + 1, 0)
        ends = np.cumsum(counts)
        start = np.arange(ends[-1]) + np.repeat(found.first[:-1] - ends + counts, counts)
        grams = span_hash(hashes, start, start + width).view(np.int64)
        parts.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), grams))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


@arrow_udf(LongType())
def license_word_count(texts: pa.Array) -> pa.Array:
    """Number of words in each text as ``word_grams`` takes them; 0 for a null text."""
    counts = [np.diff(lower_words(b)[1].first) for b in blocks(texts)]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())


def template_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every word group of the templates with its place: ``gram``, ``template``, ``label``, ``exact``, ``size``, ``at``."""
    templates = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for label, text in notices.items()]
    rows = []
    for number, ((_, label, exact), grams) in enumerate(zip(templates, word_grams(pa.array([t[0] for t in templates], pa.string())).to_pylist())):
        rows += [(gram, number, label, exact, len(grams) + GRAM - 1, at) for at, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, label string, exact boolean, size int, at int")


def license_spans(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Where documents hold licence phrases and notices.

    ``phrases`` maps a phrase of three words or more to its label, ``notices``
    a label to a text of 20 words or more. Phrases are found word for word at
    every place; a notice is found where a text has at least ``MIN_SHARE`` of
    its words in order. Of notices that begin at about the same place, only the
    one with the most words in common is returned.

    Every three neighbouring words of a document that also stand in a template
    vote for the place where that template would begin. Votes for a place, and
    for those up to ``SLACK`` words beside it, add up to the share of the template
    that the text holds. The templates are a fixed list of a few thousand word
    groups, so the votes are found by a broadcast join without moving any text.

    Returns the id column, ``label``, ``template`` (its number), ``phrase``
    (null for a notice), ``first_word`` (from 0; a notice whose beginning is
    missing may begin before the text) and ``share``. Null texts have no words. Texts
    under one id are searched separately, equal ones once.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = StructType([docs.schema["id"]]).add("copy", "long").add("grams", ArrayType(LongType()))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copy"), word_grams(batch.column("text"))], names=out.names)

    every = docs.select("id", F.xxhash64("text").alias("copy"), "text").mapInArrow(grams, out)
    every = every.select("id", "copy", F.posexplode("grams").alias("word", "gram"))
    votes = every.join(F.broadcast(template_places(docs.sparkSession, phrases, notices)), "gram")
    places = votes.groupBy("id", "copy", "template", "label", "exact", "size", (F.col("word") - F.col("at")).alias("first_word")).agg(
        F.collect_set("at").alias("held")
    )
    places = saved(places.where(~F.col("exact") | (F.size("held") == F.col("size") - GRAM + 1)), "license-votes")

    near = Window.partitionBy("id", "copy", "template").orderBy("first_word").rangeBetween(-SLACK, SLACK)
    beside = Window.partitionBy("id", "copy").orderBy("first_word").rangeBetween(-SLACK, SLACK)
    words = F.transform(F.flatten(F.collect_list("held").over(near)), lambda x: F.sequence(x, x + GRAM - 1))
    merit = F.struct("common", "share", F.size("held"), -F.col("first_word"), "template")
    columns = [F.col("id").alias(id_col), "label", "template"]
    found = (
        places.where(~F.col("exact"))
        .withColumn("common", F.size(F.array_distinct(F.flatten(words))))
        .withColumn("share", F.col("common") / F.col("size"))
        .where(F.col("share") >= MIN_SHARE)
        .withColumn("merit", merit)
        .withColumn("best", F.max("merit").over(beside))
        .where("merit = best")
        .select(*columns, F.lit(None).cast("string").alias("phrase"), "first_word", "share")
    )
    text = F.element_at(F.array(*map(F.lit, phrases)), F.col("template") + 1)
    return places.where("exact").select(*columns, text.alias("phrase"), "first_word", F.lit(1.0).alias("share")).unionByName(found)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document, how sure that is, and where the most common phrases stand."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = F.col("phrase").isin(*COUNTED)
    found = (
        license_spans(docs)
        .groupBy("doc_id")
        .agg(
            F.count_if(counted).alias("n_base"),
            F.min(F.when(counted, F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(counted, F.col("first_word"))).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(counted, F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
            F.max("share").alias("score"),
        )
    )
    return docs.select("doc_id", license_word_count("text").alias("n_words")).join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
