"""Turn a raw document table into packed training sequences.

Five stages run one after the other: documents of low quality go, lines that
many documents share go, one document of each near-duplicate group stays, the
sources are mixed to target weights, and the mix is packed into sequences. Each
stage's output is written as Parquet and is the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.lines import drop_common_lines
from cartwheel.llm.mixing import mix_sources
from cartwheel.llm.neardups import near_duplicate_classes
from cartwheel.llm.packing import pack_documents, read_tokenizer
from cartwheel.llm.quality import quality_score, trained_on_corpus
from cartwheel.llm.storage import read_table, saved
from cartwheel.llm.words import word_count
from cartwheel.session import broadcast_if_small


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones scores at 0.7 or more."""
    net = trained_on_corpus(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(net, F.col("text")) >= 0.7)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share; the last holder keeps them."""
    return drop_common_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, and any without an id."""
    others = near_duplicate_classes(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(broadcast_if_small(saved(others, "later-copies")), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as a 1-2-3 mix of the sources takes it: not at all, once or up to three times.

    The mix is chosen from ids, sources and word counts alone; only then are the texts taken. Rows that repeat
    an id are taken together.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("words"))
    sized = sized.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("words").alias("words"))
    taken = mix_sources(sized, F.col("words")).where("times > 0").select("doc_id", "times")
    taken = broadcast_if_small(saved(taken, "source-mix"))
    mixed = docs.join(taken, docs["doc_id"].eqNullSafe(taken["doc_id"]))
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    return mixed.select(row, F.explode(F.sequence(F.lit(1), taken["times"]))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
