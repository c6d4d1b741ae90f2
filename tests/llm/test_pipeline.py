"""All stages of the corpus pipeline on made-up documents: odd rows, copies, clashing columns and no rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartwheel.llm import lines, mixing
from cartwheel.llm.words import word_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, times string"


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return ". ".join(" ".join(rng.choices("the paper was read by many people in a quiet town near old hills".split(), k=12)) for _ in range(12)) + "."


def tables(spark, folder, rows: list[tuple]) -> str:
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] % 3 > 0), 0) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_all_stages_keep_the_columns_and_pack_the_rest(spark, tmp_path):
    junk = "$$ ## click >>> 000 !!!! " * 30
    rows = [(i, prose(i) if i % 3 else junk + str(i), "en", f"s{i % 2}" if i % 7 else None, 0, "x") for i in range(90)]
    rows += [(100 + i, prose(1), "en", "s1", 0, "x") for i in range(3)]  # copies of document 1
    rows += [(200, None, None, None, None, None), (201, "", "en", "s0", 0, ""), (None, prose(500), None, None, None, None), (2, prose(2), "en", "s0", 0, "x")]
    folder = tables(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    left = {r["doc_id"] for r in docs.collect()}
    assert left and not left & {100, 101, 102} and not {i for i in left if i is not None and i < 90 and i % 3 == 0}
    pieces = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in pieces.collect()} == left


def test_no_documents_give_no_sequences(spark, tmp_path):
    folder = tables(spark, tmp_path, [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, folder).count() == 0, name


def test_taken_words_come_near_the_targets(spark):
    docs = spark.createDataFrame([(i, prose(i)[: 40 + i * 7], f"s{i % 3}") for i in range(150)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs.withColumn("size", word_count("text")), F.col("size")).collect()
    taken: dict = {}
    for r in rows:
        taken[r["source"], r["target"]] = taken.get((r["source"], r["target"]), 0) + r["size"] * r["times"]
    assert len(taken) == 3 and all(words == pytest.approx(target, abs=1) for (_, target), words in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(sum(r["size"] for r in rows))


def test_columns_of_the_same_names_are_kept(spark):
    text = "A line that is long enough to be compared.\nshort"
    docs = spark.createDataFrame([(i, text, f"s{i}", "mine", "too") for i in range(6)], "_id long, text string, _source string, _lines string, _row string")
    found = lines.drop_common_lines(docs, id_col="_id")
    assert [r["n_dropped"] for r in found.orderBy("_id").collect()] == [1] * 5 + [0]
    mixed = mixing.mix_sources(docs, F.lit(3), id_col="_id", source_col="_source")
    for out in (found, mixed):
        assert {(r["_source"], r["_lines"], r["_row"]) for r in out.collect()} == {(f"s{i}", "mine", "too") for i in range(6)}
