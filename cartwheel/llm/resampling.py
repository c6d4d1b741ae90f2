"""Draw documents that resemble a target text collection, by importance weights of hashed word features."""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cartwheel.llm.storage import read_table, saved
from cartwheel.llm.words import BYTE_VALUE, Block, Words, blocks, mix, span_hash, words
from cartwheel.operators.ranking import rank_within, value_buckets

BUCKETS = 10_000
#: Bytes of words: digits, letters and every byte of a character beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True


def _crc_table() -> np.ndarray:
    """What each byte value adds to a CRC-32 of the reflected polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()


def crc_of_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for each span.

    Spans of one length are the rows of a byte matrix, whose CRCs all advance
    together, one column at a time.
    """
    found = np.zeros(len(start), np.uint32)
    size = end - start
    order = np.argsort(size, kind="stable")
    cuts = np.flatnonzero(np.diff(size[order])) + 1
    for rows in np.split(order, cuts):
        if not len(rows):
            continue
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in range(int(size[rows[0]])):
            crc = (crc >> 8) ^ CRC[(crc ^ data[start[rows] + column]) & 0xFF]
        found[rows] = ~crc
    return found


def lower_words(block: Block) -> tuple[np.ndarray, Words]:
    """A block's bytes with A-Z in lower case, and its words of ASCII letters, digits and characters beyond ASCII."""
    data = np.where((block.data >= 0x41) & (block.data <= 0x5A), block.data + np.uint8(0x20), block.data)
    return data, words(Block(block.row, data, block.offsets), LETTER)


def feature_buckets(block: Block, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and text of every feature of a block, and the number of words of each text.

    Features are the words and the pairs of neighbouring words, joined by one
    space. The CRC of each distinct feature is computed once per block.
    """
    data, found = lower_words(block)
    text = found.text_of()
    pair = np.flatnonzero(text[1:] == text[:-1])
    hashes = span_hash(BYTE_VALUE[data], found.start, found.end)
    keys = np.concatenate([hashes, mix(hashes[pair] + mix(hashes[pair + 1]))])
    _, first, feature = np.unique(keys, return_index=True, return_inverse=True)

    single = first[first < len(hashes)]
    double = pair[first[first >= len(hashes)] - len(hashes)]
    # The distinct pairs are written out with one space between their words, whatever stood there.
    left, right = found.end[double] - found.start[double], found.end[double + 1] - found.start[double + 1]
    ends = np.cumsum(left + right + 1)
    starts = ends - left - right - 1
    joined = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
    for at, word, size in ((starts, double, left), (starts + left + 1, double + 1, right)):
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        joined[np.repeat(at, size) + within] = data[np.repeat(found.start[word], size) + within]

    crc = np.empty(len(first), np.uint32)
    crc[first < len(hashes)] = crc_of_spans(data, found.start[single], found.end[single])
    crc[first >= len(hashes)] = crc_of_spans(joined, starts, ends)
    return (crc % buckets)[feature], np.concatenate([text, text[pair]]), np.diff(found.first)


def bucket_counts(texts: DataFrame, text_col: str, buckets: int) -> dict[int, int]:
    """Features of all texts in each bucket that has any: at most ``buckets`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                total += np.bincount(feature_buckets(block, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select(text_col).mapInArrow(count, StructType().add("bucket", "long").add("n", "long"))
    return dict(map(tuple, counted.groupBy("bucket").agg(F.sum("n")).collect()))


def bucket_gains(raw: dict[int, int], target: dict[int, int], buckets: int) -> np.ndarray:
    """How much likelier each bucket is in the target than in the raw texts: 1,000 times the logarithm, rounded down."""
    raw_total, target_total = sum(raw.values()), sum(target.values())
    ratios = (
        (target.get(b, 0) + 1) * (raw_total + buckets) / ((raw.get(b, 0) + 1) * (target_total + buckets)) for b in range(buckets)
    )
    return np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int64)


def importance_weights(
    docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How much each document's features resemble those of the ``target`` texts rather than those of all ``docs``.

    Returns one row for each row of ``docs``: the id column, ``n_words``,
    ``n_features`` and ``weight``, the mean gain of the features rounded down.
    Null texts have no features, and a text without features weighs 0. With no
    target texts, all buckets are equally likely there.

    Both collections are counted in full. What reaches the Spark driver, and
    returns to the tasks, is one number for each bucket, however large they are.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets), buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                bucket, text, n_words = feature_buckets(block, buckets)
                total = np.zeros(len(block), np.int64)
                np.add.at(total, text, gains[bucket])
                n_features = np.bincount(text, minlength=len(block))
                columns = [n_words, n_features, total // np.maximum(n_features, 1)]
                ids = batch.column("id").slice(block.row, len(block))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["id", "n_words", "n_features", "weight"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = StructType([docs.schema["id"]])
    for name in ("n_words", "n_features", "weight"):
        out = out.add(name, LongType())
    return docs.mapInArrow(weigh, out).withColumnRenamed("id", id_col)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    buckets: int = BUCKETS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, likelier the more they resemble the target texts.

    Adds to the columns of ``importance_weights`` a ``score``, the weight plus
    Gumbel noise from a hash of ``seed`` and the id, and ``rank``, the place of
    each drawn document by score (ties: the smaller id first) and null for the
    others. Documents of fewer than ``min_words`` words aren't drawn and don't
    count towards the share. Reruns draw the same documents. A null id is
    hashed as an empty one and ranks first among equals.
    """
    noise = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    weights = importance_weights(docs, target, buckets, id_col, text_col)
    scored = saved(weights.withColumn("score", F.col("weight") + gumbel), "importance-scores")
    able = scored.where(F.col("n_words") >= min_words).withColumn("_below", -F.col("score"))
    draws = able.count() * percent // 100
    place, _ = value_buckets(able, "_below")
    ranked = rank_within(able, [], place, [F.col("_below"), F.asc_nulls_first(id_col)]).drop("_below")
    drawn = F.when(F.col("rank") <= draws, F.col("rank"))
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", drawn).unionByName(rest)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's resemblance to the benchmark texts, and its place in a draw of a quarter of them."""
    docs, target = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
