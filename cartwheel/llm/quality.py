"""A byte-level convolutional network that scores the quality of whole documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from cartwheel.llm.storage import read_table, saved
from cartwheel.llm.words import Block, blocks

CELL = 32  # bytes; a chunk is two neighbouring cells, so each byte lies in two chunks
LAGS = range(2, 26)  # distances at which a byte is compared with earlier ones
NOTHING = 0xFF  # never occurs in UTF-8
PER_LABEL, LONGEST = 2000, 20_000  # texts of each label that a fit uses, and their characters, at most

# Kinds of bytes that the filters see: 0 is left for bytes that follow the end of a text.
KINDS = ("\n", " \t\r\x0b\x0c", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?", "!", "'\"-()/")
KIND = np.full(256, len(KINDS) + 1, np.uint8)
KIND[0x80:] = len(KINDS) + 2
KIND[NOTHING] = 0
for _i, _chars in enumerate(KINDS):
    KIND[list(_chars.encode())] = _i + 1
CHANNELS = len(KINDS) + 2 + len(LAGS)


def _count(flags: np.ndarray) -> np.ndarray:
    """True flags in each cell; eight are added at a time as the bytes of an integer."""
    lanes = flags.view(np.uint64).reshape(-1, CELL // 8).sum(axis=1, dtype=np.uint64)
    return (lanes * np.uint64(0x0101010101010101)) >> np.uint64(56)


def chunks(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of the filters for each chunk of a block, and the first chunk of each text.

    Inputs are the shares of each kind of byte in the chunk and the shares of
    bytes that equal the one ``lag`` bytes before. An empty text is one empty chunk.
    """
    lengths = np.diff(block.offsets)
    cells = np.maximum(1, -(-lengths // CELL)) + 1  # one empty cell after each text
    first = np.concatenate([[0], np.cumsum(cells)]) + 1
    laid = np.full((first[-1] + 1) * CELL, NOTHING, np.uint8)
    laid[np.arange(len(block.data)) + np.repeat(first[:-1] * CELL - block.offsets[:-1], lengths)] = block.data
    kind, there = KIND[laid], laid != NOTHING
    seen = np.empty((len(laid) // CELL, CHANNELS), np.float32)
    for k in range(CHANNELS - len(LAGS)):
        seen[:, k] = _count(kind == k + 1)
    same = np.zeros(len(laid), bool)
    for k, lag in enumerate(LAGS, CHANNELS - len(LAGS)):
        np.equal(laid[lag:], laid[:-lag], out=same[lag:])
        seen[:, k] = _count(same & there)
    size = _count(there).astype(np.float32)
    pairs = (seen[:-1] + seen[1:]) / np.maximum(1, size[:-1] + size[1:])[:, None]
    real = np.ones(len(pairs), bool)
    real[first - 1] = False
    return pairs[real], first[:-1] - 1 - np.arange(len(lengths))


@dataclass
class Network:
    """Filters over chunks, pooled over the text by maximum and mean, then one logistic unit."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def pooled(self, inputs: np.ndarray, first: np.ndarray) -> np.ndarray:
        found = np.maximum(inputs @ self.filters + self.bias, 0)
        count = np.diff(np.append(first, len(inputs)))[:, None]
        return np.hstack([np.maximum.reduceat(found, first), np.add.reduceat(found, first) / count])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for each text of a column."""
        parts = [self.pooled(*chunks(b)) @ self.weights + self.offset for b in blocks(texts)]
        return 1 / (1 + np.exp(-np.concatenate(parts).astype(np.float64))) if parts else np.zeros(0)


def fit(texts: list[str], labels: list[int], filters: int = 32, epochs: int = 30, batch: int = 32, rate: float = 0.01) -> Network:
    """Learn a network by Adam on the cross-entropy of the given texts."""
    rng = np.random.default_rng(7)
    net = Network(
        rng.normal(0, 0.5, (CHANNELS, filters)).astype(np.float32),
        np.full(filters, 0.05, np.float32),
        rng.normal(0, 0.1, 2 * filters).astype(np.float32),
        np.zeros(1, np.float32),
    )
    inputs = []
    for b in blocks(pa.array(texts, pa.string())):
        x, first = chunks(b)
        inputs += np.split(x, first[1:])
    truth = np.asarray(labels, np.float32)
    parts = [net.filters, net.bias, net.weights, net.offset]
    mean, spread, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for epoch in range(epochs):
        order = rng.permutation(len(inputs))
        for rows in np.split(order, range(batch, len(order), batch)):
            x = np.concatenate([inputs[i] for i in rows])
            count = np.array([len(inputs[i]) for i in rows])
            first = np.concatenate([[0], np.cumsum(count)[:-1]])
            found = np.maximum(x @ net.filters + net.bias, 0)
            top = np.array([f + found[f : f + n].argmax(axis=0) for f, n in zip(first, count)])
            pooled = np.hstack([np.take_along_axis(found, top, 0), np.add.reduceat(found, first) / count[:, None]])
            error = (1 / (1 + np.exp(-(pooled @ net.weights + net.offset))) - truth[rows]) / len(rows)
            back = error[:, None] * net.weights
            inner = np.repeat(back[:, filters:] / count[:, None], count, axis=0)
            np.add.at(inner, (top, np.arange(filters)), back[:, :filters])
            inner *= found > 0
            step += 1
            for i, g in enumerate((x.T @ inner, inner.sum(0), pooled.T @ error + 1e-4 * net.weights, error.sum(keepdims=True))):
                mean[i] += 0.1 * (g - mean[i])
                spread[i] += 0.001 * (g * g - spread[i])
                move = mean[i] / (1 - 0.9**step) / (np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8)
                parts[i] -= (rate * (1 - epoch / epochs) * move).astype(np.float32)
    return net


def train(labelled: DataFrame, per_label: int = PER_LABEL, longest: int = LONGEST) -> Network:
    """Fit a network to rows of ``text`` and ``quality`` (0 or 1).

    The fit uses at most ``per_label`` texts of each label, drawn by a hash of
    the text, none above ``longest`` characters. Null texts and labels are left out.
    With no usable rows, every text scores one half.
    """
    usable = labelled.where(F.char_length("text") <= longest).select("text", "quality")
    rows = [
        r
        for label in (0, 1)
        for r in usable.where(F.col("quality") == label).orderBy(F.xxhash64("text"), "text").limit(per_label).collect()
    ]
    if not rows:
        return Network(np.zeros((CHANNELS, 1), np.float32), np.zeros(1), np.zeros(2), np.zeros(1))
    return fit([r["text"] for r in rows], [r["quality"] for r in rows])


def quality_score(net: Network, text: Column) -> Column:
    """The network's probability that a text is good; null and empty texts get a score too."""

    @arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(net.score(texts), pa.float64())

    return score(text)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold by the checksum of its id; a null id is in none."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, longest: int = LONGEST) -> DataFrame:
    """The labelled texts that ``train`` would draw, as ``text`` and ``quality``.

    Labels meet hashes of the texts first, so that only the texts drawn ever
    leave their task. Copies of a text count once for each label.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("draw")).where(F.char_length("text") <= longest)
    draws = hashed.select("doc_id", "draw").join(labels, "doc_id").groupBy("quality", "draw").agg(F.min("doc_id").alias("doc_id"))
    draws = saved(draws, "training-draws")
    first, second = (draws.where(F.col("quality") == label).orderBy("draw").limit(per_label) for label in (0, 1))
    drawn = hashed.join(F.broadcast(first.union(second)), ["doc_id", "draw"])
    return saved(drawn.dropDuplicates(["quality", "draw"]).select("text", "quality"), "training-texts")


def trained_on_corpus(docs: DataFrame, labels: DataFrame) -> Network:
    """A network fitted to the labelled documents outside the held-out fold."""
    seen = labels.where(~in_fold("doc_id", 4, 2)).select("doc_id", "quality")
    return train(training_texts(docs, seen))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a network trained on three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    net = trained_on_corpus(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), quality_score(net, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
