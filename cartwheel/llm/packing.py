"""Pack tokenised documents into training sequences of fixed length with little padding."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartwheel.llm.storage import read_table, saved
from cartwheel.llm.words import Block, blocks, word_hashes, words

#: Words whose tokens a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Words encoded at a time; the tokenizer's own records of a word take far more memory than its ids.
ENCODED_TOGETHER = 2048


class WordTokens:
    """Token ids of texts, for tokenizers that treat each word between blanks alone.

    A word is encoded once and then looked up, as corpora repeat most of their words.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(tokenizer)
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted word hashes
        self.entry = np.zeros(0, np.int64)  # their places below
        self.ids = np.zeros(0, np.uint32)  # the ids of all known words, one after the other
        self.start = np.zeros(1, np.int64)

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode new words, given in the order of their hashes."""
        groups = (texts[i : i + ENCODED_TOGETHER] for i in range(0, len(texts), ENCODED_TOGETHER))
        found = [np.array(e.ids, np.uint32) for group in groups for e in self.encoder.encode_batch(group, add_special_tokens=False)]
        ends = self.start[-1] + np.cumsum([len(x) for x in found])
        at = np.searchsorted(self.known, hashes)
        self.entry = np.insert(self.entry, at, np.arange(len(self.start) - 1, len(self.start) - 1 + len(found)))
        self.known = np.insert(self.known, at, hashes)
        self.start = np.append(self.start, ends)
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, block: Block, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's texts, each closed by ``end_id``, and where each text starts."""
        found = words(block)
        hashes = word_hashes(block, found)
        unique, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.clear()
        at = np.searchsorted(self.known, unique)
        new = np.append(self.known, ~unique[-1:])[at] != unique
        if new.any():
            data = block.data.tobytes()
            self.learn(unique[new], [data[found.start[i] : found.end[i]].decode() for i in sample[new]])
        entry = self.entry[np.searchsorted(self.known, unique)][which]
        length = (self.start[1:] - self.start[:-1])[entry]
        ends = np.concatenate([[0], np.cumsum(length)])
        flat = self.ids[np.arange(ends[-1]) + np.repeat(self.start[entry] - ends[:-1], length)]
        stops = ends[found.first[1:]]
        return np.insert(flat, stops, end_id), np.concatenate([[0], stops + np.arange(1, len(block) + 1)])


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    return WordTokens(tokenizer)


def fill_patterns(window: int) -> list[tuple[int, ...]]:
    """Shallow combinations of lengths that fill a window: one, two, or three with one repeated."""
    pairs = [(a, window - a) for a in range((window + 1) // 2, window)]
    triples = [(*sorted((a, a, window - 2 * a), reverse=True),) for a in range(1, (window + 1) // 2)]
    return [(window,), *pairs, *triples]


def repeat_counts(patterns: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 500) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern to use up the histogram.

    Multiplicative updates keep every count non-negative and lower the squared error at each step.
    """
    column = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.concatenate([np.asarray(p) for p in patterns])
    goal = np.bincount(column, histogram[length], len(patterns))
    x = np.bincount(column, histogram[length] / 3, len(patterns))
    for _ in range(steps):
        used = np.bincount(length, x[column], len(histogram))
        x *= goal / np.maximum(np.bincount(column, used[length], len(patterns)), 1e-9)
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[list[tuple[int, int]], int]]:
    """Cover all pieces of a length histogram by windows; the last index is the window's length.

    Returns (pattern, repeats) pairs, a pattern being (length, times) pairs. The
    least-squares counts are rounded and limited to the pieces there are. What
    is left is packed greedily, longest piece first and then the longest that
    fits. The work depends on the window, not on the number of pieces.
    """
    window, left, plan = len(histogram) - 1, histogram.astype(np.int64).copy(), []
    patterns = fill_patterns(window)
    counts = np.floor(repeat_counts(patterns, histogram.astype(float)) + 0.5).astype(np.int64)
    for i in np.argsort(-counts, kind="stable"):
        pattern = [(n, patterns[i].count(n)) for n in dict.fromkeys(patterns[i])]
        repeats = min(int(counts[i]), *(int(left[n]) // k for n, k in pattern))
        if repeats > 0:
            plan.append((pattern, repeats))
            for n, k in pattern:
                left[n] -= k * repeats
    while left.any():
        space, pattern = window, []
        free = np.flatnonzero(left)
        while (at := int(np.searchsorted(free, space, side="right"))) and space:
            n = int(free[at - 1])
            k = min(int(left[n]), space // n)
            pattern.append((n, k))
            space -= n * k
            free = free[: at - 1]
        repeats = min(int(left[n]) // k for n, k in pattern)
        plan.append((pattern, repeats))
        for n, k in pattern:
            left[n] -= k * repeats
    return plan


def slots(plan: list[tuple[list[tuple[int, int]], int]]) -> np.ndarray:
    """Rows (length, first place, first sequence, offset): where runs of equally long pieces go."""
    rows, placed, sequence = [], defaultdict(int), 0
    for pattern, repeats in plan:
        offset = 0
        for n, k in pattern:
            for _ in range(k):
                rows.append((n, placed[n], sequence, offset))
                placed[n] += repeats
                offset += n
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Assign every token of every document to a place in a sequence of ``window`` tokens.

    ``tokenizer`` is the JSON of a tokenizer that drops blanks; ``end_id``
    closes each document. Documents are cut every ``window`` tokens, the last
    pieces are combined to fill windows. Returns one row per piece: the id
    column, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (checksum of its ids as little-endian 32-bit integers, for
    loaders to verify), ``doc_tokens``, ``sequence_id`` and ``offset``.

    A null or empty text is one ``end_id``. Each row is a document, also when
    ids repeat or are null; other columns are dropped.

    Only the histogram of piece lengths (``window`` numbers) reaches the driver.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["start", "length", "ids_crc32", "doc_tokens", "_part", "_place"]
    schema = StructType([StructField("_id", docs.schema[id_col].dataType)])
    for name in names:
        schema = schema.add(name, "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, seen = word_tokens(shared.value), TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                ids, first = encoder.encode(block, end_id)
                total = np.diff(first)
                pieces = -(-total // window)
                doc = np.repeat(np.arange(len(block)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(window, total[doc] - start)
                data, at = memoryview(ids.astype("<u4").tobytes()), first[doc] + start
                check = [crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                place = np.empty(len(doc), np.int64)
                place[order] = np.arange(len(doc)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=window + 1)
                columns = [batch.column("_id").take(pa.array(block.row + doc)), start, length, check, total[doc], np.full(len(doc), part), place]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["_id", *names])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    pieces = saved(texts.mapInArrow(cut, schema), "pieces")
    counts = saved(pieces.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n")), "piece-lengths")
    histogram = np.zeros(window + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    runs = slots(plan_windows(histogram))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("_part", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))

    def put(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = (runs[:, 0] << 48) + runs[:, 1]
        for frame in frames:
            place = frame.pop("_place").to_numpy()
            run = runs[np.searchsorted(key, (frame["length"].to_numpy() << 48) + place, side="right") - 1]
            yield frame.assign(sequence_id=run[:, 2] + place - run[:, 1], offset=run[:, 3])

    placed = pieces.join(earlier, ["_part", "length"]).select(
        "_id", *names[:4], (F.col("_place") + F.col("_before")).alias("_place")
    )
    out = StructType(schema.fields[:5]).add("sequence_id", "long").add("offset", "long")
    return placed.mapInPandas(put, out).withColumnRenamed("_id", id_col)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, read_tokenizer())


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON of a tokenizer file; the folder defaults to the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
