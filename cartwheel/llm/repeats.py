"""Remove word passages that earlier documents already hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from cartwheel.llm.storage import read_table, saved
from cartwheel.llm.words import Block, blocks, mix, span_hash, windows, word_hashes, words

WINDOW = 13  # words
ROUNDS = 1
#: Words that may decide a symbol, by round; wider symbols name no window.
REACH = {1: 4, 2: 9}
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def compressed(names: np.ndarray, text: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Recompress word sequences; the symbols of the last round, as the words that decided each of them.

    A round first replaces every run of equal symbols by one symbol, then
    every pair whose first symbol is of the left kind and whose second is of the
    right kind; a hash of the name decides the kind. New names are hashes of the
    old ones, so all tasks name equal symbols alike without exchanging a table.

    Symbol ``k`` of a round depends on the words ``low[k]`` to ``high[k]`` only:
    wherever these words occur, the same symbol arises. It lies beyond the text
    (-1 or the number of words + 1) if the text's end took part.
    """
    size = len(names)
    low, high = np.arange(size), np.arange(1, size + 1)

    def spread(lower: np.ndarray, upper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds that include those of a symbol's neighbours of the same text."""
        left, right = np.full(len(names), -1), np.full(len(names), size + 1)
        near = text[1:] == text[:-1]
        left[1:][near], right[:-1][near] = lower[:-1][near], upper[1:][near]
        return np.minimum(left, lower), np.maximum(right, upper)

    for turn in range(1, rounds + 1):
        low, high = spread(low, high)
        first = np.flatnonzero(np.append(len(names) > 0, (names[1:] != names[:-1]) | (text[1:] != text[:-1])))
        run = np.diff(np.append(first, len(names)))
        last = first + run - 1
        names, text, low, high = mix(names[first] + mix(run.astype(np.uint64))), text[first], low[first], high[last]
        right = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        joined = np.zeros(len(names), bool)
        joined[:-1] = ~right[:-1] & right[1:] & (text[1:] == text[:-1])
        wide_low, wide_high = spread(low, high)
        second = np.roll(joined, 1)
        low = np.where(right & ~second, wide_low, low)
        high = np.where(~right & ~joined, wide_high, high)
        at = np.flatnonzero(joined)
        names[at], high[at] = mix(names[at] + mix(names[at + 1] + np.uint64(turn))), high[at + 1]
        keep = ~second
        names, text, low, high = names[keep], text[keep], low[keep], high[keep]
    return low, high


def named_windows(block: Block, width: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, symbol, first word and text of every window of ``width`` words within a text of a block.

    The symbol is the one with the smallest hash among those that words inside
    the window decide, so equal windows have equal symbols, and neighbouring
    windows mostly share theirs. A window without any, such as one within a
    long run of one word, stands for itself.
    """
    found = words(block)
    hashes = word_hashes(block, found)
    start, end, text = windows(found.first, width)
    full = end - start == width
    start, end, text = start[full], end[full], text[full]
    own = span_hash(hashes, start, end)
    low, high = compressed(hashes, found.text_of(), rounds)
    inner = (low >= 0) & (high <= len(hashes)) & (high - low <= REACH[rounds])
    least = np.full(len(hashes) + width, NONE)
    np.minimum.at(least, low[inner], span_hash(hashes, low[inner], high[inner]))
    symbol = least[start]
    for step in range(1, width - REACH[rounds] + 1):
        symbol = np.minimum(symbol, least[start + step])
    return own, np.where(symbol == NONE, own, symbol), start, text


def _listed(text: np.ndarray, values: np.ndarray, texts: int) -> pa.ListArray:
    """The distinct ``values`` of each text as a column of lists."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    ends = np.searchsorted(text[new], np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, values[new].view(np.int64))


def _marked(marks: pa.Array, block: Block, text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` stand in the list that belongs to their text; a null list is empty."""
    lists = marks.slice(block.row, len(block))
    owner = np.repeat(np.arange(len(block)), lists.value_lengths().fill_null(0).to_numpy())
    listed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    salted = [v ^ mix(t.astype(np.uint64) + np.uint64(1)) for v, t in ((values, text), (listed, owner))]
    return np.isin(*salted)


def remove_repeats(
    docs: DataFrame, width: int = WINDOW, rounds: int = ROUNDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word in a passage of ``width`` words that also starts in a document with a smaller id.

    Passages are judged on the input, not on what is left of it. Returns the id
    column, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one
    space. Null texts have no words. Rows that repeat an id are one document;
    a row with a null id keeps all its words and takes none from others.

    Recompression names parts of the texts, so equal passages hold equal
    symbols. Only symbols are compared over all documents, about one for six
    words. Passages around a symbol that several documents share are then
    verified by the hash of all their words. Texts equal to an earlier one go
    as a whole beforehand.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_field = docs.schema["id"]
    lists = ArrayType(LongType())

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                _, symbol, _, text = named_windows(block, width, rounds)
                ids = batch.column("id").slice(block.row, len(block))
                yield pa.RecordBatch.from_arrays([ids, _listed(text, symbol, len(block))], names=["id", "marks"])

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = words(block)
                hashes = word_hashes(block, found)
                long = np.flatnonzero(np.diff(found.first) >= width)
                keys = [span_hash(h, found.first[long], found.first[long + 1]).view(np.int64) for h in (hashes, mix(hashes))]
                ids = batch.column("id").slice(block.row, len(block)).take(pa.array(long))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, keys)], names=["id", "a", "b"])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                own, symbol, _, text = named_windows(block, width, rounds)
                hit = _marked(batch.column("marks"), block, text, symbol)
                ids = batch.column("id").slice(block.row, len(block))
                yield pa.RecordBatch.from_arrays([ids, _listed(text[hit], own[hit], len(block))], names=["id", "marks"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                own, _, start, text = named_windows(block, width, rounds)
                found = words(block)
                hit = start[_marked(batch.column("marks"), block, text, own)]
                edges = np.bincount(hit, minlength=len(found.start) + width + 1) - np.bincount(hit + width, minlength=len(found.start) + width + 1)
                whole = batch.column("copy").slice(block.row, len(block)).is_valid().to_numpy(zero_copy_only=False)
                owner = found.text_of()
                keep = (np.cumsum(edges)[: len(found.start)] == 0) & ~whole[owner]
                size = found.end[keep] - found.start[keep] + 1  # with the space after it
                ends = np.cumsum(size)
                data = np.append(block.data, np.uint8(0x20))[np.arange(size.sum()) + np.repeat(found.start[keep] - ends + size, size)]
                data[ends - 1] = 0x20
                bounds = np.append(0, ends)[np.searchsorted(owner[keep], np.arange(len(block) + 1))]
                data = data.tobytes()
                texts = [data[a : max(a, b - 1)].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                total = np.diff(found.first)
                removed = total - np.bincount(owner[keep], minlength=len(block))
                ids = batch.column("id").slice(block.row, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(total), pa.array(removed), pa.array(texts, pa.string())], names=["id", "n_words", "n_removed", "text"])

    marked = StructType([id_field]).add("marks", lists)
    known = docs.where("id is not null")
    whole = saved(known.mapInArrow(sequences, StructType([id_field]).add("a", "long").add("b", "long")), "word-sequences")
    firsts = saved(whole.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"), "first-texts")
    copies = saved(whole.join(firsts, ["a", "b"]).where("id > first").select("id", F.lit(True).alias("copy")).distinct(), "text-copies")

    held = known.mapInArrow(symbols, marked).select("id", F.explode("marks").alias("mark"))
    spans = held.groupBy("mark").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = saved(spans.where("first < last").select("mark"), "shared-symbols")
    marks = held.join(shared, "mark").groupBy("id").agg(F.collect_set("mark").alias("marks")).join(copies, "id", "left_anti")
    texts = docs.repartition("id")  # the one exchange of the texts, used by both joins below
    found = texts.join(marks, "id").select("id", "text", "marks").mapInArrow(passages, marked)
    found = found.select("id", F.explode("marks").alias("mark"))
    repeated = found.groupBy("mark").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # Dealt out anew, so that Spark can split a passage that very many documents hold.
    repeated = repeated.select("mark", "first").repartition("first")
    later = found.join(repeated, "mark").where("id > first").groupBy("id").agg(F.collect_set("mark").alias("marks"))
    out = StructType([id_field]).add("n_words", "long").add("n_removed", "long").add("text", "string")
    judged = texts.join(later, "id", "left").join(copies, "id", "left").select("id", "text", "marks", "copy")
    return judged.mapInArrow(remove, out).withColumnRenamed("id", id_col)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed per document as repeats of earlier ones, and a digest of the words that remain."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
