"""Score texts by context-tree weighting over the bytes of a corpus.

Texts are read as lower-case words (A-Z only), each followed by a space, and a
newline at the end. What the model needs of the corpus is how often each
n-gram of bytes occurs. It's kept by context, so no machine holds all of it:

- Documents are dealt into blocks. A block lists its distinct n-grams, and how
  often the training texts among its documents have them.
- All lists for the same three context bytes meet and add up their counts.
- What these say of contexts of two, one and no bytes is added up in turn and
  handed back, and every n-gram gets its log-probability from contexts of all lengths.
- Each block gets back the values that it asked for and scores its documents.

Words are counted in the same way, for a unigram baseline.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.llm.quality import in_fold
from cartwheel.llm.storage import read_table
from cartwheel.llm.words import Block, blocks, word_hashes, words

DEPTH = 5  # context bytes
BLOCK_TEXT = 16 << 20  # bytes of text in a block of documents
PIECE = 1 << 15  # n-grams whose trees are built at once
WORD_SHARDS = 1024
FIRST_WORD_SHARD = 1 << 24  # those below are the n-grams', by their three nearest context bytes
END = np.uint64(0x9AE16A3B2F90404F)  # stands for the end of a text among the word hashes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series after a shift by eight."""
    y = x + 8
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - shift


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log-probability of a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - 1.1447298858494002


def weigh(seen: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight a context's own estimate against those of the contexts one byte longer.

    ``below`` is the sum of the longer contexts' log-probabilities of their counts.
    Returns the log-probability of the mix, and the own estimate's share of it.
    """
    kt = np.where(seen > 0, log_kt(seen - ones, ones), 0.0)
    return np.logaddexp(kt, below) - np.log(2), 1 / (1 + np.exp(np.minimum(below - kt, 700)))


def bit_trees(grams: np.ndarray, counts: np.ndarray, depth: int, top: int) -> Iterator[tuple]:
    """The context trees of each bit, from contexts of ``depth`` bytes up to those of ``top`` bytes.

    Each bit of a byte has a tree of its own for every value of the bits before
    it. Yields the n-grams' bits; the levels from the deepest up, each with the
    place in it of every node one level down (of every n-gram at first), how often
    its nodes were seen, and with a one, and the share of their own estimate; and the
    top nodes (their context, then a byte of a one and the bits before) with
    the log-probability of their counts.
    """
    context, byte = grams >> np.uint64(8), (grams & np.uint64(255)).astype(np.int64)
    for bit in range(8):
        value = (byte >> (7 - bit)) & 1
        nodes, up = np.unique((context << np.uint64(8)) | ((byte | 256) >> (8 - bit)).astype(np.uint64), return_inverse=True)
        seen, ones = np.bincount(up, counts, len(nodes)), np.bincount(up, counts * value, len(nodes))
        weighted = np.where(seen > 0, log_kt(seen - ones, ones), 0.0)
        levels = [(up, seen, ones, np.ones(len(nodes)))]
        for _ in range(depth - top):
            nodes, up = np.unique(((nodes >> np.uint64(16)) << np.uint64(8)) | (nodes & np.uint64(255)), return_inverse=True)
            seen, ones, below = (np.bincount(up, x, len(nodes)) for x in (seen, ones, weighted))
            weighted, own = weigh(seen, ones, below)
            levels.append((up, seen, ones, own))
        yield value, levels, nodes, weighted


def code_lengths(
    grams: np.ndarray, counts: np.ndarray, depth: int = DEPTH, top: int = 0, above: Callable[[np.ndarray], np.ndarray] | None = None
) -> np.ndarray:
    """Natural log-probability of the last byte of each n-gram, given the bytes before it.

    An n-gram is an integer whose highest byte is the context byte next to the
    predicted one, then the one before, and so on for ``depth`` bytes; the
    lowest byte is the predicted one. ``counts`` says how often each was seen
    in training and may be 0.

    A node's estimate is the Krichevsky-Trofimov one at its own depth, mixed with
    the deeper ones by how well each explains the training counts. A node that
    training never reached takes the estimate above it, so bytes in rare contexts
    lean on shorter ones.

    All n-grams that agree in the nearest ``top`` context bytes must be given together.
    For ``top`` above 0, ``above`` gives what the shorter contexts say of
    the top nodes: three rows with the chance of a one so far, the weight left
    for longer contexts and the estimate of the longest context so far.
    """
    total = np.zeros(len(grams))
    for value, levels, nodes, _ in bit_trees(grams, counts, depth, top):
        mixed, left, here = above(nodes) if above else (np.full(len(nodes), x) for x in (0.0, 1.0, 0.5))
        for up, seen, ones, own in reversed(levels):
            here = np.where(seen > 0, (ones + 0.5) / (seen + 1), here)
            mixed, left = mixed + left * own * here, left * (1 - own)
            mixed, left, here = mixed[up], left[up], here[up]
        total += np.log(np.where(value == 1, mixed, 1 - mixed))
    return total


def token_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-case words and its end, and where each text starts."""
    found = words(block)
    hashes = word_hashes(block, found)
    return np.insert(hashes, found.first[1:], END), found.first + np.arange(len(block) + 1)


def byte_grams(block: Block, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of the texts as they are scored, and where each text starts.

    A text begins in the context of newlines, as if after the end of others.
    """
    found = words(block)
    size = found.end - found.start + 1
    before = np.append(0, np.cumsum(size))
    first = before[found.first] + np.arange(len(block) + 1)
    laid = np.full(first[-1] + depth * len(block), 0x0A, np.uint8)
    start = before[:-1] + found.text_of() * (depth + 1) + depth
    place = np.arange(before[-1]) - np.repeat(before[:-1], size)
    laid[np.repeat(start, size) + place] = np.append(block.data, np.uint8(0x20))[np.repeat(found.start, size) + place]
    laid[start + size - 1] = 0x20
    at = np.arange(first[-1]) + np.repeat(np.arange(1, len(block) + 1) * depth, np.diff(first))
    grams = laid[at].astype(np.uint64)
    for back in range(1, depth + 1):
        grams |= laid[at - back].astype(np.uint64) << np.uint64(8 * (depth + 1 - back))
    return grams, first


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.uint32 if len(counts) == 1 else np.int64)


def _lower(texts: pa.Array) -> Iterator[Block]:
    for block in blocks(texts):
        yield Block(block.row, LOWER[block.data], block.offsets)


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct high parts of sorted keys above ``bits``, and where each starts."""
    high = keys >> np.uint64(bits)
    first = np.flatnonzero(np.append(len(high) > 0, high[1:] != high[:-1]))
    return high[first].astype(np.int64), np.append(first, len(keys))


LOW_BITS = 8 * (DEPTH + 1 - 3)
WORD_BITS = 64 - WORD_SHARDS.bit_length() + 1


def list_keys(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams and words of a block of documents, with their counts in its training texts."""
    parts: dict[str, tuple[list, list]] = {"grams": ([], []), "words": ([], [])}
    for batch in batches:
        learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(bool)
        for block in _lower(batch.column("text")):
            used = learn[block.row : block.row + len(block)]
            for name, (values, first) in (("grams", byte_grams(block)), ("words", token_hashes(block))):
                keys, place = np.unique(values, return_inverse=True)
                parts[name][0].append(keys)
                parts[name][1].append(np.bincount(place, np.repeat(used, np.diff(first)), len(keys)))
                if len(parts[name][0]) > 8:
                    parts[name][0][:], parts[name][1][:] = ([x] for x in _added(*parts[name]))
    rows = []
    for name, bits in (("grams", LOW_BITS), ("words", WORD_BITS)):
        keys, counts = _added(*parts[name])
        shards, first = _split(keys, bits)
        if name == "words":  # every shard is asked, as each holds a part of the totals
            shards, first = np.arange(WORD_SHARDS), np.searchsorted(keys >> np.uint64(bits), np.arange(WORD_SHARDS + 1))
            shards = shards + FIRST_WORD_SHARD
        low = keys & np.uint64((1 << bits) - 1)
        low = low.astype(np.uint32) if name == "grams" and bits <= 32 else low
        counts = counts.astype(np.uint32)
        rows += [(key[0].as_py(), int(s), low[a:b].tobytes(), counts[a:b].tobytes()) for s, a, b in zip(shards, first, first[1:])]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names=["block", "shard", "keys", "counts"])


def _kind(shard: int) -> type:
    return np.uint32 if shard < FIRST_WORD_SHARD and LOW_BITS <= 32 else np.uint64


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of every shard; the rows of a shard follow each other."""
    names = ["shard", "context", "known", "counts", "total", "kinds"]
    shard, keys, counts, rows, size = -1, [], [], [], 0

    def row() -> tuple:
        known, sums = _added(keys, counts)
        context = shard >> 8 if shard < FIRST_WORD_SHARD else None
        return shard, context, known.tobytes(), sums.astype(np.float64).tobytes(), int(sums.sum()), int((sums > 0).sum())

    def packed() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    for batch in batches:
        for number, k, c in zip(batch.column("shard").to_pylist(), batch.column("keys"), batch.column("counts")):
            if number != shard:
                if keys:
                    rows.append(row())
                    size += len(rows[-1][2])
                if size > PIECE * 4:
                    yield packed()
                    rows, size = [], 0
                shard, keys, counts = number, [], []
            keys.append(np.frombuffer(k.as_buffer(), _kind(shard)))
            counts.append(np.frombuffer(c.as_buffer(), np.uint32))
            if len(keys) > 256:
                keys, counts = ([x] for x in _added(keys, counts))
    if keys:
        rows.append(row())
        yield packed()


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of n-gram shards with about ``PIECE`` n-grams: the rows, their n-grams and counts, and where each row starts."""
    size = np.array([len(k.as_buffer()) for k in batch.column("known")], np.int64) // np.dtype(_kind(0)).itemsize
    piece = np.cumsum(size) // PIECE
    edges = np.flatnonzero(np.diff(piece, prepend=-1, append=-1)) if len(size) else []
    for a, b in zip(edges, edges[1:]):
        rows = batch.slice(a, b - a)
        shards = np.repeat(rows.column("shard").to_numpy().astype(np.uint64), size[a:b])
        keys = np.concatenate([np.frombuffer(k.as_buffer(), _kind(0)) for k in rows.column("known")])
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.float64) for c in rows.column("counts")])
        yield rows, (shards << np.uint64(LOW_BITS)) | keys, counts, np.append(0, np.cumsum(size[a:b]))


def list_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top nodes of the shards' trees, with their counts and the log-probability of these."""
    for batch in add_counts(batches):
        for _, grams, counts, _ in _pieces(batch.filter(pc.less(batch.column("shard"), FIRST_WORD_SHARD))):
            for _, levels, nodes, weighted in bit_trees(grams, counts, DEPTH, 3):
                columns = (nodes.astype(np.int64), levels[-1][1], levels[-1][2], weighted)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "seen", "ones", "weighted"])


def weigh_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the log-probability of the mix and the own estimate's share to nodes with summed counts."""
    for batch in batches:
        seen, ones, below = (batch.column(c).to_numpy() for c in ("seen", "ones", "below"))
        columns = [batch.column(c) for c in ("node", "seen", "ones")] + [pa.array(x) for x in weigh(seen, ones, below)]
        yield pa.RecordBatch.from_arrays(columns, names=["node", "seen", "ones", "weighted", "own"])


def short_contexts(nodes: DataFrame) -> DataFrame:
    """What contexts of no, one and two bytes say of the next bits, gathered by two-byte context.

    ``nodes`` are those of three-byte contexts, as ``list_nodes`` gives them.
    """
    shorter = (F.shiftright("node", 16) * 256 + F.col("node") % 256).alias("node")
    levels = []
    for _ in range(3):
        sums = nodes.groupBy(shorter).agg(F.sum("seen").alias("seen"), F.sum("ones").alias("ones"), F.round(F.sum("weighted"), 6).alias("below"))
        nodes = sums.mapInArrow(weigh_nodes, "node long, seen double, ones double, weighted double, own double")
        levels.append(nodes)
    said = None
    for nodes in reversed(levels):
        if said is None:
            nodes = nodes.select("*", F.lit(0.0).alias("mixed"), F.lit(1.0).alias("left"), F.lit(0.5).alias("here"))
        else:
            nodes = nodes.withColumn("up", shorter).join(said.withColumnRenamed("node", "up"), "up")
        here = F.when(F.col("seen") > 0, (F.col("ones") + 0.5) / (F.col("seen") + 1)).otherwise(F.col("here"))
        nodes = nodes.withColumn("here", here)
        said = nodes.select(
            "node", (F.col("mixed") + F.col("left") * F.col("own") * F.col("here")).alias("mixed"), (F.col("left") * (1 - F.col("own"))).alias("left"), "here"
        )
    each = F.struct((F.col("node") % 256).alias("node"), "mixed", "left", "here")
    return said.groupBy(F.shiftright("node", 8).alias("context")).agg(F.collect_list(each).alias("above"))


def value_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log-probabilities of the n-grams of each shard, or counts of its words."""
    names = ["shard", "known", "values", "total", "kinds"]
    for batch in batches:
        is_word = pc.greater_equal(batch.column("shard"), FIRST_WORD_SHARD)
        yield batch.filter(is_word).select(["shard", "known", "counts", "total", "kinds"]).rename_columns(names)
        for rows, grams, counts, first in _pieces(batch.filter(pc.invert(is_word))):
            lists = rows.column("above")
            said = lists.flatten()
            shards = np.repeat(rows.column("shard").to_numpy(), pc.list_value_length(lists).to_numpy())
            nodes = (shards << 8) | said.field("node").to_numpy()
            order = np.argsort(nodes)
            nodes = nodes[order].astype(np.uint64)
            table = np.stack([said.field(c).to_numpy()[order] for c in ("mixed", "left", "here")])
            found = code_lengths(grams, counts, top=3, above=lambda wanted: table[:, np.searchsorted(nodes, wanted)]) / np.log(10)
            values = pa.array([found[a:b].astype(np.float32).tobytes() for a, b in zip(first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("shard"), rows.column("known"), values, rows.column("total"), rows.column("kinds")], names=names)


def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pick from a shard's values those that a block asked for."""
    for batch in batches:
        picked = []
        for shard, keys, known, values in zip(*(batch.column(c) for c in ("shard", "keys", "known", "values"))):
            kind = _kind(shard.as_py())
            at = np.searchsorted(np.frombuffer(known.as_buffer(), kind), np.frombuffer(keys.as_buffer(), kind))
            values = np.frombuffer(values.as_buffer(), np.float32 if shard.as_py() < FIRST_WORD_SHARD else np.float64)
            picked.append(values[at].tobytes())
        columns = [batch.column(c) for c in ("block", "shard", "keys")] + [pa.array(picked, pa.binary())] + [batch.column(c) for c in ("total", "kinds")]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "shard", "keys", "values", "total", "kinds"])


def _scorer(names: list[str]) -> object:
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        shards = answers.column("shard").to_numpy()
        split, known = int(np.searchsorted(shards, FIRST_WORD_SHARD)), {}
        for name, rows, bits in (("grams", slice(0, split), LOW_BITS), ("words", slice(split, None), WORD_BITS)):
            part = answers.slice(rows.start, (rows.stop or len(shards)) - rows.start)
            keys, values = [np.zeros(0, np.uint64)], [np.zeros(0)]
            for shard, k, v in zip(part.column("shard").to_pylist(), part.column("keys"), part.column("values")):
                high = np.uint64(shard % FIRST_WORD_SHARD) << np.uint64(bits)
                keys.append(np.frombuffer(k.as_buffer(), _kind(shard)).astype(np.uint64) | high)
                values.append(np.frombuffer(v.as_buffer(), np.float32 if name == "grams" else np.float64))
            known[name] = np.concatenate(keys), np.concatenate(values)
        total = int(np.sum(answers.column("total").to_numpy()[split:]))
        kinds = int(np.sum(answers.column("kinds").to_numpy()[split:]))

        def looked_up(name: str, wanted: np.ndarray) -> np.ndarray:
            keys, place = np.unique(wanted, return_inverse=True)
            return known[name][1][np.searchsorted(known[name][0], keys)][place]

        out = []
        for block in _lower(texts.column("text")):
            grams, first = byte_grams(block)
            tokens, begin = token_hashes(block)
            seen = looked_up("words", tokens)
            out.append(
                (
                    np.diff(begin),
                    np.add.reduceat((seen > 0).astype(np.int64), begin[:-1]),
                    np.full(len(block), total),
                    np.add.reduceat(np.log10(seen + 1), begin[:-1]) - np.diff(begin) * np.log10(total + kinds + 1),
                    np.add.reduceat(looked_up("grams", grams).astype(np.float64), first[:-1]),
                )
            )
        return pa.table([texts.column("id"), texts.column("learn"), *(np.concatenate(c) for c in zip(*out))], names=names)

    return score


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10-probability of every text under a model of the bytes of the texts where ``learn`` holds.

    Returns one row per row of ``docs``: the id column, ``learned`` (whether the
    text was learned from), ``n_tokens`` (words and the end), ``n_known`` (those
    that the training texts have), ``train_tokens``, ``base_score`` (by word counts
    with add-one smoothing) and ``score``. A null text is an empty one and has
    only its end. Repeated rows and null ids are scored like any other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_TEXT) or 1
    texts = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(count))).repartition("block")
    asked = texts.groupBy("block").applyInArrow(list_keys, "block long, shard long, keys binary, counts binary").repartition("shard")
    ordered = asked.sortWithinPartitions("shard")
    added = ordered.mapInArrow(add_counts, "shard long, context long, known binary, counts binary, total long, kinds long")
    nodes = ordered.mapInArrow(list_nodes, "node long, seen double, ones double, weighted double")
    valued = added.join(short_contexts(nodes), "context", "left").mapInArrow(value_keys, "shard long, known binary, values binary, total long, kinds long")
    # A left join, as an inner one would filter the lists before their exchange, and so make and send them twice.
    answers = asked.join(valued, "shard", "left").mapInArrow(
        answer, "block long, shard long, keys binary, values binary, total long, kinds long"
    )
    out = StructType([rows.schema["id"]]).add("learned", "boolean")
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double")):
        out = out.add(name, kind)
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scorer(out.names), out)
    return scored.withColumnRenamed("id", id_col)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model that learns from six of seven documents."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~in_fold("doc_id", 7, 2))
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")
