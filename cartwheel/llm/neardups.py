"""Find near-duplicate documents by weighted MinHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from cartwheel.llm.components import connected_components
from cartwheel.llm.storage import read_table, saved
from cartwheel.llm.words import blocks, mix, span_hash, windows, word_hashes, words
from cartwheel.session import broadcast_if_small

SHINGLE = 5  # words
BANDS, ROWS = 32, 6  # a pair of similarity 0.8 shares a band with probability 0.9999
BLOCK_MEMBERS, BLOCK_BYTES = 256, 1 << 20  # of a large band's documents that one block compares, on average
CHUNK = 8192  # shingles compared at a time


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, length: int) -> np.ndarray:
    """Weighted MinHash signatures of ``sets`` sets, one row of ``length`` values each.

    ``elements`` are 64-bit hashes, ``owner`` names each one's set. An element
    of weight w is a strip of that height. In every layer of time one dart
    falls on each unit of height, at a hashed moment, height and coordinate;
    darts above the strip miss. A coordinate keeps its earliest dart. Two sets
    agree in a coordinate with probability equal to their weighted Jaccard
    similarity. Large sets fill all coordinates within a few layers, so the
    cost is about one hash per unit of weight, not one per coordinate.
    """
    never = np.uint64(0xFFFFFFFFFFFFFFFF)
    units = np.ceil(weights).astype(np.int64)
    unit = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
    height = np.repeat(weights, units) - unit
    strip = mix(np.repeat(elements, units) + unit.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    owner = np.repeat(owner, units)
    earliest = np.full(sets * length, never)
    layer, layers = 0, 1
    while len(strip):
        times = np.arange(layer, layer + layers, dtype=np.uint64)[:, None]
        for now in np.split(times, layers) if len(strip) > 4096 else [times]:
            dart = mix(strip ^ mix((now + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)))
            at = owner * length + ((dart & np.uint64(0xFFFF)) * np.uint64(length) >> np.uint64(16)).astype(np.int64)
            moment = (now << np.uint64(44)) + (dart >> np.uint64(20))
            hit = (mix(dart) >> np.uint64(11)) * 2.0**-53 < height
            np.minimum.at(earliest, at[hit], moment[hit])
        layer, layers = layer + layers, 2 * layers
        still = (earliest.reshape(sets, length) == never).any(axis=1)[owner]
        strip, height, owner = strip[still], height[still], owner[still]
    return earliest.reshape(sets, length)


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash per band of equally many signature values."""
    parts = signatures.reshape(len(signatures), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) ^ parts[:, :, i])
    return key


def _sketches(id_field: StructField) -> tuple[object, StructType]:
    schema = StructType([StructField("id", id_field.dataType)]).add("copy_a", "long").add("copy_b", "long").add("bands", ArrayType(LongType()))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = words(block)
                hashes = word_hashes(block, found)
                start, end, text = windows(found.first, SHINGLE)
                shingles = span_hash(hashes, start, end)
                keys = band_keys(dart_signatures(shingles, np.ones(len(shingles)), text, len(block), BANDS * ROWS))
                worded = np.flatnonzero(np.diff(found.first))
                whole = [span_hash(h, found.first[worded], found.first[worded + 1]).view(np.int64) for h in (hashes, mix(hashes))]
                bands = pa.ListArray.from_arrays(np.arange(len(worded) + 1, dtype=np.int32) * BANDS, keys[worded].ravel().view(np.int64))
                ids = batch.column("id").slice(block.row, len(block)).take(pa.array(worded))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, whole), bands], names=schema.names)

    return sketch, schema


@arrow_udf(BinaryType())
def shingle_set(texts: pa.Array) -> pa.Array:
    """The distinct shingles of each text as sorted 32-bit hashes."""
    sets = []
    for block in blocks(texts):
        found = words(block)
        start, end, text = windows(found.first, SHINGLE)
        hashes = np.unique((text.astype(np.uint64) << np.uint64(32)) + (span_hash(word_hashes(block, found), start, end) >> np.uint64(32)))
        ends = np.searchsorted(hashes, np.arange(1, len(block)).astype(np.uint64) << np.uint64(32))
        sets += [x.tobytes() for x in np.split(hashes.astype(np.uint32), ends)]
    return pa.array(sets, pa.binary())


@arrow_udf(DoubleType())
def jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity of two columns of ``shingle_set`` values."""
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
        merged = np.sort(np.concatenate([x, y]), kind="stable")
        common = int((merged[1:] == merged[:-1]).sum())
        out.append(common / max(1, len(merged) - common))
    return pa.array(out, pa.float64())


def common_counts(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many values each set of ``rows`` shares with each of ``columns`` (indices into ``sets``)."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(place)
    cuts = np.append(np.arange(0, len(values), CHUNK), len(values))
    common = np.zeros((len(rows), len(columns)))
    for start, end, some in zip(cuts, cuts[1:], np.split(order, np.searchsorted(place[order], cuts[1:-1]))):
        holds = np.zeros((len(sets), end - start), np.float32)
        holds[owner[some], place[some] - start] = 1
        common += holds[rows] @ holds[columns].T
    return common


def _block_links(id_field: StructField, threshold: float) -> tuple[object, StructType]:
    """Compares a block's outsiders with its members; gives each outsider's link to every other component that it has one to."""
    schema = StructType([StructField("a", id_field.dataType), StructField("b", id_field.dataType)])

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in block["set"]]
        size = np.array([len(x) for x in sets])
        component = block["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        outsider = block["outsider"].to_numpy()
        x, y = np.flatnonzero(outsider), np.flatnonzero(~outsider)
        common = common_counts(sets, x, y)
        similar = common / np.maximum(1, size[x][:, None] + size[y] - common) >= threshold
        i, j = np.nonzero(similar & (component[x][:, None] != component[y]))
        _, one = np.unique(i * len(sets) + component[y[j]], return_index=True)
        return pa.table([block["id"].take(pa.array(x[i[one]])), block["id"].take(pa.array(y[j[one]]))], schema.names)

    return compare, schema


def _remaining_links(placed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between different components among the members of a band.

    ``placed`` has ``band``, ``id`` and ``component``. The members outside a
    band's largest component are compared with all of its members, in blocks
    of bounded size; only links leave a block. Bands of two are left out:
    their members have been compared.
    """
    sized = placed.join(sets.select("id", "bytes"), "id")
    load = F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum("bytes") / BLOCK_BYTES)
    parts = sized.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), load.alias("load"))
    largest = F.max(F.struct("n", "component", "load"))
    bands = parts.groupBy("band").agg(largest.alias("main"), F.sum("n").alias("n"), F.sum("load").alias("load"), F.count(F.lit(1)).alias("parts"))
    bands = bands.where("parts > 1 and n > 2").select(
        "band",
        F.col("main.component").alias("main"),
        F.ceil("load").cast("int").alias("columns"),
        F.ceil(F.greatest(F.col("load") - F.col("main.load"), F.lit(1e-9))).cast("int").alias("rows"),
    )
    open_members = saved(placed.join(bands, "band"), "open-members")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    outsiders = open_members.where("component <> main").select("band", own("rows").alias("row"), spread("columns").alias("column"), "id", "component", F.lit(True).alias("outsider"))
    members = open_members.select("band", spread("rows").alias("row"), own("columns").alias("column"), "id", "component", F.lit(False).alias("outsider"))
    compare, schema = _block_links(placed.schema["id"], threshold)
    return outsiders.union(members).join(sets.select("id", "set"), "id").groupBy("band", "row", "column").applyInArrow(compare, schema)


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``threshold`` or more of their word shingles.

    Returns one row per id: the id column and ``class_id``, the smallest id
    that links reach. Texts with equal words are copies and are compared once.
    Candidates share a band of their signatures; every link is verified on
    the whole shingle sets. Texts of fewer than five words are one shingle.
    Texts without words, null ones included, are alone. Rows with a null id are
    left out; rows that repeat an id are one document.

    A band shared by very many documents isn't expanded into all pairs. Its
    members are first compared with its smallest id, which joins most of them
    into one component. After that, only members outside a band's largest
    component are compared with the others, in blocks that give out nothing but
    links. So no component that shared bands can join is missed.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketch, schema = _sketches(docs.schema["id"])
    sketches = saved(docs.mapInArrow(sketch, schema), "sketches")
    firsts = saved(sketches.groupBy("copy_a", "copy_b").agg(F.min("id").alias("first")), "first-copies")
    copies = saved(sketches.join(firsts, ["copy_a", "copy_b"]).select("id", "first", "bands"), "copies")

    banded = copies.where("id = first").select("id", F.explode("bands").alias("band"))
    shared = saved(banded.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("_last")).where("a < _last").drop("_last"), "shared-bands")
    members = saved(banded.join(shared, "band").select("band", "a", "id"), "band-members")
    # Few documents share a band, so their ids go to the texts rather than all texts to them.
    sets = docs.join(broadcast_if_small(saved(members.select("id").distinct(), "member-ids")), "id").select("id", shingle_set("text").alias("set"))
    sets = saved(sets.withColumn("bytes", F.octet_length("set")), "shingle-sets")
    one, other = sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), sets.select("id", F.col("set").alias("set_b"))
    near = members.where("a < id").select("a", "id").distinct().join(one, "a").join(other, "id")
    near = saved(near.where(jaccard("set_a", "set_b") >= threshold).select("a", F.col("id").alias("b")), "leader-links")
    components = connected_components(near)

    placed = members.join(components.withColumnRenamed("node", "id"), "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    rest = saved(_remaining_links(placed, sets, threshold), "remaining-links")
    if not rest.isEmpty():
        components = connected_components(near.union(rest))
    classes = copies.select("id", "first").join(components.withColumnRenamed("node", "first"), "first", "left")
    classes = classes.select("id", F.coalesce("component", "first").alias("class_id")).distinct()
    found = docs.select("id").distinct().join(classes, "id", "left")
    return found.select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
