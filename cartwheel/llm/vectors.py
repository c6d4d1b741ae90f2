"""Link near-duplicate embeddings by hashing them to points of the E8 lattice."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from cartwheel.llm.components import connected_components
from cartwheel.llm.storage import read_table, saved
from cartwheel.llm.words import mix

TABLES = 20
PARTS = 2  # lattice points in a key; each stands for eight projected dimensions
SCALE = 0.55  # lattice units per projected dimension; at 0.93 a pair shares a table with probability 0.25


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of eight numbers, the nearest point of the E8 lattice and a neighbour, both doubled to be whole.

    E8 is made of the whole points with an even sum and the same points moved by
    one half. The nearest point of either half is the rounded one, after moving the
    worst-rounded coordinate the other way if the sum is odd.
    """
    found = []
    for shift in (0.0, 0.5):
        y = x - shift
        near = np.rint(y)
        gap = y - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(gap[odd]).argmax(axis=1)
        near[odd, worst] += np.where(gap[odd, worst] >= 0, 1, -1)
        found.append(near + shift)
    far = np.array([((x - p) ** 2).sum(axis=1) for p in found])
    first = (far[0] <= far[1])[:, None]
    return tuple(np.rint(2 * np.where(first, a, b)).astype(np.int64) for a, b in (found, found[::-1]))


def _unit(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), np.float64) for v in packed]


@arrow_udf(BinaryType())
def unit_vector(vectors: pa.Array) -> pa.Array:
    """The vector at length one as packed doubles; null if it's null, zero or has a missing or infinite component."""
    out = []
    for v in vectors:
        x = np.array([np.nan if c is None else c for c in v.as_py()], np.float64) if v.is_valid else np.zeros(0)
        top = np.abs(x).max() if len(x) else 0.0
        out.append((x / top / np.linalg.norm(x / top)).tobytes() if np.isfinite(top) and top > 0 else None)
    return pa.array(out, pa.binary())


@arrow_udf(ArrayType(LongType()))
def cells(packed: pa.Array) -> pa.Array:
    """Keys of lattice cells: for each table the vector's own, then the neighbouring ones to probe."""
    vectors, out = _unit(packed), np.zeros((len(packed), TABLES, 1 << PARTS), np.uint64)
    sizes = np.array([len(v) for v in vectors])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        x = np.array([vectors[i] for i in rows])
        axes = np.random.default_rng(int(size)).normal(size=(size, TABLES * PARTS * 8)) * SCALE
        points = lattice_points((x @ axes).reshape(-1, 8))
        hashed = []
        for point in points:
            key = np.full(len(point), int(size) + 1, np.uint64)
            for i in range(8):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + point[:, i].astype(np.uint64))
            hashed.append(key.reshape(len(rows), TABLES, PARTS))
        for choice in range(1 << PARTS):
            key = np.broadcast_to(np.arange(1, TABLES + 1, dtype=np.uint64), (len(rows), TABLES))
            for part in range(PARTS):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + hashed[choice >> part & 1][:, :, part])
            out[rows, :, choice] = key
    each = TABLES << PARTS
    return pa.ListArray.from_arrays(np.arange(len(packed) + 1, dtype=np.int32) * each, out.ravel().view(np.int64))


@arrow_udf(DoubleType())
def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    """Cosine of two columns of unit vectors; null if their sizes differ."""
    return pa.array([float(x @ y) if len(x) == len(y) else None for x, y in zip(_unit(a), _unit(b))], pa.float64())


def link_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per row of ``vectors``: the id column, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id that links reach, its
    own included) and ``kept`` (whether that is its own). Null, zero and
    incomplete vectors, and those with a null label or id, have no links. Rows
    that repeat an id are vectors of their own with a shared component.

    Equal vectors are compared once and only counted, so a vector with very many
    copies adds no pairs. The others are linked if any of their lattice cells, or
    a neighbouring one, is shared and the exact cosine confirms it.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), unit_vector(vector_col).alias("v"))
    usable = rows.where("id is not null and label is not null and v is not null")
    groups = saved(usable.groupBy("label", "v").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    hashed = groups.select("label", "first", F.posexplode(cells("v")).alias("place", "cell"))
    hashed = saved(hashed, "lattice-cells")
    home = hashed.where(F.col("place") % (1 << PARTS) == 0).select("label", "cell", F.col("first").alias("other"))
    pairs = (
        hashed.join(home, ["label", "cell"])
        .where("first <> other")
        .select("label", F.least("first", "other").alias("a"), F.greatest("first", "other").alias("b"))
        .distinct()
    )
    one = groups.select("label", F.col("first").alias("a"), F.col("v").alias("va"), F.col("copies").alias("na"))
    two = groups.select("label", F.col("first").alias("b"), F.col("v").alias("vb"), F.col("copies").alias("nb"))
    near = pairs.join(one, ["label", "a"]).join(two, ["label", "b"]).where(cosine("va", "vb") >= threshold)
    links = saved(near.select("a", "b", "na", "nb"), "vector-links")
    counted = links.select(F.col("a").alias("first"), F.col("nb").alias("n")).union(links.select("b", "na"))
    counted = counted.groupBy("first").agg(F.sum("n").alias("n"))
    placed = groups.join(counted, "first", "left").join(connected_components(links).withColumnRenamed("node", "first"), "first", "left")
    placed = placed.select("label", "v", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component", "first").alias("component"))
    found = rows.join(saved(placed, "vector-classes"), ["label", "v"], "left")
    component = F.coalesce("component", "id")
    n_links = F.when(F.col("id").isNull(), F.lit(0)).otherwise(F.coalesce("n", F.lit(0))).cast("long")
    return found.select(
        F.col("id").alias(id_col),
        n_links.alias("n_links"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
