"""Mix the sources of a corpus to target weights by taking whole documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.storage import read_table, saved
from cartwheel.llm.words import word_count

#: Documents of one source and size that one task ranks together.
RANKED_TOGETHER = 256


def cyclic_weights(sources: list[str | None], cycle: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights that repeat ``cycle`` over the sources in code-point order, null last."""
    ordered = sorted(s for s in sources if s is not None) + [None] * (None in sources)
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def share_out(sizes: dict, weights: dict, total: float, most: float = 3) -> dict:
    """Split ``total`` by weight, no source above ``most`` times its size.

    What a full source can't take is shared among the others by weight, until
    none is above its limit.
    """
    targets, open_, left = {}, set(sizes), float(total)
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > most * sizes[s]} if weight else set()
        if not full:
            targets |= {s: left * weights[s] / weight if weight else 0.0 for s in open_}
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to ``budget``.

    First every size gives its proportional share, so the choice keeps the
    source's length profile; then the largest fractions give one more each,
    until twice the longest document is left to fill. A bounded knapsack over
    the remaining documents fills that: it finds the largest sum within it,
    which is the whole of it unless no combination of documents reaches it.
    """
    share = counts * (budget / max(1, int((sizes * counts).sum())))
    take = np.minimum(np.floor(share).astype(np.int64), counts)
    rest = int(budget - (take * sizes).sum())
    order = np.lexsort((-sizes, take - share))  # short documents last: they fill gaps best
    for i in order:
        if rest <= 2 * sizes.max():
            break
        if take[i] < counts[i]:
            take[i] += 1
            rest -= int(sizes[i])
    reached = np.zeros(rest + 1, bool)
    reached[0] = True
    by = np.full(rest + 1, -1, np.int64)
    items: list[tuple[int, int]] = []
    for i in order[((sizes <= rest) & (take < counts) & (sizes > 0))[order]]:
        free, batch = min(int(counts[i] - take[i]), rest // int(sizes[i])), 1
        while free > 0 and not reached[rest]:
            batch = min(batch, free)
            weight = batch * int(sizes[i])
            new = reached[:-weight] & ~reached[weight:]
            by[weight:][new] = len(items)
            reached[weight:] |= new
            items.append((int(i), batch))
            free, batch = free - batch, 2 * batch
        if reached[rest]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, batch = items[by[at]]
        take[i] += batch
        at -= batch * int(sizes[i])
    return take


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: dict[str | None, float] | None = None,
    most: float = 3,
    seed: str = "mix",
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Choose how often to take each document so that every source gets its share of all sizes.

    Shares follow ``weights`` (default: 1, 2, 3 repeating in source order) and
    end at ``most`` times a source's size. A source gives all its documents as
    often as its target allows; the rest is a subset fitted by length. Which
    documents of a length are taken depends on ``seed`` and the id alone, so a
    rerun takes the same ones.

    Returns all columns of ``docs``, then ``size``, ``source_size``, ``target``
    and ``times`` (which replace columns of the same names, though ``size`` may be computed from the old ones). Documents of size 0
    are taken as often as their source gives whole rounds. A null source is a
    source of its own; rows that repeat an id are documents of their own.

    One row per source reaches the driver. Documents of equal length are ranked in
    small batches, so a length shared by most of a source isn't ranked in one task.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*docs.columns).alias("_row"),  # apart from the columns added here, whatever their names
        size.cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("_draw"),
    )
    rows = saved(rows, "mix-input")
    lengths = saved(rows.groupBy("_source", "size").agg(F.count(F.lit(1)).alias("_count")), "mix-lengths")
    found = lengths.groupBy("_source").agg(F.sum(F.col("size") * F.col("_count")).alias("n")).collect()
    sizes = {r["_source"][1:] if r["_source"] else None: r["n"] for r in found}
    targets = share_out(sizes, weights or cyclic_weights(list(sizes)), sum(sizes.values()), most)
    goals = spark.createDataFrame(
        [("" if s is None else f"={s}", n, targets[s], int(targets[s] // n) if n else 1) for s, n in sizes.items()],
        "_source string, source_size long, target double, _rounds long",
    )

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        budget = round(group["target"].iloc[0] - group["_rounds"].iloc[0] * group["source_size"].iloc[0])
        return group.assign(_take=fit_budget(group["size"].to_numpy(), group["_count"].to_numpy(), budget))

    columns = "_source string, size long, _count long, source_size long, target double, _rounds long, _take long"
    plan = saved(lengths.join(goals, "_source").groupBy("_source").applyInPandas(fitted, columns), "mix-plan")
    batch = F.pmod("_draw", F.ceil(F.col("_count") / RANKED_TOGETHER))
    planned = rows.join(plan, ["_source", "size"]).withColumn("_batch", batch)
    key = ["_source", "size", "_batch"]
    before = Window.partitionBy("_source", "size").orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    quota = (
        planned.groupBy(*key, "_take")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*key, (F.col("_take") - F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_quota"))
    )
    place = F.row_number().over(Window.partitionBy(*key).orderBy("_draw", F.col("_row")[id_col]))
    times = F.col("_rounds") + (F.col("_place") <= F.col("_quota")).cast("long")
    found = ("size", "source_size", "target", "times")
    given = [F.col("_row")[c].alias(c) for c in docs.columns if c not in found]
    return planned.withColumn("_place", place).join(quota, key).withColumn("times", times).select(*given, *found)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that a 1-2-3 mix of the sources takes."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs.select("doc_id", "source", word_count("text").alias("n")), F.col("n"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
