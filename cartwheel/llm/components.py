"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, from links ``a``, ``b`` in any direction.

    Returns ``node`` and ``component``; nodes without links don't appear. Each
    round, a node hears of the smallest component among its neighbours. It takes
    that one and passes it on to the node that its own component is named after, so whole
    components merge at once. Then it takes that node's component. Long chains thus need about as many
    rounds as their length has binary digits. Every round is a saved table: a lost executor costs one round at most, and a
    node with very many links is spread over tasks when tables are joined.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    state = _state(labels)
    while True:
        heard = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_heard"))
        taken, passed_on = F.struct("node", F.col("_heard").alias("component")), F.struct(F.col("component").alias("node"), F.col("_heard").alias("component"))
        heard = labels.join(heard, "node").select(F.inline(F.array(taken, passed_on)))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        jumped = labels.join(above, "component").select("node", F.col("_next").alias("component"))
        labels = saved(heard.union(jumped).groupBy("node").agg(F.min("component").alias("component")), "components")
        if state == (state := _state(labels)):
            return labels


def _state(labels: DataFrame) -> object:
    """Changes whenever a node's component does."""
    return labels.agg(F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()[0]
