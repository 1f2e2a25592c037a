"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks.work import materialise


def _to_smallest(pairs: DataFrame, above: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node.

    ``pairs`` has columns node and other. With ``above``, only neighbours above
    the node move; otherwise all neighbours (all below the node) and the node do.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least")) \
        .select("node", F.least("node", "least").alias("least"))
    moved = pairs.join(least, "node")
    if above:
        moved = moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = moved.select(F.col("other").alias("node"), F.col("least").alias("other")) \
            .unionByName(least.select("node", F.col("least").alias("other")))
    return moved.where("node <> other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest reachable id.

    ``links`` has columns node and other, in any direction and with repeats.
    Large-star and small-star steps alternate until nothing changes; every step
    is a grouped minimum and a join, so links are never gathered in one place,
    and a node with very many neighbours is only a skewed join side.
    """
    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

    links = materialise(links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = materialise(_to_smallest(_to_smallest(both, above=True), above=False), "links")
        now = state(links)
        if now == before:
            break
        before = now
    return links.select("node", F.col("other").alias("component")) \
        .unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
