"""Connected components of a large edge list, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.lineage import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Each pass hangs the neighbours of a node on the smallest of them (first the
    larger neighbours, then the smaller ones), so trees flatten into stars in
    a number of passes that grows with the logarithm of the longest chain. The edge list
    is written to the checkpoint folder after every pass. Minima are combined
    before the shuffle, and Spark splits a skewed join key, so a node with very
    many neighbours does not land in one task.

    Returns ``(node, component)``, the smallest node of a component included.
    An empty edge list gives an empty result. Nulls and self-links are ignored.
    """
    links = cut(edges.where("a <> b")
                .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
                .distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("parent", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("root"))
        links = (both.where("parent > node").join(smallest, "node")
                 .select(F.col("parent").alias("node"), F.col("root").alias("parent"))
                 .distinct())
        links = cut(links)
        smallest = links.groupBy("node").agg(F.min("parent").alias("root"))
        links = cut(links.join(smallest, "node")
                    .select(F.explode(F.array(
                        F.struct(F.col("parent").alias("node"), F.col("root").alias("parent")),
                        F.struct(F.col("node"), F.col("root").alias("parent")))).alias("e"))
                    .select("e.*").where("node <> parent").distinct())
        now = _state(links)
        if now == state:
            break
        state = now
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select("node", F.col("parent").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Size and order-free checksum of an edge list: equal when a pass changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())
