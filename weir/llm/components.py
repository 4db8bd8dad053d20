"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.session import materialize


class Groups:
    """Which of ``n`` items are linked, directly or not."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        parent = self.parent
        for x, y in np.unique(np.stack([parent[a], parent[b]], 1), axis=0).tolist():
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            parent[max(x, y)] = min(x, y)
        while not np.array_equal(above := parent[parent], parent):
            parent = above
        self.parent = parent


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link; a component is named by its smallest node.

    ``links`` has two long columns ``a`` and ``b``, in any direction and with repeats. Each round
    ties the neighbours of a node to the smallest of them, first those above the node and then
    those below it, until every node is tied to the smallest node it can reach; the number of
    rounds grows with the logarithm of the graph's size. A node with very many links is only ever
    reduced to its smallest neighbour, which is combined before the shuffle, and rounds cut their
    lineage in the shared checkpoint folder.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        above = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        above = above.where("u <> v").distinct()
        least = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(least, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = materialize(below.select("e.*").where("u <> v").distinct())
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = now
