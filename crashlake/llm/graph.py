"""Groups of linked rows: within one task, and over a whole DataFrame of links."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.storage import stored


class Forest:
    """Groups of rows joined so far, each known by its first row."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        root = self.parent[rows]
        while (root != self.parent[root]).any():
            root = self.parent[root]
        self.parent[rows] = root
        return root

    def join(self, rows: np.ndarray) -> None:
        roots = np.unique(self.roots(rows))
        self.parent[roots] = roots[0]


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every linked node: the smallest node it reaches.

    ``links`` has two long columns in any order; repeats and links of a node to
    itself are harmless. Alternates two star operations until nothing moves, which
    takes about as many rounds as the logarithm of the longest path. Links stay
    distributed; a node with very many neighbours is only ever reduced to a minimum.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    links, seen = stored(links, "links"), None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            break
        seen = state
        links = stored(_small_star(_large_star(links)), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
