"""Connected components: of a table of links in Spark, and of the links that one task has found in NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Alternates two steps that hook every neighbour of a node to the smallest
    of them, first among larger neighbours, then among smaller ones.  The number
    of rounds grows with the logarithm of the longest chain.  Every round is
    written to the shared checkpoint location.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = materialize(smaller.where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def spanning_forest(a: np.ndarray, b: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """The fewest of the links ``a[i] - b[i]`` that keep the same nodes connected."""
    root, picked = np.arange(nodes), []
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        cross = high != low
        if not cross.any():
            break
        a, b, high, low = a[cross], b[cross], high[cross], low[cross]
        order = np.lexsort((low, high))
        hook = order[np.unique(high[order], return_index=True)[1]]
        picked.append((a[hook], b[hook]))
        parent = np.arange(nodes)
        parent[high[hook]] = low[hook]
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root = parent[root]
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate([empty, *side]) for side in zip(*picked)) if picked else (empty, empty)
