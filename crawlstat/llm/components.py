"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlstat.session import materialize


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the links ``a``-``b``, in one task."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (root[a], root[b], a, b):
            np.minimum.at(root, side, low)
        while (root[root] != root).any():
            root = root[root]
        if (before == root).all():
            break
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Rounds of large-star and small-star steps: each node's neighbours are linked to its smallest
    neighbour instead, first the larger ones, then the smaller ones. Paths shrink by a constant
    factor in a round and every component ends as a star around its smallest node. A node with very
    many neighbours only meets a minimum, computed before the shuffle, and a join that adaptive
    execution can split.
    """
    larger = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    )
    state = None
    while True:
        both = larger.unionAll(larger.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("low"))
        star = both.join(low, "v").where("u > v").select(F.col("u").alias("v"), F.col("low").alias("u")).distinct()
        low = star.groupBy("v").agg(F.min("u").alias("low"))
        star = star.join(low, "v").select(F.explode(F.array(F.struct("v", F.col("low").alias("u")), F.struct(F.col("u").alias("v"), F.col("low").alias("u")))).alias("x"))
        larger = materialize(star.select("x.*").where("u <> v").distinct())
        new = larger.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return larger.unionAll(larger.select(F.col("u").alias("v"), "u")).distinct().toDF("node", "component")
