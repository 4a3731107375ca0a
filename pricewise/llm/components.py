"""Connected components of a link table, without holding a component in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0 to n - 1 linked by the pairs (a, b): the smallest item reachable from each."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node, root``; roots themselves have no row.

    ``links`` has two columns of ids. Each pass hangs a node's larger
    neighbours under its smallest neighbour, then a node's smaller neighbours
    under the smallest of them, until nothing changes: a number of passes that
    grows with the logarithm of the longest chain. Every table stays as long as
    the links; smallest neighbours are combined map-side, and the join that
    spreads them is between two shuffled tables, so Spark splits hot nodes.
    Links of a node to itself and links with NULL are ignored.
    """
    a, b = links.columns
    stars = stored(links.filter(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    state = _state(stars)
    while state[0]:
        sides = stars.select(F.col("node").alias("u"), F.col("root").alias("v")).union(stars.select("root", "node"))
        lowest = stored(sides.groupBy("u").agg(F.least(F.min("v"), "u").alias("low")), "lowest-neighbours")
        large = (sides.filter("v > u").join(lowest, "u")
                 .select(F.col("v").alias("node"), F.col("low").alias("root")).distinct())
        small = large.groupBy("node").agg(F.min("root").alias("low"))
        stars = stored(large.join(small, "node")
                       .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                                 F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("s"))
                       .select("s.*").filter("node != root").distinct(), "links")
        before, state = state, _state(stars)
        if state == before:
            break
    return stars
