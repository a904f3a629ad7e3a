"""Connected components of a graph whose links lie in a table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.config import materialize


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduces links between ids to one link from each id to the smallest id
    it is connected with, at most one for each id."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while True:
        lower = np.minimum(root[x], root[y])
        before = root.copy()
        np.minimum.at(root, root[x], lower)
        np.minimum.at(root, root[y], lower)
        root = root[root]
        if np.array_equal(root, before):
            break
    others = root != np.arange(len(nodes))
    return nodes[others], nodes[root[others]]


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root) of every id in `links` (a, b): root is the smallest id that
    can be reached; the roots themselves are not returned.

    Each round hangs every id's larger neighbours, then its smaller ones, below
    the smallest neighbour, until the graph consists of stars. The number of
    rounds grows with the logarithm of a component's diameter. Links of an id with many
    neighbours are combined before they are shuffled. What is joined is written first, since Spark
    can split a frequent id only in a join of tables. Null ids and links of an id with itself
    have no effect."""
    links = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
    links = materialize(links.where("id != root").distinct())
    while True:
        both = links.unionAll(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
        lowest = materialize(both.groupBy("id").agg(F.min("root").alias("low")))
        larger = links.select(F.col("root").alias("id"), F.col("id").alias("other")).join(lowest, "id")
        hung = materialize(larger.select(F.col("other").alias("id"), F.least("id", "low").alias("root")).distinct())
        lowest = materialize(hung.groupBy("id").agg(F.min("root").alias("low")))
        joined = hung.join(lowest, "id")
        smaller = joined.where("root != low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        after = materialize(smaller.unionAll(lowest.select("id", F.col("low").alias("root"))).distinct())
        changed = after.join(links, ["id", "root"], "left_anti").limit(1).count() or after.count() != links.count()
        links = after
        if not changed:
            return links
