"""Distributed connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Each step is a per-node minimum and a lookup join, so no task holds a whole component or adjacency list in memory.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.joins import lookup_join
from tablelearn.runtime import materialize, materialize_with_stats


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` has two endpoint columns. Edge direction, duplicate edges, self-loops and null endpoints are ignored.
    """
    src, dst = (edges[name] for name in edges.columns)
    oriented = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    links = materialize(oriented.distinct())
    while True:
        minima = materialize_with_stats(
            links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("lower"))
        )
        # Large-star step: connect each node's larger neighbours to its smallest neighbour.
        joined = materialize_with_stats(
            lookup_join(links, minima.rows, "low", small=minima.small, keys_from=links)
        )
        if (
            joined.size == minima.size
            and joined.rows.filter(F.col("lower").isNotNull()).isEmpty()
        ):
            return links.toDF("node", "root")
        links = materialize(
            _small_star(
                joined.rows.select("high", F.coalesce("lower", "low").alias("low"))
            )
        )


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to a spanning forest that connects each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_unmerged]
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    joined = lookup_join(
        edges,
        edges.groupBy("high").agg(F.min("low").alias("lowest")),
        "high",
        keys_from=edges,
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
