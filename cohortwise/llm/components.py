"""Distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.workspace import materialize, materialize_without_stats


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges from a ``node`` to a smaller ``parent``, return each non-root node with its component's ``root``.

    The root is the smallest node in the component. Each iteration hooks a node to its smallest parent, shortcuts
    to the grandparent, and moves its other edges to the parents of their endpoints (Liu and Tarjan, 2019), so the
    iteration count is roughly logarithmic in the longest path. Both sides of each join are materialized,
    which lets Spark split the skewed partition of a node with a very high in-degree.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while True:
        min_parents = materialize(edges.groupBy("node").agg(F.min("parent")))
        joined = edges.join(min_parents.toDF("node", "hook"), "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        src = F.when(F.col("parent") == F.col("hook"), F.col("node")).otherwise(
            F.col("hook")
        )
        dst = F.coalesce("above", "parent")
        updated_edges = joined.where(src != dst).select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("parent"),
            ((src != F.col("node")) | (dst != F.col("parent"))).alias("moved"),
        )
        edges = materialize_without_stats(updated_edges)
        if edges.where("moved").isEmpty():
            return min_parents.toDF("node", "root")


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract a task's edges to at most one per node, pointing to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]
