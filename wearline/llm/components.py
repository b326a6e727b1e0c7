"""Connected components for graphs with integer node IDs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.sources.folders import materialize


def union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of left[i] and right[i] in a task-local union-find forest, linking larger IDs to smaller ones."""
    while len(left):
        left = find_roots(parents, left)
        right = find_roots(parents, right)
        disjoint = left != right
        left, right = (
            np.maximum(left, right)[disjoint],
            np.minimum(left, right)[disjoint],
        )
        np.minimum.at(parents, left, right)


def find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root (smallest ID) of each node's set, applying path halving in place."""
    while not np.array_equal(grandparents := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = grandparents
    return grandparents


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_alias)).agg(
        F.min("root").alias("lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges.join(_min_neighbours(edges, "node"), "node")
    return joined_df.select(node.alias("node"), F.col("lowest").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Both join inputs are materialized, so adaptive query execution can split the skewed partitions that
    high-degree nodes cause.
    """
    joined_df = edges.join(materialize(_min_neighbours(edges, "root")), "root", "left")
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1").alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from (node, root) edges where node > root.

    Returns one (node, root) row per non-root node, where root is the smallest ID in the node's component.

    Alternates small-star and large-star steps (Kiveris et al., 2014) until the graph is a star forest. Neither
    step collects a node's adjacency list, and each iteration is materialized, so losing an executor requires
    recomputing at most one iteration.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges
