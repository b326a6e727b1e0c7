"""Tree ensembles and the vectorized UDFs that score them."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.arrays import matrix_to_list_array, to_matrix
from wearline.models.base import Model
from wearline.models.scaler import Scaler

LEAF = -1
EULER_GAMMA = 0.5772156649


class Node(NamedTuple):
    """A split or leaf node. A split routes a row left if its feature value is at most the threshold."""

    feature: int = LEAF
    threshold: float = 0.0
    null_left: bool = False
    left_child: int = 0
    right_child: int = 0
    leaf_value: float = 0.0
    n_rows: int = 1


Tree = Sequence[Node]


def find_leaf_indices(tree: Sequence[tuple], values: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row of a (features, rows) matrix reaches.

    Each split compares an entire column and selects between its children's results with bitwise arithmetic,
    which is several times faster in NumPy than traversing the tree separately for each row.
    """
    return np.broadcast_to(
        _descend(tree, values, 0, np.min_scalar_type(len(tree)).type), len(values[0])
    )


def _descend(
    tree: Sequence[tuple], values: np.ndarray, node_index: int, index_dtype: type
) -> np.ndarray:
    """Return each row's leaf index within the subtree rooted at `node_index`.

    Defined at module level because a recursive closure forms a reference cycle that would keep every batch in memory.
    """
    feature, threshold, null_left, left, right = tree[node_index][:5]
    if feature == LEAF:
        return index_dtype(node_index)
    left = _descend(tree, values, left, index_dtype)
    right = _descend(tree, values, right, index_dtype)
    # Both comparisons are false for NaN, so nulls follow the default branch.
    if null_left:
        default_leaf = left
        other_leaf = right
        use_other = values[feature] > threshold
    else:
        default_leaf = right
        other_leaf = left
        use_other = values[feature] <= threshold
    return default_leaf ^ ((default_leaf ^ other_leaf) * use_other.view(np.uint8))


def portable(
    tree: Tree, outputs: Sequence[float] | None = None
) -> tuple[list[tuple], np.ndarray]:
    """Convert a tree to plain tuples and per-node outputs (leaf values by default) for serialization to tasks."""
    return [node[:5] for node in tree], np.array(
        [node.leaf_value for node in tree] if outputs is None else outputs
    )


def sum_tree_outputs(
    trees: Sequence[tuple[list[tuple], np.ndarray]], values: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf outputs across trees in the format returned by `portable`."""
    total = np.zeros(len(values[0]))
    for splits, outputs in trees:
        total += outputs.take(find_leaf_indices(splits, values))
    return total


@dataclass(frozen=True, eq=False)
class TreeEnsemble(Model):
    """An ensemble of trees whose nodes reference features by their index in the scaler."""

    base: float
    trees: Sequence[Tree]

    def with_nulls_as(self, fill_values: np.ndarray) -> Self:
        """Return a copy that routes nulls as if they were imputed with each feature's scaled fill value."""

        def set_null_direction(node: Node) -> Node:
            return node._replace(
                null_left=node.feature != LEAF
                and bool(fill_values[node.feature] <= node.threshold)
            )

        return replace(
            self, trees=[list(map(set_null_direction, tree)) for tree in self.trees]
        )

    def with_nulls_as_zero(self) -> Self:
        """Return a copy that treats nulls as 0, so a model trained on zero-filled features can score unfilled rows."""
        return self.with_nulls_as(
            self.scaler.scale(np.zeros((len(self.scaler.features), 1)))[:, 0]
        )


class BoostedRegressor(TreeEnsemble):
    """Boosted regression trees; `base` is the initial prediction before any tree is applied."""

    def prediction(self) -> Column:
        """Return the unclipped prediction column."""
        return self.base + _score_column(
            self.scaler,
            _make_tree_scorer(self.scaler, [portable(tree) for tree in self.trees]),
        )

    def contributions(self, groups: Sequence[int]) -> tuple[float, Column]:
        """Return the expected prediction and an array column of each feature group's contribution per row.

        `groups` holds each feature's zero-based group index. Each split on a row's decision path attributes to its
        feature the change in the subtree's mean leaf value, weighted by training row count.
        """
        scaler, num_groups = self.scaler, max(groups) + 1
        root_values, node_contributions = zip(
            *(_path_contributions(tree, groups, num_groups) for tree in self.trees)
        )
        trees = list(map(portable, self.trees, node_contributions))

        @F.arrow_udf("array<double>")
        def sum_contributions(*features: pa.Array) -> pa.Array:
            values = scaler.scale(to_matrix(features))
            return matrix_to_list_array(
                sum(
                    outputs.take(find_leaf_indices(splits, values), axis=0)
                    for splits, outputs in trees
                )
            )

        return self.base + sum(root_values), sum_contributions(*scaler.features)


class IsolationForest(TreeEnsemble):
    """An isolation forest (Liu, Ting and Zhou, 2008); `base` is the score above which a row is an outlier."""

    def path_walker(self) -> Callable[..., pa.Array]:
        """Return an executor-side function that maps the scaler's Arrow feature columns to total path length per row."""
        return _make_tree_scorer(
            self.scaler, [portable(tree, _path_lengths(tree)) for tree in self.trees]
        )

    def outlier_score(self, total_path_length: Column | None = None) -> Column:
        """Return an outlier score in (0, 1], which is higher for rows that are isolated in fewer splits.

        Pass a precomputed path_walker result as `total_path_length` to score rows without their feature columns.
        """
        if total_path_length is None:
            total_path_length = _score_column(self.scaler, self.path_walker())
        expected_path_length = average_path_length(self.trees[0][0].n_rows) or 1.0
        return F.pow(2.0, -(total_path_length / len(self.trees)) / expected_path_length)

    def decision(self, total_path_length: Column | None = None) -> Column:
        """Return the threshold minus the outlier score. Negative values indicate outliers."""
        return self.base - self.outlier_score(total_path_length)


def average_path_length(n_rows: int) -> float:
    """Return the average number of additional splits needed to isolate one of `n_rows` rows."""
    if n_rows <= 2:
        return float(n_rows == 2)
    return 2 * (math.log(n_rows - 1) + EULER_GAMMA) - 2 * (n_rows - 1) / n_rows


def _path_contributions(
    tree: Tree, groups: Sequence[int], num_groups: int
) -> tuple[float, np.ndarray]:
    """Return the root's expected value and the cumulative contribution per group along the path to each node."""

    def collect_leaves(node_index: int) -> list[Node]:
        node = tree[node_index]
        return (
            [node]
            if node.feature == LEAF
            else collect_leaves(node.left_child) + collect_leaves(node.right_child)
        )

    def expected_value(node_index: int) -> float:
        leaves = collect_leaves(node_index)
        return sum(leaf.leaf_value * leaf.n_rows for leaf in leaves) / sum(
            leaf.n_rows for leaf in leaves
        )

    contributions = np.zeros((len(tree), num_groups))
    stack = [0]
    while stack:
        node = tree[node_index := stack.pop()]
        for child in (
            (node.left_child, node.right_child) if node.feature != LEAF else ()
        ):
            contributions[child] = contributions[node_index]
            contributions[child, groups[node.feature]] += expected_value(
                child
            ) - expected_value(node_index)
            stack.append(child)
    return expected_value(0), contributions


def _path_lengths(tree: Tree) -> list[float]:
    lengths, stack = [0.0] * len(tree), [(0, 0)]
    while stack:
        node_index, depth = stack.pop()
        node = tree[node_index]
        if node.feature == LEAF:
            lengths[node_index] = depth + average_path_length(node.n_rows)
        else:
            stack += [(node.left_child, depth + 1), (node.right_child, depth + 1)]
    return lengths


def _make_tree_scorer(
    scaler: Scaler, trees: Sequence[tuple[list[tuple], np.ndarray]]
) -> Callable[..., pa.Array]:
    def sum_of_trees(*features: pa.Array) -> pa.Array:
        return pa.array(sum_tree_outputs(trees, scaler.scale(to_matrix(features))))

    return sum_of_trees


def _score_column(scaler: Scaler, scorer: Callable[..., pa.Array]) -> Column:
    return F.arrow_udf(scorer, "double")(*scaler.features)
