"""Isolation forest training: Spark samples the rows for each tree, and one task per tree builds it with random splits."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.arrays import to_matrix
from wearline.models.scaler import Scaler
from wearline.models.trees import IsolationForest, Node

_NODE_SCHEMA = (
    "tree_no bigint, position bigint, feature bigint, threshold double, null_left boolean,"
    " left_child bigint, right_child bigint, leaf_value double, n_rows bigint"
)


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 100
    rows_per_tree: int = 256
    contamination: float = 0.05
    seed: int = 42


def _deterministic_uniform_sql(*hash_inputs: str | int) -> str:
    """Return a SQL expression that hashes the inputs to a uniform value in [0, 1), independent of partitioning."""
    return f"pmod(xxhash64({', '.join(map(str, hash_inputs))}), {2**53}) / {2**53}D"


def _sample_rows_per_tree(
    df: DataFrame, settings: ForestSettings, row_count: int
) -> DataFrame:
    """Uniformly sample rows_per_tree rows for each tree, or all rows if there are fewer.

    A single scan downsamples the table to a pool of about trees x rows_per_tree rows, and only that pool is
    replicated per tree. Before the shuffle, each tree's candidates are filtered to about 3x its sample size.
    """
    num_candidates = 3 * settings.rows_per_tree
    pool_size = max(
        1, min(row_count, max(settings.trees * settings.rows_per_tree, num_candidates))
    )
    pool_df = df.filter(
        f"{_deterministic_uniform_sql('line_no', settings.seed)} < {pool_size / max(row_count, 1)}D"
    )
    candidates_df = pool_df.selectExpr(
        "*", f"explode(sequence(1, {settings.trees})) AS tree_no"
    )
    candidates_df = candidates_df.selectExpr(
        "*", f"{_deterministic_uniform_sql('line_no', 'tree_no', settings.seed)} AS lot"
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("tree_no").orderBy("lot", "line_no")
    )
    ranked_df = candidates_df.filter(f"lot < {num_candidates / pool_size}D").withColumn(
        "place", sample_rank
    )
    return ranked_df.filter(f"place <= {settings.rows_per_tree}")


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> list[Node]:
    """Build an isolation tree by randomly splitting a (features, rows) sample.

    Nulls go to the larger child, so a missing value does not make a row easier to isolate.
    """
    max_depth = math.ceil(math.log2(max(sample.shape[1], 2)))
    nodes: list[Node] = []

    def build_subtree(values: np.ndarray, depth: int) -> int:
        node_index, n_rows = len(nodes), values.shape[1]
        nodes.append(Node(n_rows=n_rows))
        if depth == max_depth or n_rows == 1:
            return node_index
        low = np.fmin.reduce(values, axis=1)
        high = np.fmax.reduce(values, axis=1)
        splittable_features = np.flatnonzero(low < high)
        if len(splittable_features) == 0:
            return node_index
        feature = int(splittable_features[rng.integers(len(splittable_features))])
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            math.nextafter(high[feature], -math.inf),
        )
        below = values[feature] <= threshold
        above = values[feature] > threshold
        null_left = bool(below.sum() >= above.sum())
        left_mask = ~above if null_left else below
        children = build_subtree(values[:, left_mask], depth + 1), build_subtree(
            values[:, ~left_mask], depth + 1
        )
        nodes[node_index] = Node(
            feature, threshold, null_left, *children, n_rows=n_rows
        )
        return node_index

    build_subtree(sample, 0)
    return nodes


def fit_isolation_forest(
    scaled_df: DataFrame, scaler: Scaler, settings: ForestSettings = ForestSettings()
) -> IsolationForest:
    """Fit an isolation forest on scaled features keyed by `line_no`. The threshold is a neutral 0.5 until calibrated."""
    features, seed = scaler.features, settings.seed

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_no = sample["tree_no"][0].as_py()
        nodes = _grow_tree(
            to_matrix(sample[name] for name in features),
            np.random.default_rng([seed, tree_no]),
        )
        return pa.Table.from_pylist(
            [
                {"tree_no": tree_no, "position": node_index, **node._asdict()}
                for node_index, node in enumerate(nodes)
            ]
        )

    samples_df = _sample_rows_per_tree(
        scaled_df.selectExpr("line_no", *features), settings, scaled_df.count()
    )
    trees: dict[int, list[Node]] = {}
    for tree_no, _, *node_fields in sorted(
        samples_df.groupBy("tree_no").applyInArrow(fit_tree, _NODE_SCHEMA).collect()
    ):
        trees.setdefault(tree_no, []).append(Node(*node_fields))
    return IsolationForest(
        f"forest_{scaler.recipe}", scaler, 0.5, list(trees.values()) or [[Node()]]
    )
