"""Tests for the aggregation in a boosting pass. All data is synthetic."""

import numpy as np
import pytest

from wearline.arrays import tree_reduce
from wearline.models.trees import Node

STUMP = [Node(0, 2, True, 1, 2), Node(leaf_value=1.0), Node(leaf_value=-2.0)]


@pytest.mark.parametrize("tasks", [2, 12, 70])
def test_tree_reduce_collects_at_most_two_partial_sums(spark, tasks):
    collected = []

    def add(acc, partial_sum):
        # Tasks append to their own copies of the list, so only driver-side calls are recorded.
        collected.append(partial_sum)
        return acc + partial_sum

    partials_rdd = spark.sparkContext.parallelize(
        [np.full(3, i) for i in range(50)], tasks
    )
    assert tree_reduce(partials_rdd, add, 0).tolist() == [1_225] * 3
    assert 1 <= len(collected) <= 2
