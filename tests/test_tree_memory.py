"""Tests that tree scoring frees each batch immediately, without relying on the cyclic garbage collector."""

import gc
import weakref

import numpy as np
import pytest

from wearline.models.trees import Node, portable, find_leaf_indices, sum_tree_outputs

STUMP = [Node(0, 0.5, True, 1, 2), Node(leaf_value=1.0), Node(leaf_value=2.0)]


@pytest.fixture(autouse=True)
def without_collector():
    gc.disable()
    yield
    gc.enable()


def test_batch_is_freed_after_scoring():
    batch_ref = weakref.ref(values := np.array([[0.0, 1.0, np.nan]]))
    total = sum_tree_outputs([portable(STUMP)] * 3, values)
    del values
    assert total.tolist() == [3, 6, 3] and batch_ref() is None


def test_batch_is_freed_when_node_indices_exceed_one_byte():
    tree = [Node(0, 0.5, False, 2 * i + 1, 2 * i + 2) for i in range(255)] + [
        Node()
    ] * 256
    batch_ref = weakref.ref(values := np.array([[0.0, 1.0, np.nan]]))
    leaves = find_leaf_indices(tree, values)
    del values
    assert leaves.tolist() == [255, 510, 510] and batch_ref() is None


def test_repeated_scoring_leaves_no_reference_cycles():
    trees = [portable(STUMP)] * 10
    while gc.collect():
        pass
    for _ in range(20):
        sum_tree_outputs(trees, np.zeros((1, 100)))
    assert gc.collect() == 0
