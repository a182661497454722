"""Test scoring with decision trees of different sizes."""

from __future__ import annotations

import numpy as np
import pytest

from tillprint.propensity.trees import Node, Tree, find_leaf_indices, predict_tree


def make_binary_search_tree(low: int, high: int, node_id: int = 1) -> Tree:
    """Build a tree that maps each integer in ``[low, high)`` to itself, and null to ``low``."""
    if high - low == 1:
        return {node_id: Node(True, "", 0.0, False, float(low), 1)}
    middle = (low + high) // 2
    descendants = make_binary_search_tree(
        low, middle, 2 * node_id
    ) | make_binary_search_tree(middle, high, 2 * node_id + 1)
    return {
        node_id: Node(False, "x", middle - 1.0, True, 0.0, high - low),
        **descendants,
    }


@pytest.mark.parametrize(("n_leaves", "n_bytes"), [(2, 1), (63, 1), (700, 2)])
def test_leaf_indices_use_smallest_integer_dtype(n_leaves, n_bytes):
    tree = make_binary_search_tree(0, n_leaves)
    columns = {"x": np.array([*range(n_leaves), np.nan])}
    assert find_leaf_indices(tree, columns, []).itemsize == n_bytes
    assert predict_tree(tree, columns).tolist() == [*range(n_leaves), 0]
