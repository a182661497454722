"""Exact Shapley values for boosted trees, vectorised over batches of customers.

Each leaf contributes its value times one factor per feature on its path. For an unknown feature,
the factor is the fraction of training rows that followed the path; for a known feature, it is 1
if the customer follows the path and 0 otherwise. The Shapley value of such a product is the
integral of its partial derivative along the line from "all unknown" to "all known" (Owen, 1972).
The integrand is a polynomial, so Gauss-Legendre quadrature with a few points is exact.

A small subtree depends only on the outcomes of a few splits. Its contributions are computed once
per distinct pattern of split outcomes in the batch, then looked up for each customer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from tillprint.propensity.trees import ROOT, Columns, Tree
from tillprint.runtime.parallel import register_pickle_by_value

# Maps each feature on a path to its cover fraction and a mask of the split patterns that follow the path.
Path = dict[str, tuple[float, np.ndarray]]

# Maximum number of split outcomes that can be bit-packed into one byte.
_TESTS_PER_BRANCH = 8


def base_value(trees: Sequence[Tree]) -> float:
    """Return the expected log-odds: the sum of each tree's mean output over its training rows."""
    return float(
        sum(
            node.leaf_value * node.cover / tree[ROOT].cover
            for tree in trees
            for _, node in sorted(tree.items())
            if node.is_leaf
        )
    )


def _get_ancestors(node_no: int) -> list[int]:
    return [node_no >> shift for shift in range(node_no.bit_length() - 1, 0, -1)]


def _get_leaves(tree: Tree, node_no: int) -> list[int]:
    return (
        [node_no]
        if tree[node_no].is_leaf
        else _get_leaves(tree, 2 * node_no) + _get_leaves(tree, 2 * node_no + 1)
    )


def _iter_leaf_groups(
    tree: Tree, node_no: int = ROOT
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield groups of leaves that depend on only a few splits, each with its split nodes."""
    leaves = _get_leaves(tree, node_no)
    splits = sorted({split for leaf in leaves for split in _get_ancestors(leaf)})
    if len(splits) > _TESTS_PER_BRANCH and len(leaves) > 1:
        yield from _iter_leaf_groups(tree, 2 * node_no)
        yield from _iter_leaf_groups(tree, 2 * node_no + 1)
    elif splits:
        yield leaves, splits


def _unique_split_patterns(
    outcomes: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct patterns of split outcomes, one per column, and each customer's pattern index."""
    if len(outcomes) > _TESTS_PER_BRANCH:
        return np.array(outcomes), np.arange(len(outcomes[0]))
    bitmasks = sum(
        outcome * np.uint8(1 << bit) for bit, outcome in enumerate(outcomes)
    ).astype(np.intp)
    seen = np.zeros(1 << len(outcomes), bool)
    seen[bitmasks] = True
    patterns = np.flatnonzero(seen) >> np.arange(len(outcomes))[:, None] & 1
    return patterns.astype(bool), (seen.cumsum() - 1)[bitmasks]


def _build_leaf_path(tree: Tree, leaf: int, goes_left: dict[int, np.ndarray]) -> Path:
    path = {}
    for parent, child in pairwise([*_get_ancestors(leaf), leaf]):
        node = tree[parent]
        takes_branch = ~goes_left[parent] if child % 2 else goes_left[parent]
        cover_fraction, follows_path = path.get(node.feature, (1.0, takes_branch))
        path[node.feature] = (
            cover_fraction * tree[child].cover / node.cover,
            follows_path & takes_branch,
        )
    return path


def _credits(
    cover_fractions: np.ndarray, follows_path: np.ndarray, quadrature: tuple
) -> np.ndarray:
    """Return Shapley values for a leaf with value 1: one row per path feature, one column per split pattern."""
    delta, (points, weights) = follows_path - cover_fractions[:, None], quadrature
    factors = cover_fractions[:, None] + delta * points
    return delta * (weights * factors.prod(axis=1, keepdims=True) / factors).sum(axis=0)


def contributions(trees: Sequence[Tree], columns: Columns, n_rows: int) -> np.ndarray:
    """Compute log-odds contributions: one row per customer, one column per feature in ``columns``."""
    totals = {feature: np.zeros(n_rows) for feature in columns}
    depth = max((max(tree).bit_length() for tree in trees), default=1)
    points, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
    quadrature = (points[:, None, None] + 1) / 2, weights[:, None, None] / 2
    for tree in trees:
        outcomes = {
            node_no: node.sends_left(columns[node.feature])
            for node_no, node in tree.items()
            if not node.is_leaf
        }
        for leaves, splits in _iter_leaf_groups(tree):
            patterns, pattern_indices = _unique_split_patterns(
                [outcomes[split] for split in splits]
            )
            goes_left = dict(zip(splits, patterns))
            group_totals = {}
            for leaf in leaves:
                path = _build_leaf_path(tree, leaf, goes_left)
                cover_fractions, follows_path = map(np.array, zip(*path.values()))
                for feature, contribution in zip(
                    path,
                    tree[leaf].leaf_value
                    * _credits(cover_fractions, follows_path, quadrature),
                ):
                    group_totals[feature] = group_totals.get(feature, 0) + contribution
            for feature, contribution in group_totals.items():
                totals[feature] += contribution[pattern_indices]
    return np.column_stack(list(totals.values()))


register_pickle_by_value(__name__)
