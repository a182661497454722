"""Load, save and score gradient-boosted tree models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillprint.functions.vectors import feature_vector
from tillprint.operators.blocks import arrow_to_matrix
from tillprint.runtime.bounded import collect_bounded, create_local_df
from tillprint.runtime.parallel import register_pickle_by_value
from tillprint.sources.tables import SCHEMAS

MAX_NODES = 1_000_000
ROOT = 1


class Node(NamedTuple):
    is_leaf: bool
    feature: str
    threshold: float
    null_goes_left: bool
    leaf_value: float
    cover: int

    def sends_left(self, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the values that take the left branch. NaN is treated as null."""
        return (
            ~(values > self.threshold)
            if self.null_goes_left
            else values <= self.threshold
        )


# Nodes keyed by number: the root is 1, and node n has children 2n (left) and 2n + 1 (right).
Tree = dict[int, Node]
Columns = dict[str, np.ndarray]


def to_feature_columns(vectors: pa.Array, feature_names: Sequence[str]) -> Columns:
    """Convert a batch of feature vectors to one contiguous array per feature."""
    return dict(
        zip(
            feature_names,
            np.ascontiguousarray(arrow_to_matrix(vectors, len(feature_names)).T),
        )
    )


def find_leaf_indices(
    tree: Tree, columns: Columns, leaves: list[Node], node_no: int = ROOT
) -> np.ndarray:
    """Append the subtree's leaves to ``leaves`` from left to right, and return each row's leaf index.

    Indices use a narrow integer type and are selected arithmetically, which is several times faster
    than selecting doubles.
    """
    node = tree[node_no]
    if node.is_leaf:
        leaves.append(node)
        return np.min_scalar_type(len(tree)).type(len(leaves) - 1)
    left, right = (
        find_leaf_indices(tree, columns, leaves, 2 * node_no + side) for side in (0, 1)
    )
    return right - node.sends_left(columns[node.feature]).view(np.uint8) * (
        right - left
    )


def predict_tree(
    tree: Tree, columns: Columns, node_no: int = ROOT
) -> np.ndarray | float:
    leaf_indices = find_leaf_indices(tree, columns, leaves := [], node_no)
    return np.take([leaf.leaf_value for leaf in leaves], leaf_indices)


def get_split_features(tree: Tree) -> set[str]:
    return {node.feature for node in tree.values() if not node.is_leaf}


def _validate_tree(tree: Tree, node_no: int = ROOT) -> int:
    """Check that the subtree has no missing nodes and its covers are positive and add up. Return its cover."""
    if node_no not in tree:
        raise ValueError(f"A tree of the model lacks node {node_no}")
    node = tree[node_no]
    expected_cover = (
        node.cover
        if node.is_leaf
        else sum(_validate_tree(tree, 2 * node_no + side) for side in (0, 1))
    )
    if not 0 < expected_cover == node.cover:
        raise ValueError(
            f"The covers of a tree must be positive and add up, but do not at node {node_no}"
        )
    return node.cover


class TreeEnsemble:
    """An ensemble of trees whose predictions sum to the log-odds of a purchase."""

    def __init__(self, trees: Iterable[Tree]):
        self.trees = list(trees)
        for tree in self.trees:
            _validate_tree(tree)
        self.features = sorted(set().union(*map(get_split_features, self.trees)))

    @classmethod
    def load(cls, model_df: DataFrame) -> TreeEnsemble:
        trees: dict[int, Tree] = {}
        nodes_df = model_df.selectExpr("tree_no", "node_no", *Node._fields)
        for tree_no, node_no, *node_fields in collect_bounded(
            nodes_df, "tree nodes", MAX_NODES
        ):
            trees.setdefault(tree_no, {})[node_no] = Node(*node_fields)
        return cls(trees[tree_no] for tree_no in sorted(trees))

    def to_table(self, spark: SparkSession) -> DataFrame:
        nodes = (
            (tree_no, node_no, *node)
            for tree_no, tree in enumerate(self.trees, 1)
            for node_no, node in sorted(tree.items())
        )
        rows = ((node_id, *node) for node_id, node in enumerate(nodes, 1))
        return create_local_df(spark, rows, SCHEMAS["saved_trees"])

    def log_odds(self) -> Column:
        """Return a column that computes each row's log-odds from its feature columns.

        Uses a vectorised Arrow UDF, because a few hundred trees written as nested CASE
        expressions would exceed Spark's code generation limits.
        """
        trees, feature_names = self.trees, self.features

        @F.arrow_udf("double")
        def score(vectors: pa.Array) -> pa.Array:
            columns = to_feature_columns(vectors, feature_names)
            predictions = (predict_tree(tree, columns) for tree in trees)
            return pa.array(sum(predictions, np.zeros(len(vectors))))

        return score(F.expr(feature_vector(feature_names)))


register_pickle_by_value(__name__)
