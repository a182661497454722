"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillprint.functions.expressions import named_exprs
from tillprint.operators.blocks import coalesce_batches, rebatch_by_key
from tillprint.operators.joins import join_dimension
from tillprint.runtime.parallel import register_pickle_by_value
from tillprint.runtime.scratch import cleans_up_scratch, keep_only, materialize

_LINKS_AT_ONCE = 500_000
_PARENT_POINTER_SCHEMA = "node bigint, parent bigint"


def label_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of the nodes 0 to ``n_nodes - 1`` with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _contract_to_stars(pointers: pa.RecordBatch) -> pa.RecordBatch:
    """Point every node directly at the smallest node it reaches within the batch, preserving connectivity."""
    endpoints = np.concatenate(
        [pointers["node"].to_numpy(), pointers["parent"].to_numpy()]
    )
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    roots = nodes[label_local_components(len(nodes), *np.split(node_idx, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_contract_to_stars, coalesce_batches(batches, _LINKS_AT_ONCE))


def _contract_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _contract(rebatch_by_key(batches, "node"))


@cleans_up_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``'s smallest node, given edges between the integers ``a`` and ``b``.

    The smallest node has no row of its own. Edges point from the larger node to the smaller. Each
    iteration connects the parents of each node, then applies pointer jumping to halve path lengths.
    Rows are shuffled by child, never by parent, and each task first contracts its edges to stars,
    so a component may be of any size.
    """
    # Sort so that a retried task emits exactly the same stars.
    pointers = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    pointers = pointers.sortWithinPartitions("node", "parent").mapInArrow(
        _contract, _PARENT_POINTER_SCHEMA
    )
    while True:
        by_node = pointers.repartition("node").sortWithinPartitions("node")
        stars = materialize(
            by_node.mapInArrow(_contract_by_node, _PARENT_POINTER_SCHEMA)
        )
        keep_only(stars)
        min_parents = stars.groupBy("node").agg(
            *named_exprs(above="min(parent)", is_forked="min(parent) < max(parent)")
        )
        with_grandparents = join_dimension(
            stars, min_parents.selectExpr("node AS parent", "above"), "parent", "left"
        )
        if (
            not with_grandparents.filter("above IS NOT NULL").count()
            and not min_parents.filter("is_forked").count()
        ):
            return min_parents.selectExpr("node", "above AS component")
        pointers = with_grandparents.selectExpr(
            "node", "coalesce(above, parent) AS parent"
        )


register_pickle_by_value(__name__)
