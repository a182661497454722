"""Tests for Shapley values and permutation importance on small random trees against brute-force references."""

from __future__ import annotations

from itertools import permutations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.inputs import pairwise_auc
from tillprint.explain import contributions, permutation, shapley
from tillprint.features.catalog import Catalog, Feature
from tillprint.propensity.trees import Node, Tree, TreeEnsemble, predict_tree

FAMILIES = {
    "a": "First",
    "b": "First",
    "c": "Second",
    "season": "Calendar",
    "unused": "Third",
}
NAMES = list(FAMILIES)
CATALOG = Catalog(
    Feature(name, i, FAMILIES[name], name, "ratio", "", False, False)
    for i, name in enumerate(NAMES)
)


def random_tree(rng, depth: int, node_no: int = 1, cover: int = 10_000) -> Tree:
    """Build a random tree in which features can repeat along a path, given enough depth."""
    if depth == 0 or cover < 2:
        return {node_no: Node(True, "", 0.0, False, float(rng.normal()), cover)}
    feature_idx, threshold, null_goes_left = rng.integers([4, 4, 2]).tolist()
    left_cover = int(rng.integers(1, cover))
    return {
        node_no: Node(
            False,
            NAMES[feature_idx],
            float(threshold),
            bool(null_goes_left),
            0.0,
            cover,
        ),
        **random_tree(rng, depth - 1, 2 * node_no, left_cover),
        **random_tree(rng, depth - 1, 2 * node_no + 1, cover - left_cover),
    }


TREES = TreeEnsemble(
    random_tree(np.random.default_rng(depth), depth) for depth in (0, 1, 3, 5)
)
VALUES = np.random.default_rng(1).choice([0, 1, 2, 3, 4, np.nan], (120, len(NAMES)))


def expected_tree_value(
    tree: Tree, known_features: dict[str, float], node_no: int = 1
) -> float:
    node = tree[node_no]
    if node.is_leaf:
        return node.leaf_value
    if node.feature not in known_features:
        children = (2 * node_no, 2 * node_no + 1)
        return (
            sum(
                expected_tree_value(tree, known_features, child) * tree[child].cover
                for child in children
            )
            / node.cover
        )
    value = known_features[node.feature]
    goes_left = node.null_goes_left if np.isnan(value) else value <= node.threshold
    return expected_tree_value(tree, known_features, 2 * node_no + (not goes_left))


def log_odds(known_features: dict[str, float]) -> float:
    return sum(expected_tree_value(tree, known_features) for tree in TREES.trees)


def brute_force_shapley(values: np.ndarray) -> np.ndarray:
    """Return each feature's marginal contribution averaged over all feature orderings."""
    orderings = list(permutations(range(len(NAMES))))
    marginal_sums = np.zeros(len(NAMES))
    for ordering in orderings:
        coalition_values = [
            log_odds({NAMES[i]: values[i] for i in ordering[:size]})
            for size in range(len(ordering) + 1)
        ]
        marginal_sums[list(ordering)] += np.diff(coalition_values)
    return marginal_sums / len(orderings)


@pytest.fixture(scope="module")
def rows(spark):
    scores = np.array([log_odds(dict(zip(NAMES, values))) for values in VALUES])
    labels = (
        scores + np.random.default_rng(2).normal(size=len(scores)) > np.median(scores)
    ).astype(int)
    columns = {
        name: pa.array(values, from_pandas=True)
        for name, values in zip(NAMES, VALUES.T)
    }
    table = pa.table(
        {"customer_id": range(len(VALUES)), "purchased_in_horizon": labels, **columns}
    )
    return spark.createDataFrame(table)


def test_contributions_match_brute_force_shapley_values(rows):
    explanations = (
        contributions.explain(rows.coalesce(1), TREES, CATALOG)
        .orderBy("customer_id")
        .collect()
    )
    for row, values in zip(explanations, VALUES, strict=True):
        assert row.log_odds == pytest.approx(log_odds(dict(zip(NAMES, values))))
        assert row.base_value + sum(row.contributions) == pytest.approx(row.log_odds)
        assert row.contributions[-1] == 0
    for row, values in zip(explanations, VALUES[:8]):
        expected = brute_force_shapley(values)
        single_row_result = shapley.contributions(
            TREES.trees, dict(zip(NAMES, values[:, None])), 1
        )
        assert np.allclose(row.contributions, expected) and np.allclose(
            single_row_result, expected
        )


def test_tree_ensemble_serialization_round_trip(spark):
    assert TreeEnsemble.load(TREES.to_table(spark)).trees == TREES.trees


def test_permutation_importance_matches_brute_force_rescoring(rows):
    donors_pdf = permutation.assign_donor_rows(
        rows.selectExpr("customer_id", "customer_id AS own"), 5, 42
    ).toPandas()
    donor_indices = donors_pdf.pivot(
        index="repeat_no", columns="customer_id", values="donor"
    ).to_numpy()
    assert (np.sort(donor_indices) == np.arange(len(VALUES))).all() and len(
        np.unique(donor_indices, axis=0)
    ) == 5
    labels = rows.orderBy("customer_id").toPandas()["purchased_in_horizon"].to_numpy()

    def compute_auc(values: np.ndarray) -> float:
        return pairwise_auc(
            labels, np.array([log_odds(dict(zip(NAMES, row))) for row in values])
        )

    actual = permutation.permutation_importance(rows, TREES, CATALOG).collect()
    assert sorted(row.name for row in actual) == [
        "First",
        "Second",
        "Third",
        "a",
        "b",
        "c",
        "unused",
    ]
    for row in actual:
        is_permuted = [row.name in (name, family) for name, family in FAMILIES.items()]
        auc_drops = [
            compute_auc(VALUES)
            - compute_auc(np.where(is_permuted, VALUES[indices], VALUES))
            for indices in donor_indices
        ]
        assert tuple(row[2:]) == pytest.approx(
            (
                sum(is_permuted),
                compute_auc(VALUES),
                np.mean(auc_drops),
                np.std(auc_drops),
            )
        )
        assert (row.auc_drop == 0) == (row.name in ("unused", "Third"))


def test_shapley_deduplicates_rows_with_identical_split_outcomes(monkeypatch):
    trees = [random_tree(np.random.default_rng(7), 6)]
    values = np.tile(VALUES[:3], (50, 1))
    columns = dict(zip(NAMES, values.T))
    with patch.object(shapley, "_credits", wraps=shapley._credits) as credits_spy:
        actual = shapley.contributions(trees, columns, len(values))
    assert max(call.args[1].shape[1] for call in credits_spy.call_args_list) <= 3
    monkeypatch.setattr(shapley, "_TESTS_PER_BRANCH", 0)
    assert actual == pytest.approx(
        shapley.contributions(trees, columns, len(values)), abs=1e-12
    )


def test_binning_features_to_int8_preserves_scores(spark):
    values = np.vstack(
        [VALUES, VALUES - 0.5, np.full((2, len(NAMES)), [[np.inf], [-np.inf]])]
    )
    df = spark.createDataFrame(
        pa.table([pa.array(column, from_pandas=True) for column in values.T], NAMES)
    )
    binner = permutation.ThresholdBinner(TREES)
    bin_indices = binner.positions(F.array(*TREES.features))
    result = df.select(
        bin_indices.alias("own"), TREES.log_odds().alias("score")
    ).toArrow()
    columns = binner.columns(result["own"].combine_chunks())
    assert result["own"].type.value_type == pa.int8()
    assert (
        sum(predict_tree(tree, columns) for tree in TREES.trees).tolist()
        == result["score"].to_pylist()
    )
