"""Pairwise Spearman correlations between features, using the rows where both are non-null."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from tillprint.features.catalog import Catalog
from tillprint.functions.expressions import (
    array,
    named_exprs,
    quote_identifier,
    round_float_noise,
)
from tillprint.operators.column_ranks import summarise_ranks
from tillprint.runtime.bounded import collect_bounded, create_local_df

REDUNDANCY_THRESHOLD = 0.9
_SCHEMA = "feature_a string, feature_b string, n_rows bigint, rho double, is_redundant boolean"


def _group_by_null_pattern(
    features_df: DataFrame, feature_names: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group features that are non-null on exactly the same rows.

    Returns the index of one representative feature per group, each feature's group ID, and the
    number of rows where both features are non-null for each pair.
    """
    pattern_expr = array(
        f"{quote_identifier(name)} IS NOT NULL" for name in feature_names
    )
    patterns = collect_bounded(
        features_df.groupBy(*named_exprs(present=pattern_expr)).count(), "null patterns"
    )
    not_null = np.array([row.present for row in patterns], dtype=np.int64).reshape(
        -1, len(feature_names)
    )
    counts = np.array([row["count"] for row in patterns], dtype=np.int64)
    _, representatives, group_ids = np.unique(
        not_null, axis=1, return_index=True, return_inverse=True
    )
    return representatives, group_ids.ravel(), (not_null.T * counts) @ not_null


def feature_correlations(features_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the rank correlation of each feature pair and flag redundant pairs.

    A feature's ranks depend on the rows where the other feature is non-null. Features fall into
    only a few null-pattern groups, so one ranking per group covers all pairs, and a single
    matrix of rank products holds every numerator and denominator.
    """
    feature_names = catalog.names
    representatives, group_ids, pair_counts = _group_by_null_pattern(
        features_df, feature_names
    )
    not_null_filters = [
        f"{quote_identifier(feature_names[i])} IS NOT NULL" for i in representatives
    ]
    shape = (len(feature_names), len(representatives))

    def compute_rank_products(ranks: np.ndarray) -> np.ndarray:
        is_in_group = ~np.isnan(ranks[:, None, representatives, 0])
        flat_ranks = (np.nan_to_num(ranks) * is_in_group).reshape(len(ranks), -1)
        return (flat_ranks.T @ flat_ranks).reshape(*shape, *shape)

    value_exprs = [
        round_float_noise(f"double({quote_identifier(name)})") for name in feature_names
    ]
    products = summarise_ranks(
        features_df, value_exprs, compute_rank_products, populations=not_null_filters
    )

    def build_row(a: int, b: int) -> tuple:
        left, right = (a, group_ids[b]), (b, group_ids[a])
        denominator = (
            0
            if products is None
            else np.sqrt(products[left + left] * products[right + right])
        )
        rho = float(products[left + right] / denominator) if denominator else None
        return (
            feature_names[a],
            feature_names[b],
            int(pair_counts[a, b]),
            rho,
            abs(rho or 0) >= REDUNDANCY_THRESHOLD,
        )

    rows = (build_row(a, b) for a, b in combinations(range(len(feature_names)), 2))
    return create_local_df(features_df.sparkSession, rows, _SCHEMA)
