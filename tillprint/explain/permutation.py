"""Permutation importance: the drop in ROC-AUC when feature values are permuted across customers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillprint.evaluation.many_scores import compute_roc_aucs, compute_score_edges
from tillprint.features.catalog import Catalog
from tillprint.features.labels import LABEL
from tillprint.functions.vectors import feature_vector
from tillprint.operators.blocks import choose_num_partitions, matrix_to_arrow
from tillprint.operators.ranking import with_row_numbers
from tillprint.operators.sampling import uniform_expr
from tillprint.propensity.trees import (
    Columns,
    Tree,
    TreeEnsemble,
    to_feature_columns,
    get_split_features,
    predict_tree,
)
from tillprint.runtime.bounded import collect_bounded, create_local_df
from tillprint.runtime.parallel import register_pickle_by_value
from tillprint.settings import DEFAULT_SETTINGS, Settings

_SCHEMA = """level string, name string, n_features int, base_auc double, auc_drop double,
    auc_drop_std double"""


class ThresholdBinner:
    """Bins feature values by the ensemble's split thresholds, which leaves predictions unchanged."""

    def __init__(self, ensemble: TreeEnsemble):
        upper_bounds = {name: {np.inf, np.nan} for name in ensemble.features}
        for node in (
            node
            for tree in ensemble.trees
            for node in tree.values()
            if not node.is_leaf
        ):
            upper_bounds[node.feature].add(node.threshold)
        self._tops = {
            name: np.unique(list(bounds)) for name, bounds in upper_bounds.items()
        }

    def positions(self, vector_col: Column) -> Column:
        """Encode a vector of the ensemble's features as bin indices."""
        upper_bounds = self._tops
        dtype = np.min_scalar_type(-max(map(len, upper_bounds.values()), default=1))

        @F.arrow_udf(from_arrow_type(pa.list_(pa.from_numpy_dtype(dtype))))
        def to_bin_indices(vectors: pa.Array) -> pa.Array:
            indices = [
                np.searchsorted(upper_bounds[name], values)
                for name, values in to_feature_columns(
                    vectors, list(upper_bounds)
                ).items()
            ]
            return matrix_to_arrow(
                np.array(indices, dtype).reshape(len(upper_bounds), len(vectors)).T
            )

        return to_bin_indices(vector_col)

    def columns(self, bin_indices: pa.Array) -> Columns:
        """Decode bin indices into values that follow the same path through every tree as the originals."""
        return {
            name: self._tops[name][indices]
            for name, indices in to_feature_columns(
                bin_indices, list(self._tops)
            ).items()
        }


def assign_donor_rows(customers_df: DataFrame, n_repeats: int, seed: int) -> DataFrame:
    """Return one row per customer and repeat, with a random customer's ``own`` values as ``donor``.

    Rows are numbered in ``n_repeats + 1`` random orderings. Joining the first to each of the
    others on row number gives uniformly random permutations of the whole table. Only the first
    ordering carries the feature values; the others permute its row numbers.
    """

    def with_random_row_numbers(df: DataFrame) -> DataFrame:
        draws_df = df.selectExpr(
            "*", f"{uniform_expr(seed, 'repeat_no', 'customer_id')} AS draw"
        )
        return with_row_numbers(draws_df, ["draw", "customer_id"], ["repeat_no"])

    base_df = with_random_row_numbers(
        customers_df.selectExpr("*", "0 AS repeat_no")
    ).selectExpr("row_no", *customers_df.columns)
    repeats_df = base_df.selectExpr(
        "customer_id",
        "row_no AS donor_no",
        f"explode(sequence(1, {n_repeats})) AS repeat_no",
    )
    donors_df = with_random_row_numbers(repeats_df).join(
        base_df.selectExpr("row_no AS donor_no", "own AS donor"), "donor_no"
    )
    num_partitions = choose_num_partitions(
        customers_df, customers_df.count() * n_repeats
    )
    donors_df = donors_df.selectExpr("row_no", "repeat_no", "donor").repartition(
        num_partitions, "row_no"
    )
    return base_df.repartition(num_partitions, "row_no").join(
        donors_df.hint("merge"), "row_no"
    )


def _predict_permuted(
    trees: Sequence[Tree],
    original: Columns,
    donor: Columns,
    feature_sets: Sequence[frozenset],
    n_rows: int,
) -> np.ndarray:
    """Predict log-odds with each feature set taken from the donor, re-evaluating only the affected trees."""
    scores = np.zeros((len(feature_sets), n_rows))
    for tree in trees:
        split_features = get_split_features(tree)
        prediction_cache = {}
        for total, feature_set in zip(scores, feature_sets):
            permuted = feature_set & split_features
            if permuted not in prediction_cache:
                prediction_cache[permuted] = predict_tree(
                    tree, original | {name: donor[name] for name in permuted}
                )
            total += prediction_cache[permuted]
    return scores.T


def permutation_importance(
    labelled_df: DataFrame,
    ensemble: TreeEnsemble,
    catalog: Catalog,
    settings: Settings = DEFAULT_SETTINGS,
    include_families: bool = True,
) -> DataFrame:
    """Compute the drop in ROC-AUC from permuting each behavioural feature and, optionally, each family."""
    trees = ensemble.trees
    feature_names = ensemble.features
    binner = ThresholdBinner(ensemble)
    groups = {("feature", name): [name] for name in catalog.behavioural.names}
    if include_families:
        groups |= {
            ("family", name): members
            for name, members in catalog.behavioural.families.items()
        }
    # Features that no tree splits on cannot affect scores; a group of only those maps to the unpermuted baseline.
    features_by_group = {
        group: frozenset(members).intersection(feature_names)
        for group, members in groups.items()
    }
    feature_sets = list(dict.fromkeys([frozenset(), *features_by_group.values()]))

    @F.arrow_udf("array<double>")
    def score_permutations(original: pa.Array, donor: pa.Array) -> pa.Array:
        decoded = (binner.columns(original), binner.columns(donor))
        return matrix_to_arrow(
            _predict_permuted(trees, *decoded, feature_sets, len(original))
        )

    n_repeats = settings.propensity.permutation_repeats
    binned_df = labelled_df.select(
        "customer_id",
        LABEL,
        binner.positions(F.expr(feature_vector(feature_names))).alias("own"),
    )
    scored_df = assign_donor_rows(binned_df, n_repeats, settings.seed).select(
        "repeat_no", LABEL, score_permutations("own", "donor").alias("scores")
    )
    aucs = np.full((len(feature_sets), n_repeats), np.nan)
    edges = compute_score_edges(labelled_df.select(ensemble.log_odds().alias("score")))
    aucs_df = compute_roc_aucs(scored_df, "repeat_no", edges).select(
        "score_no", "repeat_no", "roc_auc"
    )
    for feature_set_no, repeat_no, auc in collect_bounded(aucs_df, "shuffled scores"):
        aucs[feature_set_no, repeat_no - 1] = auc

    def build_row(group: tuple[str, str]) -> tuple:
        auc_drops = aucs[0] - aucs[feature_sets.index(features_by_group[group])]
        stats = (aucs[0, 0], auc_drops.mean(), auc_drops.std())
        return (
            *group,
            len(groups[group]),
            *(None if np.isnan(x) else float(x) for x in stats),
        )

    return create_local_df(labelled_df.sparkSession, map(build_row, groups), _SCHEMA)


register_pickle_by_value(__name__)
