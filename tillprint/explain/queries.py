"""Explainability queries for the saved purchase model, computed from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillprint.explain import contributions, permutation
from tillprint.features import frames
from tillprint.features.catalog import Catalog
from tillprint.features.history import History
from tillprint.features.queries import (
    materialize_labelled_rows,
    load_catalog,
    load_history,
    load_history_and_catalog,
)
from tillprint.propensity.queries import load_trees
from tillprint.propensity.scoring import score_customers
from tillprint.propensity.trees import TreeEnsemble
from tillprint.runtime.bounded import materialize_lookup_table
from tillprint.runtime.parallel import run_concurrently, map_concurrently
from tillprint.runtime.scratch import cleans_up_scratch, materialize
from tillprint.settings import DEFAULT_SETTINGS
from tillprint.sources.store import OutputStore


def _load_inputs(
    spark: SparkSession, input_dir: str
) -> tuple[History, TreeEnsemble, Catalog]:
    loaders = (load_history, load_trees, load_catalog)
    return tuple(
        map_concurrently(spark, lambda loader: loader(spark, input_dir), loaders)
    )


def _explain_current_customers(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, Catalog]:
    history, ensemble, catalog = _load_inputs(spark, input_dir)
    return (
        contributions.explain(
            frames.compute_current_features(history), ensemble, catalog
        ),
        catalog,
    )


@cleans_up_scratch
def tree_contributions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each customer's score into exact per-feature contributions."""
    return contributions.tree_contributions(
        *_explain_current_customers(spark, input_dir)
    )


@cleans_up_scratch
def customer_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top three positive and top three negative drivers of each customer's score."""
    return contributions.customer_drivers(*_explain_current_customers(spark, input_dir))


@cleans_up_scratch
def driver_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum each customer's contributions by feature family."""
    return contributions.driver_families(*_explain_current_customers(spark, input_dir))


@cleans_up_scratch
def permutation_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the drop in validation ROC-AUC when each feature or feature family is permuted."""
    history, ensemble, catalog = _load_inputs(spark, input_dir)
    validation_df = materialize_labelled_rows(history, ensemble.features, "valid")
    return permutation.permutation_importance(validation_df, ensemble, catalog)


@cleans_up_scratch
def most_confident_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the score drivers for the most confidently predicted buyer and non-buyer."""
    history, ensemble, catalog = _load_inputs(spark, input_dir)
    features_df = materialize(frames.compute_current_features(history))
    scores_df = score_customers(
        features_df,
        ensemble.log_odds(),
        DEFAULT_SETTINGS.propensity.saved_model_threshold,
    )
    selected_df = materialize_lookup_table(
        contributions.select_most_confident(scores_df)
    )
    explained_df = contributions.explain(
        features_df.join(selected_df, "customer_id"), ensemble, catalog
    )
    return selected_df.join(
        contributions.customer_drivers(explained_df, catalog), "customer_id"
    ).selectExpr(
        *selected_df.columns,
        "direction",
        "rank",
        "label",
        "feature_value",
        "contribution_logodds",
    )
