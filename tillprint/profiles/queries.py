"""Profile queries that apply the saved models to a folder of input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillprint.explain import contributions
from tillprint.features import frames
from tillprint.features.catalog import Catalog
from tillprint.features.queries import (
    load_catalog,
    load_history,
    load_history_and_catalog,
)
from tillprint.profiles import assembly, documents, rationale, targeting, wording
from tillprint.propensity import scoring
from tillprint.propensity.queries import load_trees
from tillprint.propensity.trees import TreeEnsemble
from tillprint.runtime.parallel import run_concurrently
from tillprint.runtime.scratch import cleans_up_scratch, materialize
from tillprint.segments.model import Segmentation
from tillprint.segments.queries import load_segmentation
from tillprint.settings import DEFAULT_SETTINGS
from tillprint.sources.store import OutputStore
from tillprint.sources.tables import read_table

_THRESHOLD = DEFAULT_SETTINGS.propensity.saved_model_threshold


@dataclass(frozen=True)
class _ScoringContext:
    """The materialized current snapshot and the saved models used to score it."""

    store: OutputStore
    snapshot: DataFrame
    trees: TreeEnsemble
    segmentation: Segmentation
    catalog: Catalog

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, with_country: bool = False
    ) -> _ScoringContext:
        store = OutputStore.temporary(spark)
        build_snapshot = (
            frames.current_snapshot if with_country else frames.compute_current_features
        )
        artifacts = run_concurrently(
            spark,
            lambda: store.write(
                "current_snapshot", build_snapshot(load_history(spark, folder))
            ),
            lambda: load_trees(spark, folder),
            lambda: load_segmentation(spark, folder),
            lambda: load_catalog(spark, folder),
        )
        return cls(store, *artifacts)

    def segments(self) -> DataFrame:
        return self.segmentation.assign(self.snapshot)

    def scores(self) -> DataFrame:
        return scoring.score_customers(self.snapshot, self.trees.log_odds(), _THRESHOLD)

    def explained(self) -> DataFrame:
        return contributions.explain(self.snapshot, self.trees, self.catalog)

    def scored_segments(self) -> DataFrame:
        return self.segments().join(self.scores(), "customer_id")

    def actionable(self) -> DataFrame:
        """Return partial profiles with the columns needed by the action rules and contact lists."""
        customers_df, percentiles_df = run_concurrently(
            self.store.spark,
            self.scored_segments,
            lambda: assembly.compute_percentiles(self.snapshot, ["gross_spend_365d"]),
        )
        return customers_df.join(percentiles_df, "customer_id", "left")

    def documents(self) -> tuple[DataFrame, DataFrame]:
        """Return the nested profile documents and their rationale."""
        scores_df, contributions_df = run_concurrently(
            self.store.spark, self.scores, lambda: materialize(self.explained())
        )
        drivers_df = contributions.customer_drivers(contributions_df, self.catalog)
        families_df = contributions.driver_families(contributions_df, self.catalog)
        profiles_df = assembly.build_customer_profiles(
            self.snapshot, self.segments(), scores_df, drivers_df
        )
        documents_df = documents.build_profile_documents(
            profiles_df, drivers_df, families_df, self.catalog
        )
        return documents_df, rationale.build_profile_rationale(
            profiles_df, drivers_df, self.catalog
        )


def _with_percentiles(features_df: DataFrame) -> DataFrame:
    snapshot_df = materialize(features_df)
    return snapshot_df.join(
        assembly.compute_percentiles(snapshot_df), "customer_id", "left"
    )


@cleans_up_scratch
def profile_wording(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active customer's spend trend and percentiles as display text."""
    history = load_history(spark, folder, product_groups=False)
    features_df = frames.compute_current_features(
        history, [*assembly.PERCENTILE_COLUMNS, *wording.TREND_FEATURES]
    )
    return wording.build_profile_wording(_with_percentiles(features_df))


@cleans_up_scratch
def profile_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return one formatted row per active customer and displayed feature."""
    history, catalog = load_history_and_catalog(spark, folder)
    feature_names = [
        *catalog.displayed.names,
        *assembly.PERCENTILE_COLUMNS,
        *wording.TREND_FEATURES,
    ]
    return wording.build_profile_fields(
        _with_percentiles(frames.compute_current_features(history, feature_names)),
        catalog,
    )


@cleans_up_scratch
def profile_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active customer's profile as a plain-text card."""
    return documents.render_profile_cards(
        *_ScoringContext.load(spark, folder, with_country=True).documents()
    )


@cleans_up_scratch
def profile_rationale(spark: SparkSession, folder: str) -> DataFrame:
    """Return explanations and caveats for each active customer's score and suggested action."""
    context = _ScoringContext.load(spark, folder)
    drivers_df = contributions.customer_drivers(context.explained(), context.catalog)
    return rationale.build_profile_rationale(
        context.actionable(), drivers_df, context.catalog
    )


@cleans_up_scratch
def profile_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return a profile summary or a not-found record for each requested customer id."""
    requests_df = read_table(spark, folder, "profile_requests")
    return documents.lookup_profiles(
        requests_df, _ScoringContext.load(spark, folder).actionable()
    )


@cleans_up_scratch
def target_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contact list with a deterministic 10% sample flagged as the holdout group."""
    return targeting.assign_holdout(_ScoringContext.load(spark, folder).actionable())
