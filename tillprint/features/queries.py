"""Features, labels and their summaries, computed from a directory of input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillprint.features import correlation, customer, drift, frames, labels, leakage
from tillprint.features.catalog import Catalog
from tillprint.features.history import Cutoffs, History
from tillprint.features.scaling import VectorScaler
from tillprint.functions.expressions import is_in
from tillprint.runtime.parallel import run_concurrently
from tillprint.runtime.scratch import cleans_up_scratch, materialize
from tillprint.settings import DEFAULT_SETTINGS
from tillprint.sources.store import OutputStore
from tillprint.sources.tables import read_raw, read_table
from tillprint.warehouse.queries import load_keywords

_SCHEDULE = DEFAULT_SETTINGS.schedule
_DECILE_FEATURES = ("recency_days", "frequency_365d", "repeat_sku_share")


def load_history(
    spark: SparkSession, input_dir: str, product_groups: bool = True
) -> History:
    return History.from_raw(
        read_raw(spark, input_dir),
        load_keywords(spark, input_dir) if product_groups else None,
    )


def load_catalog(spark: SparkSession, input_dir: str) -> Catalog:
    return Catalog.load(read_table(spark, input_dir, "feature_catalog"))


def load_history_and_catalog(
    spark: SparkSession, input_dir: str
) -> tuple[History, Catalog]:
    history, catalog = run_concurrently(
        spark,
        lambda: load_history(spark, input_dir),
        lambda: load_catalog(spark, input_dir),
    )
    return history, catalog


def compute_split_features(
    history: History, features: Iterable[str], *splits: str
) -> DataFrame:
    """Compute the given features at the cutoffs of the given splits, or of all splits if none are given."""
    return customer.customer_features(
        history, frames.get_split_cutoffs(_SCHEDULE, *splits), features
    )


def materialize_labelled_rows(
    history: History, features: Iterable[str], *splits: str
) -> DataFrame:
    """Materialize the given features and splits of the training frame for reuse across multiple passes."""
    features_df, labels_df = run_concurrently(
        history.lines.sparkSession,
        lambda: compute_split_features(history, features, *splits),
        lambda: labels.materialize_binary_labels(
            history, frames.get_split_cutoffs(_SCHEDULE, *splits)
        ),
    )
    return materialize(
        frames.with_split(
            history.accounts.join(features_df, labels_df, "cutoff_date", "inner"),
            _SCHEDULE,
        )
    )


@cleans_up_scratch
def order_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute recency, frequency, basket and timing features for active customers at each cutoff."""
    history = load_history(spark, input_dir, product_groups=False)
    return compute_split_features(history, customer.ORDER_FEATURES)


@cleans_up_scratch
def spend_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute spend, price and cancellation features for active customers at each cutoff."""
    history = load_history(spark, input_dir, product_groups=False)
    return compute_split_features(history, customer.SPEND_FEATURES)


@cleans_up_scratch
def product_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute price index, product mix and repeat purchase features for active customers at each cutoff."""
    return compute_split_features(
        load_history(spark, input_dir), customer.PRODUCT_FEATURES
    )


@cleans_up_scratch
def rhythm_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute inter-purchase interval features for active customers at each cutoff."""
    history = load_history(spark, input_dir, product_groups=False)
    return compute_split_features(history, customer.RHYTHM_FEATURES)


@cleans_up_scratch
def trend_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute spend and order trend features for active customers at each cutoff."""
    history = load_history(spark, input_dir, product_groups=False)
    return compute_split_features(history, customer.TREND_FEATURES)


@cleans_up_scratch
def purchase_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label whether each active customer purchased in the 90 days from each cutoff."""
    history = load_history(spark, input_dir, product_groups=False)
    return labels.purchase_labels(history, frames.get_split_cutoffs(_SCHEDULE))


@cleans_up_scratch
def model_frame(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build all model inputs and labels across the cutoffs, with a time-based split."""
    return frames.model_frame(load_history(spark, input_dir))


@cleans_up_scratch
def current_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute all model inputs for customers active on the day after the last transaction."""
    return frames.current_snapshot(load_history(spark, input_dir))


@cleans_up_scratch
def leakage_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the customers whose features at the last training cutoff depend on later data."""
    features = load_catalog(spark, input_dir).behavioural.names
    raw_df = read_raw(spark, input_dir)
    keywords_df = load_keywords(spark, input_dir)
    return leakage.leakage_audit(
        raw_df, keywords_df, features, _SCHEDULE.last_train_cutoff
    )


@cleans_up_scratch
def feature_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the rank correlation of every pair of customer features on the training split."""
    history, catalog = load_history_and_catalog(spark, input_dir)
    train_df = materialize(
        compute_split_features(history, catalog.behavioural.names, "train")
    )
    return correlation.feature_correlations(train_df, catalog.behavioural)


@cleans_up_scratch
def preprocess_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit each input's clipping bounds, imputation value and scale on the training split, and save them."""
    history, catalog = load_history_and_catalog(spark, input_dir)
    scaler = VectorScaler.fit(
        materialize(compute_split_features(history, catalog.names, "train")), catalog
    )
    return OutputStore.temporary(spark).write(
        "models/input_scaling", scaler.to_table(spark)
    )


@cleans_up_scratch
def preprocess_apply(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transform every model frame row into an input vector, using a scaler fitted on the training split."""
    history, catalog = load_history_and_catalog(spark, input_dir)
    features_df = materialize(
        frames.with_split(compute_split_features(history, catalog.names), _SCHEDULE)
    )
    scaler = VectorScaler.fit(features_df.filter("split = 'train'"), catalog)
    return features_df.selectExpr(
        "split", *frames.ROW_KEY, f"{scaler.vector} AS scaled"
    )


@cleans_up_scratch
def feature_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each feature's drift from the training split at the start of every month."""
    history, catalog = load_history_and_catalog(spark, input_dir)
    month_starts = _SCHEDULE.month_starts(history.today)
    train_dates = frames.get_split_cutoffs(_SCHEDULE, "train").days
    features_df = materialize(
        customer.customer_features(
            history, Cutoffs([*month_starts, *train_dates]), catalog.behavioural.names
        )
    )
    observed_df, train_df = (
        features_df.filter(is_in("cutoff_date", dates))
        for dates in (month_starts, train_dates)
    )
    return drift.feature_drift(observed_df, train_df, catalog.behavioural)
