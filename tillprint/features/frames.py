"""The labelled training frame and the current snapshot, built from the same feature definitions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillprint.features.customer import MODEL_INPUTS, customer_features
from tillprint.features.history import Cutoffs, History
from tillprint.features.labels import LABEL, purchase_labels
from tillprint.functions.expressions import (
    case_when_label,
    is_in,
    literal,
    named_exprs,
    percent,
)
from tillprint.runtime.parallel import run_concurrently
from tillprint.settings import Schedule

ROW_KEY = ["customer_id", "cutoff_date"]


def get_split_cutoffs(schedule: Schedule, *splits: str) -> Cutoffs:
    """Return the cutoffs of the given splits, or of all splits if none are given."""
    return Cutoffs(
        day for day, split in schedule.splits.items() if split in splits or not splits
    )


def with_split(df: DataFrame, schedule: Schedule) -> DataFrame:
    holdout_conditions = {
        "test": f"cutoff_date = {literal(schedule.test_cutoff)}",
        "valid": f"cutoff_date = {literal(schedule.valid_cutoff)}",
    }
    return df.selectExpr(
        f"{case_when_label(holdout_conditions, 'train')} AS split", "*"
    )


def with_country(df: DataFrame, history: History) -> DataFrame:
    """Add the customer's country, which is used for audits and never as a model input."""
    countries_df = history.accounts.deal(
        history.customers.selectExpr("customer_id", "country")
    )
    joined_df = df.join(countries_df, "customer_id", "left")
    return joined_df.selectExpr(
        *ROW_KEY, "country", "* EXCEPT (customer_id, cutoff_date, country)"
    )


def _compute_features_and_labels(
    history: History, cutoffs: Cutoffs, schedule: Schedule
) -> list[DataFrame]:
    return run_concurrently(
        history.lines.sparkSession,
        lambda: with_country(
            customer_features(history, cutoffs, MODEL_INPUTS, schedule), history
        ),
        lambda: purchase_labels(history, get_split_cutoffs(schedule), schedule),
    )


def _join_features_and_labels(
    history: History, features: DataFrame, labels: DataFrame, schedule: Schedule
) -> DataFrame:
    """Full outer join features and labels, so a mismatch in active customers yields nulls instead of dropped rows."""
    return with_split(
        history.accounts.join(features, labels, "cutoff_date", "full"), schedule
    )


def model_frame(history: History, schedule: Schedule = Schedule()) -> DataFrame:
    """Build features and labels for active customers at every cutoff, with a time-based split."""
    return _join_features_and_labels(
        history,
        *_compute_features_and_labels(history, get_split_cutoffs(schedule), schedule),
        schedule,
    )


def compute_current_features(
    history: History,
    features: Iterable[str] = MODEL_INPUTS,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Compute the given features for customers active on the day after the last transaction."""
    return customer_features(history, Cutoffs([history.today]), features, schedule)


def current_snapshot(history: History, schedule: Schedule = Schedule()) -> DataFrame:
    """Return all model inputs and the country for currently active customers."""
    return with_country(
        compute_current_features(history, MODEL_INPUTS, schedule), history
    )


def build_frame_and_snapshot(
    history: History, schedule: Schedule = Schedule()
) -> tuple[DataFrame, DataFrame]:
    """Build :func:`model_frame` and :func:`current_snapshot`, computing the measures only once."""
    features_df, labels_df = _compute_features_and_labels(
        history, Cutoffs([*schedule.splits, history.today]), schedule
    )
    split_features_df = features_df.filter(is_in("cutoff_date", schedule.splits))
    snapshot_df = features_df.filter(f"cutoff_date = {literal(history.today)}")
    return (
        _join_features_and_labels(history, split_features_df, labels_df, schedule),
        snapshot_df,
    )


def class_balance(frame_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Count customers and positive labels per cutoff, reporting the snapshot as split 'current'."""
    labelled_counts_df = frame_df.groupBy("split", "cutoff_date").agg(
        *named_exprs(
            label_end_date="max(label_end_date)",
            customers="count(*)",
            positives=f"sum({LABEL})",
            positive_rate_pct=percent(f"sum({LABEL})", "count(*)"),
            window_complete="bool_and(label_window_complete)",
        )
    )
    current_counts_df = snapshot_df.groupBy("cutoff_date").agg(
        *named_exprs(split="'current'", customers="count(*)")
    )
    return labelled_counts_df.unionByName(current_counts_df, allowMissingColumns=True)
