"""Score log evaluation queries, computed from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillprint.evaluation import curves, score_log
from tillprint.evaluation.score_log import RUN_KEY
from tillprint.features.frames import get_split_cutoffs
from tillprint.features.labels import compute_binary_labels
from tillprint.runtime.scratch import cleans_up_scratch, materialize
from tillprint.settings import DEFAULT_SETTINGS
from tillprint.sources.tables import read_table
from tillprint.warehouse import star
from tillprint.warehouse.queries import load_clean_lines
from tillprint.warehouse.staging import select_valid_lines


def _load_scored_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    # Skip deduplication: duplicate lines do not affect an invoice's customer or date.
    invoices_df = star.fact_invoice(
        select_valid_lines(read_table(spark, input_dir, "raw_transactions"))
    )
    labels_df = compute_binary_labels(
        invoices_df, get_split_cutoffs(DEFAULT_SETTINGS.schedule)
    )
    return score_log.get_latest_labelled_scores(
        read_table(spark, input_dir, "score_log"), labels_df
    )


@cleans_up_scratch
def ranking_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute ROC-AUC, PR-AUC, precision and lift for each logged model."""
    return score_log.ranking_metrics(materialize(_load_scored_rows(spark, input_dir)))


@cleans_up_scratch
def calibration_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute Brier score, log loss and expected calibration error for each logged model."""
    return score_log.calibration_metrics(_load_scored_rows(spark, input_dir))


@cleans_up_scratch
def threshold_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each logged model's best-F1 threshold and its confusion matrix at every cutoff."""
    return score_log.threshold_metrics(materialize(_load_scored_rows(spark, input_dir)))


@cleans_up_scratch
def roc_pr_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every point of each logged model's ROC and precision-recall curves."""
    return curves.curve_points(
        curves.score_curve(_load_scored_rows(spark, input_dir), RUN_KEY), RUN_KEY
    )


@cleans_up_scratch
def reliability_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare predicted and observed purchase rates in ten score bins per logged model."""
    return curves.reliability_table(
        curves.score_curve(_load_scored_rows(spark, input_dir), RUN_KEY), RUN_KEY
    )


@cleans_up_scratch
def subgroup_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each logged model's performance on domestic and international customers."""
    customers_df = star.get_dominant_countries(load_clean_lines(spark, input_dir))
    return score_log.subgroup_audit(
        materialize(_load_scored_rows(spark, input_dir)), customers_df
    )


@cleans_up_scratch
def bootstrap_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each logged model's test ROC-AUC and PR-AUC."""
    return score_log.bootstrap_intervals(_load_scored_rows(spark, input_dir))


@cleans_up_scratch
def platt_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit Platt scaling per logged model and report whether cross-validation favours it."""
    return score_log.platt_calibration(materialize(_load_scored_rows(spark, input_dir)))
