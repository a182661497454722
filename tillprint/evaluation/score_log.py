"""Evaluate logged scores against observed purchase labels, by model and cutoff."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame

from tillprint.evaluation import bootstrap, curves
from tillprint.evaluation.calibration import fit_calibrations, logit
from tillprint.features.labels import LABEL
from tillprint.functions.expressions import literal, named_exprs, sigmoid
from tillprint.functions.retail import market
from tillprint.runtime.bounded import create_local_df, materialize_lookup_table
from tillprint.runtime.parallel import run_concurrently
from tillprint.settings import DEFAULT_SETTINGS, Settings

MODEL_KEY = ["model_name"]
RUN_KEY = ["model_name", "scoring_cutoff"]
_CALIBRATION_SCHEMA = """model_name string, n bigint, slope double, intercept double,
    brier_raw double, brier_cv double, applied boolean"""


def get_latest_labelled_scores(
    score_log_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Take the latest score per model, cutoff and customer, drop those outside [0, 1], and join to labels."""
    return (
        score_log_df.groupBy(*RUN_KEY, "customer_id")
        .agg(*named_exprs(score="max_by(score, score_id)"))
        .filter("score BETWEEN 0 AND 1")
        .join(
            labels_df.selectExpr("customer_id", "cutoff_date AS scoring_cutoff", LABEL),
            ["customer_id", "scoring_cutoff"],
        )
    )


def _filter_validation_cutoff(scored_df: DataFrame, settings: Settings) -> DataFrame:
    return scored_df.filter(
        f"scoring_cutoff = {literal(settings.schedule.valid_cutoff)}"
    )


def _filter_test_cutoff(scored_df: DataFrame, settings: Settings) -> DataFrame:
    return scored_df.filter(
        f"scoring_cutoff = {literal(settings.schedule.test_cutoff)}"
    )


def ranking_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute ROC-AUC, PR-AUC, and precision and lift in the top 20% of scores."""
    curve_df, top_metrics_df = run_concurrently(
        scored_df.sparkSession,
        lambda: curves.score_curve(scored_df, RUN_KEY),
        lambda: curves.precision_at_top(scored_df, RUN_KEY),
    )
    return curves.compute_metrics(
        curve_df, RUN_KEY, "n", "prevalence", "roc_auc", "pr_auc"
    ).join(top_metrics_df, RUN_KEY)


def calibration_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute Brier score, log loss and expected calibration error."""
    counts_df = curves.score_counts(scored_df, RUN_KEY)
    return curves.compute_metrics(
        counts_df, RUN_KEY, "n", "prevalence", *curves.PROBABILITY_METRICS
    )


def select_thresholds(
    scored_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select each model's decision threshold using only the validation cutoff."""
    curve_df = curves.score_curve(
        _filter_validation_cutoff(scored_df, settings), MODEL_KEY
    )
    return materialize_lookup_table(
        curves.compute_metrics(curve_df, MODEL_KEY, "threshold")
    )


def threshold_metrics(
    scored_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the confusion matrix and rates at each model's threshold, for every cutoff."""
    counts_df = curves.score_counts(scored_df, RUN_KEY).join(
        select_thresholds(scored_df, settings), MODEL_KEY
    )
    return curves.compute_metrics(
        counts_df, [*RUN_KEY, "threshold"], *curves.THRESHOLD_METRICS
    )


def subgroup_audit(
    scored_df: DataFrame, customers_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each model's test metrics for the domestic and international markets."""
    test_df = (
        _filter_test_cutoff(scored_df, settings)
        .join(customers_df, "customer_id", "left")
        .selectExpr(*MODEL_KEY, f"{market('country')} AS market", "score", LABEL)
        .join(select_thresholds(scored_df, settings), MODEL_KEY)
    )
    return curves.subgroup_audit(test_df, [*MODEL_KEY, "market"])


def bootstrap_intervals(
    scored_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute confidence intervals for each model's ROC-AUC and PR-AUC on the test cutoff."""
    curve_df = curves.score_curve(_filter_test_cutoff(scored_df, settings), MODEL_KEY)
    n_resamples = settings.propensity.bootstrap_resamples
    return bootstrap.bootstrap_intervals(
        curve_df, MODEL_KEY, n_resamples, settings.seed
    )


def platt_calibration(
    scored_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit Platt scaling per model on the validation cutoff and evaluate it on the test cutoff."""
    calibrations = fit_calibrations(
        _filter_validation_cutoff(scored_df, settings), settings
    )
    calibrations_df = create_local_df(
        scored_df.sparkSession,
        ((name, *astuple(calibration)) for name, calibration in calibrations.items()),
        _CALIBRATION_SCHEMA,
    )
    calibrated_score = sigmoid(f"slope * {logit('score')} + intercept")
    test_metrics_df = (
        curves.score_counts(_filter_test_cutoff(scored_df, settings), MODEL_KEY)
        .join(calibrations_df, MODEL_KEY)
        .groupBy(*MODEL_KEY)
        .agg(
            *named_exprs(
                test_brier_raw=curves.mean_squared_error("score"),
                test_brier_platt=curves.mean_squared_error(calibrated_score),
            )
        )
    )
    return calibrations_df.join(test_metrics_df, MODEL_KEY, "left")
