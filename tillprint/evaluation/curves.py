"""Binary classification metrics computed from scores and labels.

*Scored rows* have grouping columns, ``customer_id``, ``score`` and the label. They are first
counted per distinct score, which collapses ties, and then cumulatively summed in descending
score order to form a *curve*. Nearly every metric is a simple aggregate over that curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillprint.features.labels import LABEL
from tillprint.functions.expressions import literal, named_exprs, ratio
from tillprint.operators.ranking import with_row_numbers, with_running_totals

MIN_PROBABILITY = 1e-6
_CALIBRATION_BINS = 10

_ROW_COUNT = "(buyers + others)"
_TOTAL_COUNT = f"sum({_ROW_COUNT})"


def clip_probability(score: str) -> str:
    """Return SQL that clips a probability away from 0 and 1 to keep its logarithms finite."""
    return f"least(greatest({score}, {literal(MIN_PROBABILITY)}), {literal(1 - MIN_PROBABILITY)})"


def mean_squared_error(probability: str) -> str:
    """Return the SQL aggregate for the mean squared error (Brier score) of a probability."""
    return ratio(
        f"sum(buyers * pow(1 - {probability}, 2) + others * pow({probability}, 2))",
        _TOTAL_COUNT,
    )


def _calibration_error(probability: str) -> str:
    bin_errors = (
        f"abs(sum(if(floor({_CALIBRATION_BINS} * {probability}) = {bin_no},"
        f" buyers - {_ROW_COUNT} * {probability}, 0)))"
        for bin_no in range(_CALIBRATION_BINS)
    )
    return ratio(" + ".join(bin_errors), _TOTAL_COUNT)


def _threshold_metric_exprs() -> dict[str, str]:
    tp, fp = (
        f"sum(if(score >= threshold, {count_col}, 0))"
        for count_col in ("buyers", "others")
    )
    rates = {
        "precision": ratio(tp, f"{tp} + {fp}"),
        "recall": ratio(tp, "sum(buyers)"),
        "f1": ratio(f"2 * {tp}", f"{tp} + {fp} + sum(buyers)"),
        "selection_rate": ratio(f"{tp} + {fp}", _TOTAL_COUNT),
        "false_positive_rate": ratio(fp, "sum(others)"),
    }
    counts = {
        "tp": tp,
        "fp": fp,
        "fn": f"sum(buyers) - {tp}",
        "tn": f"sum(others) - {fp}",
    }
    return {**counts, **{name: f"coalesce({rate}, 0)" for name, rate in rates.items()}}


_CLIPPED_SCORE = clip_probability("score")
_PREDICTED_POSITIVES = "(buyers_running + others_running)"

# The first three metrics need a curve; the rest need only score counts.
# The threshold metrics also need a ``threshold`` column.
METRICS = {
    "roc_auc": ratio(
        "sum(others * (buyers_running - buyers / 2))",
        "double(sum(buyers)) * sum(others)",
    ),
    "pr_auc": ratio(
        f"sum(buyers * (buyers_running / {_PREDICTED_POSITIVES}))",
        "if(sum(others) > 0, sum(buyers), 0)",
    ),
    "threshold": f"max_by(score, struct(buyers_running / ({_PREDICTED_POSITIVES} + buyers_total), -score))",
    "n": _TOTAL_COUNT,
    "prevalence": ratio("sum(buyers)", _TOTAL_COUNT),
    "mean_score": ratio(f"sum({_ROW_COUNT} * score)", _TOTAL_COUNT),
    "mean_predicted": ratio(f"sum({_ROW_COUNT} * {_CLIPPED_SCORE})", _TOTAL_COUNT),
    "brier": mean_squared_error(_CLIPPED_SCORE),
    "log_loss": ratio(
        f"-sum(buyers * ln({_CLIPPED_SCORE}) + others * ln(1 - {_CLIPPED_SCORE}))",
        _TOTAL_COUNT,
    ),
    "ece": _calibration_error(_CLIPPED_SCORE),
    **_threshold_metric_exprs(),
}
PROBABILITY_METRICS = ("mean_predicted", "brier", "log_loss", "ece")
THRESHOLD_METRICS = tuple(_threshold_metric_exprs())


def score_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count positives (``buyers``) and negatives (``others``) per group and distinct score."""
    return scored_df.groupBy(*group_cols, "score").agg(
        *named_exprs(buyers=f"count_if({LABEL} = 1)", others=f"count_if({LABEL} = 0)")
    )


def score_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return :func:`score_counts` with group totals and running totals by descending score."""
    return with_running_totals(
        score_counts(scored_df, group_cols),
        ["score DESC"],
        ["buyers", "others"],
        group_cols,
    )


def compute_metrics(
    curve_df: DataFrame, group_cols: Sequence[str], *metric_names: str
) -> DataFrame:
    """Compute the named ``METRICS`` per group; ``threshold`` is the lowest score that maximises F1."""
    return curve_df.groupBy(*group_cols).agg(
        *named_exprs(**{name: METRICS[name] for name in metric_names})
    )


def precision_at_top(
    scored_df: DataFrame, group_cols: Sequence[str], percent: int = 20
) -> DataFrame:
    """Compute precision in the top ``percent`` of rows by score, and its lift over the base rate."""
    is_top = f"row_no <= greatest(1, (n_rows * {percent} + 50) div 100)"
    precision = f"avg(if({is_top}, {LABEL}, NULL))"
    metrics = {
        f"precision_at_top{percent}": precision,
        f"lift_at_top{percent}": ratio(precision, f"avg({LABEL})"),
    }
    return (
        with_row_numbers(scored_df, ["score DESC", "customer_id"], group_cols)
        .groupBy(*group_cols)
        .agg(*named_exprs(**metrics))
    )


def curve_points(curve_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the points of the ROC and precision-recall curves, one per distinct score."""
    return curve_df.select(
        *group_cols,
        *named_exprs(
            threshold="score",
            tp="buyers_running",
            fp="others_running",
            recall=ratio("buyers_running", "buyers_total"),
            false_positive_rate=ratio("others_running", "others_total"),
            precision=ratio("buyers_running", _PREDICTED_POSITIVES),
        ),
    )


def reliability_table(
    curve_df: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed rates in quantile bins; tied scores share a bin."""
    n = "(buyers_total + others_total)"
    edges_below = (
        f"int({edge} * ({n} - 1) div {n_bins} < {n} - {_PREDICTED_POSITIVES})"
        for edge in range(1, n_bins)
    )
    return curve_df.groupBy(
        *group_cols, *named_exprs(bin_no=" + ".join(edges_below))
    ).agg(
        *named_exprs(
            n_rows=_TOTAL_COUNT,
            mean_predicted=METRICS["mean_score"],
            observed_rate=METRICS["prevalence"],
        )
    )


def subgroup_audit(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ranking metrics and error rates per group. Requires a ``threshold`` column."""
    keys = [*group_cols, "threshold"]
    rates = ("selection_rate", "recall", "precision", "false_positive_rate")
    return (
        compute_metrics(
            score_curve(scored_df, keys),
            keys,
            "n",
            "prevalence",
            "mean_score",
            "roc_auc",
            "pr_auc",
            *rates,
        )
        .withColumnRenamed("mean_score", "mean_predicted")
        .drop("threshold")
    )
