"""Convert log-odds into the published scores: probability, decile and binary prediction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillprint.evaluation import curves
from tillprint.features.labels import LABEL
from tillprint.functions.expressions import literal, round_float_noise, sigmoid
from tillprint.operators.ranking import decile, with_row_numbers
from tillprint.runtime.bounded import collect_bounded
from tillprint.runtime.scratch import materialize


def with_deciles(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``propensity_decile`` based on ``log_odds`` (10 is highest), breaking ties by customer id."""
    rounded_df = df.selectExpr("*", f"{round_float_noise('log_odds')} AS merit")
    ranked_df = with_row_numbers(rounded_df, ["merit", "customer_id"], group_cols)
    return ranked_df.selectExpr(*df.columns, f"{decile()} AS propensity_decile")


def to_score_table(ranked_df: DataFrame, threshold: float) -> DataFrame:
    """Project rows with log-odds and deciles onto the published score schema."""
    probability_expr = sigmoid("log_odds")
    return ranked_df.selectExpr(
        "customer_id",
        "cutoff_date AS scoring_cutoff",
        "log_odds",
        f"round({probability_expr}, 4) AS propensity_90d",
        "propensity_decile",
        f"int({probability_expr} >= {literal(threshold)}) AS predicted_buyer",
    )


def score_customers(
    snapshot_df: DataFrame, log_odds: Column, threshold: float
) -> DataFrame:
    """Score every customer in a snapshot and assign deciles, evaluating the model only once."""
    scored_df = materialize(
        snapshot_df.select("customer_id", "cutoff_date", log_odds.alias("log_odds"))
    )
    return to_score_table(with_deciles(scored_df), threshold)


def compare_candidates(scored_df: DataFrame) -> tuple[list, int]:
    """Return the ROC-AUC and log loss per ``candidate``, and the index of the first with the highest ROC-AUC."""
    group_cols = ["candidate"]
    curve_df = curves.score_curve(
        scored_df.selectExpr(*group_cols, "score", LABEL), group_cols
    )
    candidate_metrics = sorted(
        collect_bounded(
            curves.compute_metrics(curve_df, group_cols, "roc_auc", "log_loss"),
            "candidates",
        )
    )
    if not candidate_metrics:
        raise ValueError("There are no validation rows to choose a model on")
    return (
        candidate_metrics,
        max(candidate_metrics, key=lambda row: row.roc_auc or 0).candidate,
    )
