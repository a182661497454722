"""Join the outputs of upstream steps into one profile row per active customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillprint.functions.expressions import literal, named_exprs, round_float_noise
from tillprint.functions.retail import market
from tillprint.operators.ranking import percent_rank, with_rank_statistics
from tillprint.operators.reshape import melt, pivot_measure_expr

# Features displayed with a percentile rank among all active customers, mapped to their output columns.
PERCENTILE_COLUMNS = {
    "gross_spend_365d": "pct_spend_365d",
    "frequency_365d": "pct_frequency_365d",
    "aov_365d": "pct_aov_365d",
    "distinct_products": "pct_distinct_products",
    "active_windows_12m": "pct_active_windows_12m",
    "recency_days": "pct_recency",
}
SCORE_COLUMNS = ("propensity_90d", "propensity_decile", "predicted_buyer")


def compute_percentiles(
    snapshot_df: DataFrame, features: Sequence[str] = tuple(PERCENTILE_COLUMNS)
) -> DataFrame:
    """Compute, per customer and feature, the fraction of other customers with a strictly lower value.

    Recency is negated so that more recent customers rank higher.
    """
    value_exprs = [
        round_float_noise(f"-{name}" if name == "recency_days" else name)
        for name in features
    ]
    melted_df = melt(snapshot_df, value_exprs, keep=["customer_id"])
    return (
        with_rank_statistics(
            melted_df, ["measure_no"], "customer_id", share=percent_rank()
        )
        .groupBy("customer_id")
        .agg(
            *named_exprs(
                **{
                    PERCENTILE_COLUMNS[name]: pivot_measure_expr(index, "share")
                    for index, name in enumerate(features)
                }
            )
        )
    )


def with_model_results(
    snapshot_df: DataFrame, segments_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Add each customer's segment and propensity score."""
    return snapshot_df.join(
        segments_df.selectExpr("customer_id", "segment_id", "segment_name"),
        "customer_id",
        "left",
    ).join(scores_df.selectExpr("customer_id", *SCORE_COLUMNS), "customer_id", "left")


def ranked_reasons_expr(direction: str, entry_expr: str) -> str:
    """Return a SQL aggregate that collects a customer's top score drivers in ``direction``, strongest first."""
    ranked_entry_expr = f"if(direction = {literal(direction)}, struct(rank, {entry_expr} AS entry), NULL)"
    return f"sort_array(collect_list({ranked_entry_expr})).entry"


def build_customer_profiles(
    snapshot_df: DataFrame,
    segments_df: DataFrame,
    scores_df: DataFrame,
    drivers_df: DataFrame,
) -> DataFrame:
    """Build profiles with features, purchase dates, market, segment, score, percentiles and top score drivers."""
    driver_labels_df = drivers_df.groupBy("customer_id").agg(
        *named_exprs(
            raising=ranked_reasons_expr("raises", "label"),
            lowering=ranked_reasons_expr("lowers", "label"),
        )
    )
    enriched_df = snapshot_df.selectExpr(
        "*",
        "date_sub(cutoff_date, recency_days) AS last_purchase_date",
        "date_sub(cutoff_date, tenure_days) AS first_purchase_date",
        f"{market('country')} AS market",
    )
    return (
        with_model_results(enriched_df, segments_df, scores_df)
        .join(compute_percentiles(snapshot_df), "customer_id", "left")
        .join(driver_labels_df, "customer_id", "left")
        .selectExpr(
            "* EXCEPT (raising, lowering)",
            *(
                f"if(size({direction}) > 0, array_join({direction}, '; '), NULL) AS drivers_{direction}"
                for direction in ("raising", "lowering")
            ),
        )
    )
