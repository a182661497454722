"""Contact lists and their holdout (control) groups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillprint.functions.expressions import is_in, literal
from tillprint.operators.ranking import with_row_numbers
from tillprint.operators.sampling import uniform_expr
from tillprint.profiles.actions import ACTION
from tillprint.runtime.scratch import materialize_with_metrics
from tillprint.settings import DEFAULT_SETTINGS, Settings, TargetSettings


def _filter_target_customers(
    profiles_df: DataFrame, target_settings: TargetSettings
) -> DataFrame:
    eligible_df = profiles_df.filter(
        f"propensity_decile BETWEEN {target_settings.min_decile:d} AND {target_settings.max_decile:d}"
        f" AND pct_spend_365d >= {literal(float(target_settings.min_spend_percentile))}"
    )
    return (
        eligible_df
        if target_settings.segments is None
        else eligible_df.filter(is_in("segment_name", target_settings.segments))
    )


def build_target_list(
    profiles_df: DataFrame, target_settings: TargetSettings = TargetSettings()
) -> DataFrame:
    """Rank the target customers by descending propensity decile and spend, and add list-level totals."""
    targets_df, totals = materialize_with_metrics(
        _filter_target_customers(profiles_df, target_settings).selectExpr(
            "customer_id",
            "segment_name",
            "propensity_90d",
            "propensity_decile",
            "gross_spend_365d",
            "recency_days",
            "frequency_365d",
            f"{ACTION} AS action",
        ),
        expected_buyers="sum(propensity_90d)",
        list_spend_365d="sum(gross_spend_365d)",
    )
    sort_keys = ["propensity_decile DESC", "gross_spend_365d DESC", "customer_id"]
    return with_row_numbers(targets_df, sort_keys).selectExpr(
        "row_no AS list_position",
        *targets_df.columns,
        *(
            f"double({literal(totals[name])}) AS {name}"
            for name in ("expected_buyers", "list_spend_365d")
        ),
    )


def assign_holdout(
    profiles_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag a holdout group of target customers who are not contacted, so that uplift can be measured.

    Assignment depends only on the customer id and the seed, so it is stable across runs.
    """
    random_expr = uniform_expr(settings.seed, "'holdout'", "customer_id")
    return _filter_target_customers(profiles_df, settings.targets).selectExpr(
        "customer_id",
        "segment_name",
        "propensity_decile",
        f"{random_expr} < {literal(float(settings.targets.holdout_share))} AS is_holdout",
    )
