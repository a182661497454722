"""Format customer features as human-readable text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillprint.features.catalog import Catalog
from tillprint.functions.expressions import case_when_label, case_when, literal, struct
from tillprint.functions.formatting import (
    NOT_AVAILABLE,
    format_value,
    to_decimal,
    format_signed_percent,
    format_percent,
)
from tillprint.functions.vectors import feature_vector
from tillprint.profiles.assembly import PERCENTILE_COLUMNS

TREND_FEATURES = ("gross_spend_90d", "spend_trend_90d_log_ratio")
FIELD_TYPE = (
    "struct<feature:string, label:string, raw:double, display:string, context:string>"
)


def spend_trend_expr() -> str:
    """Return SQL that describes spend in the last 90 days relative to the previous 90 days.

    The percentage is omitted if either period had no spend. The previous spend can be recovered
    exactly from the log ratio because monetary amounts have three decimal places.
    """
    recent_spend = "gross_spend_90d"
    previous_spend = f"(rint((({recent_spend} + 1) * exp(-spend_trend_90d_log_ratio) - 1) * 1000) / 1000)"
    relative_change = f"try_divide({recent_spend}, {previous_spend}) - 1"
    no_spend_conditions = {
        "flat (no spend in either period)": f"greatest({recent_spend}, {previous_spend}) < 1",
        "up (no spend in the previous 90 days)": f"{previous_spend} < 1",
        "down (no spend in the last 90 days)": f"{recent_spend} < 1",
    }
    direction_expr = case_when_label(
        {
            "up": f"{to_decimal(relative_change)} > 0.1",
            "down": f"{to_decimal(relative_change)} < -0.1",
        },
        "flat",
    )
    trend_text_expr = (
        f"concat({direction_expr}, ' (', {format_signed_percent(relative_change)}, ')')"
    )
    return f"coalesce({case_when_label(no_spend_conditions, None)}, {trend_text_expr}, '{NOT_AVAILABLE}')"


def percentile_text_expr(feature: str) -> str:
    """Return SQL that describes the feature's percentile rank as text."""
    percentile_col = PERCENTILE_COLUMNS[feature]
    if feature == "recency_days":
        comparison_prefix = "more recent than "
        lowest_rank_text = "among the least recent active customers (tied)"
    else:
        comparison_prefix = "higher than "
        lowest_rank_text = "in the lowest group of active customers (tied)"
    comparison_expr = f"concat({literal(comparison_prefix)}, {format_percent(percentile_col)}, ' of active customers')"
    return case_when(
        [(f"{to_decimal(percentile_col)} < 0.005", literal(lowest_rank_text))],
        comparison_expr,
    )


def display_fields_expr(catalog: Catalog) -> str:
    """Return SQL for an array of structs with each feature's raw value, display text and context."""
    if not catalog:
        return f"cast(array() AS array<{FIELD_TYPE}>)"
    display_kinds = [entry.display_kind for entry in catalog]
    display_cases = (
        (
            f"{literal(display_kinds)}[at] = {literal(kind)}",
            spend_trend_expr() if kind == "trend" else format_value("raw", kind),
        )
        for kind in dict.fromkeys(display_kinds)
    )
    context_cases = (
        (f"at = {index}", percentile_text_expr(name))
        for index, name in enumerate(catalog.names)
        if name in PERCENTILE_COLUMNS
    )
    field_struct = struct(
        feature=f"{literal(catalog.names)}[at]",
        label=f"{literal([entry.label for entry in catalog])}[at]",
        raw="raw",
        display=case_when(display_cases),
        context=case_when(context_cases, "string(NULL)"),
    )
    return f"transform({feature_vector(catalog.names)}, (raw, at) -> {field_struct})"


def build_profile_wording(profiles_df: DataFrame) -> DataFrame:
    """Return each customer's spend trend and percentiles as display text."""
    context_exprs = (
        f"{percentile_text_expr(feature)} AS {column.removeprefix('pct_')}_context"
        for feature, column in PERCENTILE_COLUMNS.items()
    )
    return profiles_df.selectExpr(
        "customer_id", f"{spend_trend_expr()} AS spend_trend", *context_exprs
    )


def build_profile_fields(profiles_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per customer and displayed feature."""
    display_catalog = catalog.displayed
    return profiles_df.selectExpr(
        "customer_id",
        f"posexplode({display_fields_expr(display_catalog)}) AS (measure_no, field)",
    ).selectExpr(
        "customer_id",
        display_catalog.lookup("feature"),
        display_catalog.lookup("profile_layer"),
        display_catalog.lookup("label"),
        "field.raw",
        "field.display",
        "field.context",
    )
