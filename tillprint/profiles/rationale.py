"""Explanations and caveats for each customer's score and suggested action."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillprint.features.catalog import Catalog
from tillprint.functions.expressions import (
    case_when_label,
    case_when,
    is_in,
    literal,
    named_exprs,
)
from tillprint.functions.formatting import (
    NOT_AVAILABLE,
    format_value,
    to_decimal,
    format_signed_percent,
)
from tillprint.profiles.actions import ACTION, REASON
from tillprint.profiles.assembly import ranked_reasons_expr

ACTION_CAVEAT = "The action is a suggestion from past behaviour; only a randomised hold-out test can show its effect."
FLAG_NOTE = "The yes/no flag over-selects in peak season, so use the deciles to choose customers."
SCORE_NOTE = "Scores and drivers are associations, not causes."
ACCOUNT_NOTE = "Accounts may be businesses rather than individual people."
CADENCE_NOTES = {
    "Purchase rhythm is unmeasurable: all orders fall on one day.": "median_gap_days IS NULL",
    "Irregularity is unmeasurable: it takes orders on three different days.": "gap_cv IS NULL",
}


def _format_value_expr(value_expr: str, display_kind: str) -> str:
    if display_kind != "trend":
        return format_value(value_expr, display_kind)
    direction_expr = case_when_label(
        {
            "up": f"{to_decimal(value_expr)} > 0.1",
            "down": f"{to_decimal(value_expr)} < -0.1",
        },
        "flat",
    )
    return f"coalesce(concat({direction_expr}, ' (', {format_signed_percent(f'exp({value_expr}) - 1')}, ')'), '{NOT_AVAILABLE}')"


def _driver_display_expr(catalog: Catalog) -> str:
    """Return SQL that formats a driver's ``feature_value`` according to the display kind of its ``feature``."""
    features_by_kind: dict[str, list[str]] = {}
    for entry in catalog:
        features_by_kind.setdefault(entry.display_kind, []).append(entry.feature)
    display_exprs = (
        _format_value_expr("feature_value", kind) for kind in features_by_kind
    )
    return case_when(
        zip(
            (is_in("feature", names) for names in features_by_kind.values()),
            display_exprs,
        ),
        literal(NOT_AVAILABLE),
    )


def build_profile_rationale(
    profiles_df: DataFrame, drivers_df: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return each customer's suggested action, its reason, the formatted score drivers and caveats."""
    driver_struct = "struct(feature, label, display)"
    driver_lists_df = (
        drivers_df.selectExpr("*", f"{_driver_display_expr(catalog)} AS display")
        .groupBy("customer_id")
        .agg(
            *named_exprs(
                raising=ranked_reasons_expr("raises", driver_struct),
                lowering=ranked_reasons_expr("lowers", driver_struct),
            )
        )
    )
    return profiles_df.join(driver_lists_df, "customer_id", "left").select(
        "customer_id",
        *named_exprs(
            action=ACTION,
            reason=REASON,
            raising="coalesce(raising, array())",
            lowering="coalesce(lowering, array())",
            basis="concat('Based on ', frequency_total, ' purchase invoice(s) before ', cutoff_date, '.')",
            data_notes=f"array_compact(array({case_when_label(CADENCE_NOTES, None)}, {literal(ACCOUNT_NOTE)}))",
            caveat=literal(ACTION_CAVEAT),
            flag_note=literal(FLAG_NOTE),
            score_note=literal(SCORE_NOTE),
        ),
    )
