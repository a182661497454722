"""The 33 point-in-time customer features, each computed only from data before a cutoff.

Each feature is a SQL expression over the measures defined in :mod:`tillprint.features.measures`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillprint.features.history import Cutoffs, History
from tillprint.features.measures import TREND_WINDOWS, active_customer_measures
from tillprint.functions.expressions import ratio
from tillprint.functions.retail import mills_to_pounds
from tillprint.settings import Schedule

CALENDAR_FEATURE = "label_window_peak_share"


def _spend_in_pounds(measure: str) -> str:
    return mills_to_pounds(f"coalesce({measure}, 0)")


def _relative_slope() -> str:
    """Return SQL for the least-squares slope of spend on window number, divided by mean window spend."""
    centre = (TREND_WINDOWS - 1) / 2
    variance = (TREND_WINDOWS**2 - 1) / 12
    covariance = f"spent_times_window - {centre}D * spent_in_windows"
    return f"{ratio(covariance, 'spent_in_windows')} / {variance}D"


# Use integer arithmetic so that equal gaps give a standard deviation of exactly 0.
_GAP_STDDEV = (
    f"sqrt({ratio('gaps * gap_squares - gap_sum * gap_sum', 'gaps * (gaps - 1)')})"
)

ORDER_FEATURES = {
    "recency_days": "youngest_order",
    "tenure_days": "oldest_order",
    "frequency_total": "orders",
    "frequency_365d": "orders_365d",
    "frequency_90d": "orders_90d",
    "aov_365d": ratio("ordered_365d", "1000 * valued_orders_365d"),
    "median_order_value": mills_to_pounds("middle_order[cutoff_no]"),
    "avg_products_per_order": ratio("products_ordered", "orders"),
    "median_units_per_order": "middle_order_units[cutoff_no]",
    "morning_order_share": ratio("morning_orders", "orders"),
    "q4_spend_share": ratio("ordered_in_q4", "ordered"),
}
SPEND_FEATURES = {
    "gross_spend_total": _spend_in_pounds("spent"),
    "gross_spend_365d": _spend_in_pounds("spent_365d"),
    "gross_spend_90d": _spend_in_pounds("spent_90d"),
    "median_line_quantity": "middle_line_units[cutoff_no]",
    "avg_unit_price_paid": ratio("spent", "1000D * units"),
    "distinct_products": "coalesce(products_bought, 0)",
    "cancel_rate": ratio("coalesce(cancel_invoices, 0)", "orders"),
    "cancel_value_share": ratio("cancelled", "spent"),
}
PRODUCT_FEATURES = {
    "price_index": ratio("in_all_groups", "at_typical_prices"),
    "distinct_product_groups": "groups_bought",
    "product_group_entropy": "if(groups_bought = 1, 0D, ln(in_all_groups) - amount_log_amount / in_all_groups)",
    "top_group_share": ratio("in_top_group", "in_all_groups"),
    "christmas_share": ratio("in_festive_group", "in_all_groups"),
    "repeat_sku_share": ratio("sale_lines - first_time_lines", "sale_lines"),
}
RHYTHM_FEATURES = {
    "mean_gap_days": ratio("gap_sum", "gaps"),
    "median_gap_days": "middle_gap",
    "gap_cv": ratio(_GAP_STDDEV, ratio("gap_sum", "gaps")),
    "overdue_ratio": ratio("youngest_order", "middle_gap"),
}
TREND_FEATURES = {
    "spend_trend_90d_log_ratio": f"ln(({_spend_in_pounds('spent_90d')} + 1) / ({_spend_in_pounds('spent_prior_90d')} + 1))",
    "order_trend_90d": "orders_90d - orders_prior_90d",
    "active_windows_12m": "bigint(bit_count(coalesce(busy_windows, 0)))",
    "spend_slope_rel_12m": _relative_slope(),
}
CUSTOMER_FEATURES = (
    ORDER_FEATURES
    | SPEND_FEATURES
    | PRODUCT_FEATURES
    | RHYTHM_FEATURES
    | TREND_FEATURES
)
MODEL_INPUTS = (*CUSTOMER_FEATURES, CALENDAR_FEATURE)


def customer_features(
    history: History,
    cutoffs: Cutoffs,
    feature_names: Iterable[str] = MODEL_INPUTS,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Compute the named features, with one row per cutoff and customer active at that cutoff.

    Only the measures referenced by the requested features are computed.
    """
    all_exprs = CUSTOMER_FEATURES | {
        CALENDAR_FEATURE: cutoffs.lookup(map(schedule.peak_share, cutoffs.days))
    }
    selected_exprs = {name: all_exprs[name] for name in feature_names}
    measures = set(re.findall(r"\w+", " ".join(selected_exprs.values())))
    return active_customer_measures(
        history, cutoffs, measures, schedule.active_days
    ).selectExpr(
        "customer_id",
        f"{cutoffs.date} AS cutoff_date",
        *(f"{sql} AS {name}" for name, sql in selected_exprs.items()),
    )
