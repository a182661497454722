"""Nested profile documents, and profile lookup by user-entered customer id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillprint.features.catalog import Catalog
from tillprint.functions.expressions import case_when_label, literal, named_exprs
from tillprint.functions.formatting import format_value
from tillprint.functions.parsing import parse_whole_number
from tillprint.operators.joins import join_dimension
from tillprint.profiles.actions import ACTION
from tillprint.profiles.assembly import SCORE_COLUMNS, ranked_reasons_expr
from tillprint.profiles.wording import display_fields_expr
from tillprint.runtime.scratch import materialize

_CADENCE_NOTE_CONDITIONS = {
    "no_rhythm": "median_gap_days IS NULL",
    "no_irregularity": "gap_cv IS NULL",
}


def build_profile_documents(
    profiles_df: DataFrame,
    drivers_df: DataFrame,
    families_df: DataFrame,
    catalog: Catalog,
) -> DataFrame:
    """Build one nested row per customer with attributes, behaviour, timing, model results and explanations."""
    driver_struct = (
        "struct(feature, label, family, feature_value, contribution_logodds)"
    )
    driver_lists_df = drivers_df.groupBy("customer_id").agg(
        *named_exprs(
            raising=ranked_reasons_expr("raises", driver_struct),
            lowering=ranked_reasons_expr("lowers", driver_struct),
        )
    )
    family_entries_expr = (
        "sort_array(collect_list(struct(family, round(contribution_logodds, 3))))"
    )
    family_maps_df = families_df.groupBy("customer_id").agg(
        *named_exprs(families=f"map_from_entries({family_entries_expr})")
    )

    def layer_fields_expr(layer: str) -> str:
        return display_fields_expr(
            Catalog(entry for entry in catalog if entry.profile_layer == layer)
        )

    return (
        profiles_df.join(driver_lists_df, "customer_id", "left")
        .join(family_maps_df, "customer_id", "left")
        .select(
            "customer_id",
            *named_exprs(
                scoring_cutoff="cutoff_date",
                l1_attributes="struct(first_purchase_date, last_purchase_date, tenure_days, market)",
                l2_behaviour=layer_fields_expr("L2"),
                l3_temporal=layer_fields_expr("L3"),
                l4_model=f"struct(segment_id, segment_name, {', '.join(SCORE_COLUMNS)})",
                l5_raising="coalesce(raising, array())",
                l5_lowering="coalesce(lowering, array())",
                l5_families="families",
                action=ACTION,
                n_invoices="frequency_total",
                rhythm_note=case_when_label(_CADENCE_NOTE_CONDITIONS, None),
            ),
        )
    )


def _titled_list_expr(title: str, array_expr: str, line_expr: str) -> str:
    """Return SQL that renders a title followed by one indented line per array element.

    ``line_expr`` can refer to the element as ``entry`` and to its index as ``place``.
    """
    return f"concat({literal(title)}, array_join(transform({array_expr}, (entry, place) -> concat('\\n  ', {line_expr})), ''))"


def render_profile_cards(documents_df: DataFrame, rationale_df: DataFrame) -> DataFrame:
    """Render each document from :func:`build_profile_documents`, with its rationale, as a plain-text card."""
    field_line_expr = "entry.label, ': ', entry.display, coalesce(concat(' (', entry.context, ')'), '')"

    def driver_line_expr(direction: str) -> str:
        contribution_expr = format_value(
            f"l5_{direction}[place].contribution_logodds", "ratio"
        )
        return (
            f"entry.label, ': ', entry.display, ' (', {contribution_expr}, ' log-odds)'"
        )

    line_exprs = (
        "concat('Customer ', customer_id, ' as of ', scoring_cutoff)",
        """concat(l1_attributes.market, ' account, buying from ', l1_attributes.first_purchase_date,
                  ' to ', l1_attributes.last_purchase_date)""",
        "concat('Segment: ', l4_model.segment_name)",
        f"""concat('Chance of a purchase: ', {format_value('l4_model.propensity_90d', 'pct')},
                   ', decile ', l4_model.propensity_decile, ' of 10')""",
        "concat('Suggested action: ', replace(action, '_', ' '))",
        "concat('Why: ', reason)",
        _titled_list_expr("Buying behaviour", "l2_behaviour", field_line_expr),
        _titled_list_expr("Timing and trends", "l3_temporal", field_line_expr),
        _titled_list_expr(
            "Goes with a higher score", "raising", driver_line_expr("raising")
        ),
        _titled_list_expr(
            "Goes with a lower score", "lowering", driver_line_expr("lowering")
        ),
        _titled_list_expr(
            "How far to trust this",
            "concat(array(basis, score_note, flag_note, caveat), data_notes)",
            "entry",
        ),
    )
    joined_df = documents_df.join(rationale_df.drop("action"), "customer_id")
    return joined_df.selectExpr(
        "customer_id", f"concat_ws('\\n', {', '.join(line_exprs)}) AS card"
    )


def not_found_message(profiles_df: DataFrame) -> str:
    """Return the message for an unknown customer id, including which customers the profiles cover."""
    n_customers, cutoff = profiles_df.selectExpr("count(*)", "max(cutoff_date)").first()
    coverage_note = (
        f" Profiles cover the {n_customers} customers who were active on {cutoff}."
        if n_customers
        else ""
    )
    return f"No active customer has this id.{coverage_note}"


def lookup_profiles(requests_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Deduplicate the requests and return a profile summary or a not-found message for each."""
    summary_cols = ("segment_name", "propensity_90d", "propensity_decile")
    summaries_df = materialize(
        profiles_df.selectExpr(
            "customer_id", "cutoff_date", *summary_cols, f"{ACTION} AS action"
        )
    )
    parsed_requests_df = (
        requests_df.selectExpr("request_id", "customer_key")
        .distinct()
        .selectExpr("*", f"{parse_whole_number('customer_key')} AS customer_id")
    )
    return join_dimension(
        parsed_requests_df, summaries_df, "customer_id", "left"
    ).selectExpr(
        "request_id",
        "customer_key",
        "action IS NOT NULL AS found",
        "if(action IS NULL, NULL, customer_id) AS customer_id",
        *summary_cols,
        "action",
        f"if(action IS NULL, {literal(not_found_message(summaries_df))}, NULL) AS message",
    )
