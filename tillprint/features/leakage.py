"""Data leakage audit that checks whether features depend on data from their cutoff onwards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillprint.features.customer import customer_features
from tillprint.features.history import Cutoffs, History
from tillprint.functions.expressions import array, literal, named_exprs
from tillprint.operators.reshape import union_all
from tillprint.runtime.parallel import run_concurrently

TOLERANCE = 1e-6


def leakage_audit(
    raw_df: DataFrame, keywords_df: DataFrame, features: Sequence[str], cutoff: dt.date
) -> DataFrame:
    """Count, per feature, the customers whose value changes when data on or after the cutoff is removed.

    Removing later facts must not change any value. Removing later raw lines may: an invoice can
    span the cutoff, and later descriptions can move a product to another group.
    """
    spark = raw_df.sparkSession

    def materialize_features(history: History, output_col: str) -> DataFrame:
        feature_array = array(f"double({feature})" for feature in features)
        features_df = customer_features(history, Cutoffs([cutoff]), features)
        return history.accounts.keep([features_df]).selectExpr(
            "customer_id", f"{feature_array} AS {output_col}"
        )

    def compute_with_full_dimensions() -> list[DataFrame]:
        history = History.from_raw(raw_df, keywords_df)
        return run_concurrently(
            spark,
            lambda: materialize_features(history, "baseline"),
            lambda: materialize_features(history.facts_before(cutoff), "facts_cut"),
        )

    def compute_from_truncated_raw() -> DataFrame:
        truncated_df = raw_df.filter(
            f"invoice_date < TIMESTAMP_NTZ '{cutoff.isoformat()}'"
        )
        return materialize_features(
            History.from_raw(truncated_df, keywords_df), "raw_cut"
        )

    def count_changed(variant: str) -> str:
        baseline_value = "baseline[measure_no]"
        variant_value = f"{variant}[measure_no]"
        return f"""count_if(cut = {literal(variant)} AND ((baseline IS NULL) != ({variant} IS NULL)
                            OR ({baseline_value} IS NULL) != ({variant_value} IS NULL)
                            OR abs({baseline_value} - {variant_value}) > {TOLERANCE}))"""

    (baseline_df, facts_cut_df), raw_cut_df = run_concurrently(
        spark, compute_with_full_dimensions, compute_from_truncated_raw
    )
    # Join each variant to the baseline separately, because a full outer join does not preserve bucketing.
    comparisons = (
        baseline_df.join(variant_df, "customer_id", "full").select(
            "*", *named_exprs(cut=literal(variant))
        )
        for variant, variant_df in {
            "facts_cut": facts_cut_df,
            "raw_cut": raw_cut_df,
        }.items()
    )
    # A dummy row of nulls affects no count and ensures every feature is listed even with no customers.
    return (
        union_all([*comparisons, spark.range(0, 1, numPartitions=1)])
        .selectExpr("*", f"posexplode({literal(features)}) AS (measure_no, feature)")
        .groupBy("feature")
        .agg(
            *named_exprs(
                n_customers="count_if(cut = 'facts_cut' AND baseline IS NOT NULL)",
                changed_facts_cut=count_changed("facts_cut"),
                changed_raw_cut=count_changed("raw_cut"),
            )
        )
    )
