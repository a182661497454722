"""Feature distribution drift relative to the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillprint.features.catalog import Catalog
from tillprint.functions.expressions import (
    array,
    literal,
    named_exprs,
    percent,
    quote_identifier,
    round_float_noise,
)
from tillprint.operators.quantiles import lower_quantiles
from tillprint.operators.reshape import melt
from tillprint.runtime.bounded import materialize_lookup_table

BINS = 10
MIN_BIN_SHARE = 0.0001


def _unpivot_features(df: DataFrame, catalog: Catalog) -> DataFrame:
    melted_df = melt(df, map(quote_identifier, catalog.names), keep=["cutoff_date"])
    return melted_df.selectExpr(
        "cutoff_date", "measure_no", f"{round_float_noise('value')} AS value"
    )


def _bin_counts(
    values_df: DataFrame, edges_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the bin ``counts`` (null bin last) and their total ``n`` for each group and feature."""
    bin_index = " + ".join(f"if(quantiles[{i}] < value, 1, 0)" for i in range(BINS - 1))
    return (
        values_df.join(edges_df, "measure_no", "left")
        .selectExpr(
            *group_cols, "measure_no", f"if(value IS NULL, {BINS}, {bin_index}) AS bin"
        )
        .groupBy(*group_cols, "measure_no")
        .agg(
            *named_exprs(
                n="count(*)",
                counts=array(f"count_if(bin = {i})" for i in range(BINS + 1)),
            )
        )
    )


def feature_drift(
    observed_df: DataFrame, train_df: DataFrame, catalog: Catalog
) -> DataFrame:
    """Compute each feature's population stability index (PSI) and null rate per ``cutoff_date`` in ``observed_df``.

    Bins are the training deciles, plus one bin for nulls. As a rule of thumb, a PSI below 0.1
    means no drift and one above 0.25 means major drift. PSI is null if ``train_df`` is empty.
    """
    train_values_df = _unpivot_features(train_df, catalog)
    edges_df = materialize_lookup_table(
        lower_quantiles(train_values_df, ["measure_no"], BINS)
    )
    baseline_df = _bin_counts(train_values_df, edges_df).selectExpr(
        "measure_no", "n AS train_n", "counts AS train_counts"
    )
    actual, expected = (
        f"greatest({share}, {literal(MIN_BIN_SHARE)})"
        for share in ("own / n", "trained / train_n")
    )
    psi_terms = f"zip_with(counts, train_counts, (own, trained) -> ({actual} - {expected}) * ln({actual} / {expected}))"
    return (
        _bin_counts(_unpivot_features(observed_df, catalog), edges_df, "cutoff_date")
        .join(baseline_df, "measure_no", "left")
        .selectExpr(
            "cutoff_date",
            catalog.lookup("feature"),
            "n AS n_customers",
            f"{percent(f'counts[{BINS}]', 'n')} AS pct_missing",
            f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS psi",
        )
    )
