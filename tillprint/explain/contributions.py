"""Per-customer score attribution by feature, by feature family and as top drivers.

An *explained* row holds a customer's feature values and contributions as two arrays in catalog
order. All per-customer outputs are derived from those arrays without a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillprint.explain.shapley import base_value, contributions
from tillprint.features.catalog import Catalog
from tillprint.functions.expressions import (
    array,
    literal,
    named_exprs,
    round_float_noise,
    struct,
)
from tillprint.functions.vectors import feature_vector
from tillprint.operators.blocks import matrix_to_arrow
from tillprint.propensity.linear import LinearModel
from tillprint.propensity.trees import TreeEnsemble, to_feature_columns

DIRECTIONS = {"raises": 1, "lowers": -1}


def explain(
    features_df: DataFrame, ensemble: TreeEnsemble, catalog: Catalog
) -> DataFrame:
    """Return one explained row per customer, with the ``log_odds`` predicted directly by the trees."""
    trees = ensemble.trees
    feature_names = catalog.names

    @F.arrow_udf("array<double>")
    def shapley_values(vectors: pa.Array) -> pa.Array:
        return matrix_to_arrow(
            contributions(
                trees, to_feature_columns(vectors, feature_names), len(vectors)
            )
        )

    vector_col = F.expr(feature_vector(feature_names))
    return features_df.select(
        "customer_id",
        vector_col.alias("feature_values"),
        # Mark as nondeterministic so the optimiser does not repeat the expensive UDF call for each reference.
        shapley_values.asNondeterministic()(vector_col).alias("contributions"),
        F.lit(base_value(trees)).alias("base_value"),
        ensemble.log_odds().alias("log_odds"),
    )


def explain_linear(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return one explained row per customer for a logistic regression model.

    Scaled inputs have zero mean on the training set, so each linear term is its feature's Shapley value.
    """
    return features_df.select(
        "customer_id",
        *named_exprs(
            feature_values=feature_vector(model.scaling.names),
            contributions=model.terms(model.scaling.vector),
            base_value=literal(model.intercept),
        ),
        model.log_odds().alias("log_odds"),
    )


def explode_contributions(explained_df: DataFrame) -> DataFrame:
    """Explode to one row per customer and catalog index (``measure_no``)."""
    return explained_df.selectExpr(
        "*", "posexplode(contributions) AS (measure_no, contribution)"
    ).selectExpr(
        "customer_id",
        "measure_no",
        "feature_values[measure_no] AS feature_value",
        "contribution",
        "base_value",
    )


def tree_contributions(explained_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per customer and feature; contributions plus the base value sum to the log-odds."""
    return explode_contributions(explained_df).selectExpr(
        "customer_id",
        catalog.lookup("feature"),
        "feature_value",
        "contribution",
        "base_value",
    )


def customer_drivers(
    explained_df: DataFrame, catalog: Catalog, top_n: int = 3
) -> DataFrame:
    """Return each customer's top positive and top negative behavioural features by contribution."""
    feature_indices = literal([catalog.index(entry) for entry in catalog.behavioural])

    def top_indices_expr(sign: int) -> str:
        sort_key = struct(
            weakness=f"{-sign} * {round_float_noise('contributions[at]')}", at="at"
        )
        candidates = f"filter(transform({feature_indices}, at -> {sort_key}), entry -> entry.weakness < 0)"
        return f"slice(sort_array({candidates}), 1, {top_n}).at"

    direction_structs = (
        struct(direction=literal(name), picks=top_indices_expr(sign))
        for name, sign in DIRECTIONS.items()
    )
    return (
        explained_df.selectExpr("*", f"inline({array(direction_structs)})")
        .selectExpr("*", "posexplode(picks) AS (place, measure_no)")
        .selectExpr(
            "customer_id",
            "direction",
            "place + 1 AS rank",
            *map(catalog.lookup, ("feature", "label", "family")),
            "feature_values[measure_no] AS feature_value",
            "round(contributions[measure_no], 4) AS contribution_logodds",
        )
    )


def driver_families(explained_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Sum each customer's contributions by family, since attribution is split across related features."""
    family_sums = (
        struct(
            family=literal(family),
            contribution_logodds=" + ".join(
                f"contributions[{catalog.names.index(name)}]" for name in members
            ),
        )
        for family, members in catalog.behavioural.families.items()
    )
    return explained_df.selectExpr("customer_id", f"inline({array(family_sums)})")


def select_most_confident(scores_df: DataFrame) -> DataFrame:
    """Select the customer whose score is farthest from 0.5 in each of the top and bottom deciles."""
    sort_key = "struct(-abs(rint(propensity_90d * 10000) - 5000), customer_id)"
    return (
        scores_df.filter("propensity_decile IN (1, 10)")
        .groupBy("propensity_decile")
        .agg(
            F.expr(f"min_by(struct(customer_id, propensity_90d), {sort_key}) AS surest")
        )
        .selectExpr("propensity_decile", "surest.*")
    )
