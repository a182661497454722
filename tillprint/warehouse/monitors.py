"""Single-pass approximate metrics for monthly sales monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillprint.functions import dates
from tillprint.functions.expressions import array, literal, named_exprs, struct
from tillprint.operators.joins import join_dimension
from tillprint.warehouse.quality import LINE_METRICS

OVERALL = "ALL"
# Targets a tenth of the documented rank error, leaving headroom for merging many quantile sketches.
_QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

_MONTH_EXPR = f"{dates.month_start('invoice_date')} AS month"
_PERIOD_EXPR = f"coalesce({dates.year_month('month')}, {literal(OVERALL)}) AS period"


def approx_value_distributions(lines: DataFrame) -> DataFrame:
    """Estimate percentiles of sale lines per month and overall, with a rank error of at most 0.1%."""
    summary_exprs = {
        metric: struct(
            metric=literal(metric),
            min_v=f"double(min({metric}))",
            max_v=f"double(max({metric}))",
            p=f"approx_percentile(double({metric}), array(0.01, 0.5, 0.99), {_QUANTILE_ACCURACY})",
        )
        for metric in LINE_METRICS
    }
    return (
        lines.filter("NOT is_cancel")
        .selectExpr(_MONTH_EXPR, *LINE_METRICS)
        .rollup("month")
        .agg(*named_exprs(n_lines="count(*)", summaries=array(summary_exprs.values())))
        .selectExpr(_PERIOD_EXPR, "n_lines", "inline(summaries)")
        .selectExpr(
            "metric",
            "period",
            "n_lines",
            "min_v",
            "p[0] AS p01",
            "p[1] AS p50",
            "p[2] AS p99",
            "max_v",
        )
    )


def approx_group_reach(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders by product group and month, with totals.

    HyperLogLog sketches are built once at the finest grain and merged to compute the totals.
    """
    sales = lines.filter("NOT is_cancel").selectExpr(
        "stock_code", _MONTH_EXPR, "customer_id", "invoice_no"
    )
    return (
        join_dimension(
            sales, products.selectExpr("stock_code", "product_group"), "stock_code"
        )
        .groupBy("product_group", "month")
        .agg(
            *named_exprs(
                n_lines="count(*)",
                customers=f"hll_sketch_agg(customer_id, {_SKETCH_BITS})",
                orders=f"hll_sketch_agg(xxhash64(invoice_no), {_SKETCH_BITS})",
            )
        )
        .cube("product_group", "month")
        .agg(
            *named_exprs(
                n_lines="sum(n_lines)",
                customers="hll_sketch_estimate(hll_union_agg(customers))",
                n_orders="hll_sketch_estimate(hll_union_agg(orders))",
            )
        )
        .selectExpr(
            f"coalesce(product_group, {literal(OVERALL)}) AS product_group",
            _PERIOD_EXPR,
            "n_lines",
            "customers",
            "n_orders",
        )
    )
