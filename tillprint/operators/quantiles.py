"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module first builds
a histogram with logarithmic bins, whose number per group is bounded regardless of the row count.
The counts show which bins contain the target ranks. Such a bin is resolved if all its values are
equal; only the rows of unresolved bins are fetched and ranked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillprint.functions.expressions import array, literal, named_exprs
from tillprint.operators.joins import join_dimension, join_null_safe
from tillprint.operators.ranking import with_running_totals
from tillprint.operators.reshape import melt, pivot_measure_expr
from tillprint.runtime.bounded import broadcast_if_small
from tillprint.runtime.scratch import materialize_with_metrics

# Bins per factor of e. Coarse bins reduce a few large groups to very few rows before the
# shuffle; fine bins resolve the many small groups of customers or products in one pass.
_COARSE_BIN_RESOLUTION = 64
_FINE_BIN_RESOLUTION = 65_536
_LOG_MIN_DOUBLE = -746
MAX_ROWS_RANKED_IN_ONE_TASK = 1_000_000


def _with_log_bins(df: DataFrame, resolution: int) -> DataFrame:
    """Drop null values and add ``band``, a logarithmic bin index that is non-decreasing in ``value``."""
    magnitude = f"floor((ln(abs(value)) - ({_LOG_MIN_DOUBLE})) * {resolution})"
    bin_expr = f"if(value = 0, 0L, bigint(signum(value)) * {magnitude}) AS band"
    return df.filter("value IS NOT NULL").selectExpr("*", bin_expr)


def _bin_count_exprs(group_cols: Sequence[str], count: str) -> tuple[str, str]:
    """Return window expressions for the inclusive cumulative count and the group total, given one row per group and bin."""
    frame = f"PARTITION BY {', '.join(group_cols)} ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        f"sum({count}) OVER ({frame} CURRENT ROW)",
        f"sum({count}) OVER ({frame} UNBOUNDED FOLLOWING)",
    )


def _position(probability: float) -> str:
    return f"({literal(float(probability))} * (total - 1))"


def _interpolated_quantile_expr(probability: float, where: str = "true") -> str:
    """Return the aggregate expression that interpolates a quantile from the output of :func:`_order_statistics`."""
    position = _position(probability)
    lower, upper = (
        f"max(if({where} AND {round_fn}({position}) BETWEEN below AND below + n - 1, value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"max(if({where}, {position} - floor({position}), NULL))"
    return f"({lower} + ({upper} - {lower}) * {fraction})"


def _order_statistics(
    df: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the values adjacent to each quantile position, per group.

    Each output row holds a ``value``, its frequency ``n``, the count of smaller values ``below``,
    and the group's ``total`` count of non-null values.
    """
    binned = _with_log_bins(df.selectExpr(*group_cols, "value"), _COARSE_BIN_RESOLUTION)
    keys = [*group_cols, "band"]
    cumulative, total = _bin_count_exprs(group_cols, "n")
    has_target_rank = " OR ".join(
        f"(below <= ceil({position}) AND floor({position}) < below + n)"
        for position in map(_position, probabilities)
    )
    target_bins, unresolved_metrics = materialize_with_metrics(
        binned.groupBy(*keys)
        .agg(*named_exprs(n="count(*)", low="min(value)", high="max(value)"))
        .selectExpr("*", f"{cumulative} - n AS below", f"{total} AS total")
        .filter(has_target_rank),
        bands="count_if(low < high)",
        largest="max(if(low < high, n, 0))",
    )
    resolved = target_bins.filter("low = high").selectExpr(
        *group_cols, "low AS value", "n", "below", "total"
    )
    if not unresolved_metrics.bands:
        return resolved

    unresolved_bins = target_bins.filter("low < high").selectExpr(
        *keys, "below", "total"
    )
    value_counts = (
        join_null_safe(
            binned, broadcast_if_small(unresolved_bins, unresolved_metrics.bands), keys
        )
        .groupBy(*keys, "below", "total", "value")
        .agg(*named_exprs(n="count(*)"))
    )
    if unresolved_metrics.largest > MAX_ROWS_RANKED_IN_ONE_TASK:
        ranked = with_running_totals(value_counts, ["value"], ["n"], keys)
    else:
        ranked = value_counts.selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY {', '.join(keys)} ORDER BY value) AS n_running",
        )
    refined = ranked.selectExpr(
        *group_cols, "value", "n", "below + n_running - n AS below", "total"
    )
    return resolved.unionByName(refined.filter(has_target_rank))


def quantiles(
    df: DataFrame, group_cols: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return ``n_values`` and the named quantiles of column ``value`` for each group with a non-null value.

    Quantile q lies at zero-based position q(n-1), interpolated linearly between neighbours.
    """
    quantile_exprs = {
        name: _interpolated_quantile_expr(probability)
        for name, probability in probabilities.items()
    }
    order_stats = _order_statistics(df, group_cols, list(probabilities.values()))
    return order_stats.groupBy(*group_cols).agg(
        *named_exprs(n_values="max(total)", **quantile_exprs)
    )


def lower_quantiles(df: DataFrame, group_cols: Sequence[str], parts: int) -> DataFrame:
    """Return ``quantiles``, the values at positions floor(k(n-1)/parts) for 0 < k < parts, per group with a non-null value."""
    quantile_exprs = (
        f"max(if({k} * (total - 1) div {parts} BETWEEN below AND below + n - 1, value, NULL))"
        for k in range(1, parts)
    )
    order_stats = _order_statistics(
        df, group_cols, [k / parts for k in range(1, parts)]
    )
    return order_stats.groupBy(*group_cols).agg(
        *named_exprs(quantiles=array(quantile_exprs))
    )


def equal_frequency_bin_edges(
    df: DataFrame, group_cols: Sequence[str], n_bins: int
) -> DataFrame:
    """Return ``edges``, the maxima of up to ``n_bins`` roughly equal-frequency bins, per group with a non-null value."""
    cumulative, total = _bin_count_exprs(group_cols, "n")
    return (
        _with_log_bins(df, _COARSE_BIN_RESOLUTION)
        .groupBy(*group_cols, "band")
        .agg(*named_exprs(n="count(*)", high="max(value)"))
        .selectExpr(
            *group_cols,
            "high",
            f"{n_bins} * (2 * {cumulative} - n) div (2 * {total}) AS bin",
        )
        .groupBy(*group_cols, "bin")
        .agg(*named_exprs(edge="max(high)"))
        .groupBy(*group_cols)
        .agg(*named_exprs(edges="sort_array(collect_list(edge))"))
    )


def medians(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Return the median of each measure, in a column of the same name, for each group with a non-null value."""
    median_exprs = {
        name: _interpolated_quantile_expr(0.5, f"measure_no = {i}")
        for i, name in enumerate(measures)
    }
    order_stats = _order_statistics(
        melt(df, measures.values(), group_cols), [*group_cols, "measure_no"], [0.5]
    )
    return order_stats.groupBy(*group_cols).agg(*named_exprs(**median_exprs))


def running_medians(
    df: DataFrame, key: str, measures: Mapping[str, str], period: str, n_periods: int
) -> DataFrame:
    """Return an array of cumulative medians, one per period, for each non-null key and measure.

    Column ``period`` is a zero-based period index. Each bin carries one count per period, so a
    single sort serves all periods without replicating rows.
    """
    melted = melt(df, measures.values(), keep=[key, period])
    group_cols = [key, "measure_no"]
    periods = range(n_periods)
    count_exprs = {f"n_{i}": f"count_if({period} <= {i})" for i in periods}

    def balance_expr(period_idx: int) -> str:
        """Return an expression for the row count up to and including this bin, minus the row count after it."""
        cumulative, total = _bin_count_exprs(group_cols, f"n_{period_idx}")
        return f"2 * {cumulative} - nullif({total}, 0) AS balance_{period_idx}"

    def median_bounds_expr(bound_col: str) -> str:
        return array(
            f"(min(if(balance_{i} >= 0, {bound_col}, NULL)) + min(if(balance_{i} > 0, {bound_col}, NULL))) / 2"
            for i in periods
        )

    pivot_exprs = {
        name: pivot_measure_expr(i, "at_least") for i, name in enumerate(measures)
    }
    median_bounds, metrics = materialize_with_metrics(
        _with_log_bins(melted, _FINE_BIN_RESOLUTION)
        .groupBy(*group_cols, "band")
        .agg(*named_exprs(low="min(value)", high="max(value)", **count_exprs))
        .selectExpr(*group_cols, "low", "high", *map(balance_expr, periods))
        .groupBy(*group_cols)
        .agg(
            *named_exprs(
                at_least=median_bounds_expr("low"), at_most=median_bounds_expr("high")
            )
        )
        .groupBy(key)
        .agg(*named_exprs(**pivot_exprs, is_settled="bool_and(at_least <=> at_most)")),
        unsettled="count_if(NOT is_settled)",
    )
    resolved = median_bounds.filter("is_settled").drop("is_settled")
    if not metrics.unsettled:
        return resolved

    unresolved = join_dimension(
        melted, median_bounds.filter("NOT is_settled").selectExpr(key), key, "left_semi"
    )
    exploded = unresolved.selectExpr(
        *group_cols, "value", f"explode(sequence({period}, {n_periods - 1})) AS up_to"
    )
    array_exprs = {
        name: array(
            pivot_measure_expr(i, f"if(up_to = {end_period}, middle, NULL)")
            for end_period in periods
        )
        for i, name in enumerate(measures)
    }
    return resolved.unionByName(
        quantiles(exploded, [*group_cols, "up_to"], middle=0.5)
        .groupBy(key)
        .agg(*named_exprs(**array_exprs))
    )
