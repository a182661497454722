"""Base measures for the customer features, with one table per type of computation.

Measures are keyed by ``customer_id`` and ``cutoff_no``, and amounts are in mills (thousandths of a
pound). They are computed, stored and joined within the existing customer buckets, so the lines are
not reshuffled. Lines of a skewed customer too large for a bucket are first reduced by partial
aggregation to a grain of bounded cardinality: days, product groups or value ranges. A customer with
a third of all lines therefore puts no more load on its task than any other frequent buyer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Set
from itertools import chain

from pyspark.sql import DataFrame

from tillprint.features.history import Cutoffs, History
from tillprint.functions.expressions import array, literal, named_exprs, struct
from tillprint.functions.retail import to_mills
from tillprint.operators.buckets import SkewAwareBuckets
from tillprint.operators.joins import split_broadcast_join
from tillprint.operators.quantiles import running_medians
from tillprint.operators.reshape import union_all
from tillprint.runtime.parallel import run_concurrently, map_concurrently
from tillprint.runtime.scratch import materialize

KEY = ["customer_id", "cutoff_no"]
FESTIVE_GROUP = "seasonal_christmas"
TREND_WINDOWS = 12
_WINDOW_DAYS = 30
_TREND_DAYS = TREND_WINDOWS * _WINDOW_DAYS
# Windows are indexed from 0, oldest first.
_WINDOW_NO = f"({TREND_WINDOWS - 1} - int((age - 1) div {_WINDOW_DAYS}))"


def _sum_in_age_range(amount: str, min_age: int, max_age: int) -> str:
    return f"sum(if(age BETWEEN {min_age} AND {max_age}, {amount}, 0))"


# Aggregates over a customer's order dates; ``gap`` is the number of days since the previous one.
ORDER_TOTALS = {
    "youngest_order": "min(age)",
    "oldest_order": "max(age)",
    "orders": "sum(n)",
    "orders_365d": _sum_in_age_range("n", 1, 365),
    "orders_90d": _sum_in_age_range("n", 1, 90),
    "orders_prior_90d": _sum_in_age_range("n", 91, 180),
    "valued_orders_365d": _sum_in_age_range("n_valued", 1, 365),
    "ordered": "sum(amount)",
    "ordered_365d": _sum_in_age_range("amount", 1, 365),
    "ordered_in_q4": "sum(if(month(invoice_date) >= 10, amount, 0))",
    "products_ordered": "sum(products)",
    "morning_orders": "sum(mornings)",
    "gaps": "count(gap)",
    "gap_sum": "sum(gap)",
    "gap_squares": "sum(gap * gap)",
    "middle_gap": "avg(if(is_middle_gap, gap, NULL))",
}

# Aggregates over a customer's additive entries (see ``_build_additive_entries``).
SPEND_TOTALS = {
    "spent": "sum(spent)",
    "spent_365d": _sum_in_age_range("spent", 1, 365),
    "spent_90d": _sum_in_age_range("spent", 1, 90),
    "spent_prior_90d": _sum_in_age_range("spent", 91, 180),
    "spent_in_windows": _sum_in_age_range("spent", 1, _TREND_DAYS),
    "spent_times_window": _sum_in_age_range(f"spent * {_WINDOW_NO}", 1, _TREND_DAYS),
    "busy_windows": f"bit_or(if(age <= {_TREND_DAYS} AND spent > 0, 1 << {_WINDOW_NO}, 0))",
    "units": "sum(units)",
    "sale_lines": "sum(sale_lines)",
    "cancelled": "sum(cancelled)",
    "cancel_invoices": "sum(cancel_invoices)",
    "products_bought": "sum(products_bought)",
    "first_time_lines": "sum(first_time_lines)",
}

# Aggregates over the product groups that a customer has bought from.
PRODUCT_MIX = {
    "groups_bought": "count(*)",
    "in_all_groups": "sum(total.amount)",
    "in_top_group": "max(total.amount)",
    "in_festive_group": f"sum(if(product_group = {literal(FESTIVE_GROUP)}, total.amount, 0))",
    "amount_log_amount": "sum(total.amount * ln(total.amount))",
    "at_typical_prices": "sum(total.worth)",
}

# Exact medians over a customer's orders and sale lines, each returned as an array indexed by cutoff.
ORDER_MEDIANS = {"middle_order": "amount", "middle_order_units": "total_quantity"}
LINE_MEDIANS = {"middle_line_units": "quantity"}


def _select_measures(
    measures: Mapping[str, str], requested: Set[str]
) -> dict[str, str]:
    return {name: sql for name, sql in measures.items() if name in requested}


def _filter_identified_customers(lines: DataFrame) -> DataFrame:
    return lines.filter("customer_id IS NOT NULL")


def _exclude_cancellations(lines: DataFrame) -> DataFrame:
    return lines.filter("NOT is_cancel")


def _expand_with_age(daily_df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Explode each customer-day into one row per later cutoff, adding its ``age`` in days at that cutoff."""
    return cutoffs.repeat(cutoffs.tag(daily_df)).selectExpr(
        "*", f"datediff({cutoffs.date}, invoice_date) AS age"
    )


def order_totals(
    orders_df: DataFrame, cutoffs: Cutoffs, requested: Set[str]
) -> DataFrame:
    """Compute the requested ``ORDER_TOTALS``."""
    previous_order_date = (
        "lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)"
    )
    daily_df = (
        orders_df.groupBy("customer_id", "invoice_date")
        .agg(
            *named_exprs(
                n="count(*)",
                products="sum(n_products)",
                mornings="count_if(is_morning)",
            ),
            *named_exprs(n_valued="count(amount)", amount="sum(amount)"),
        )
        .selectExpr(
            "*", f"bigint(datediff(invoice_date, {previous_order_date})) AS gap"
        )
    )
    gap_window = f"PARTITION BY {', '.join(KEY)} ORDER BY gap NULLS LAST"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    median_rank_distance = f"abs(2 * row_number() OVER ({gap_window}) - 1 - count(gap) OVER ({gap_window} {unbounded_frame}))"
    return (
        _expand_with_age(daily_df, cutoffs)
        .selectExpr("*", f"{median_rank_distance} <= 1 AS is_middle_gap")
        .groupBy(*KEY)
        .agg(*named_exprs(**_select_measures(ORDER_TOTALS, requested)))
    )


def _build_additive_entries(lines: DataFrame, requested: Set[str]) -> list[DataFrame]:
    """Build DataFrames of dated, additive entries, with the line amounts first.

    Distinct counts become additive too: each product or cancellation invoice is recorded once,
    on the date of its first occurrence.
    """
    amount = to_mills("line_amount")
    entry_dfs = [
        lines.selectExpr(
            "customer_id",
            "invoice_date",
            f"if(is_cancel, 0, {amount}) AS spent",
            f"if(is_cancel, -{amount}, 0) AS cancelled",
            "if(is_cancel, 0, quantity) AS units",
            "int(NOT is_cancel) AS sale_lines",
        )
    ]
    if "cancel_invoices" in requested:
        entry_dfs.append(
            lines.filter("is_cancel")
            .groupBy("customer_id", "invoice_no")
            .agg(*named_exprs(invoice_date="min(invoice_date)", cancel_invoices="1"))
            .drop("invoice_no")
        )
    if requested & {"products_bought", "first_time_lines"}:
        entry_dfs.append(
            _exclude_cancellations(lines)
            .groupBy("customer_id", "stock_code", "invoice_ts")
            .agg(*named_exprs(n="count(*)"))
            .groupBy("customer_id", "stock_code")
            .agg(
                *named_exprs(
                    invoice_date="date(min(invoice_ts))",
                    first_time_lines="min_by(n, invoice_ts)",
                )
            )
            .selectExpr("* EXCEPT (stock_code)", "1 AS products_bought")
        )
    return entry_dfs


def spend_totals(
    lines: DataFrame, buckets: SkewAwareBuckets, cutoffs: Cutoffs, requested: Set[str]
) -> DataFrame:
    """Compute the requested ``SPEND_TOTALS``, pre-aggregating by day when there are multiple cutoffs.

    Each DataFrame of entries is aggregated separately: a union would lose bucketing and force a shuffle.
    """
    daily_key = ["customer_id", "invoice_date"]

    def aggregate_entries(entries_df: DataFrame, measure_names: Set[str]) -> DataFrame:
        if len(cutoffs) > 1:
            sum_exprs = {
                name: f"sum({name})"
                for name in entries_df.columns
                if name not in daily_key
            }
            entries_df = buckets.deal(
                entries_df.groupBy(*daily_key).agg(*named_exprs(**sum_exprs))
            )
        return (
            _expand_with_age(entries_df, cutoffs)
            .groupBy(*KEY)
            .agg(*named_exprs(**_select_measures(SPEND_TOTALS, measure_names)))
        )

    amounts_df, *first_seen_dfs = _build_additive_entries(
        _filter_identified_customers(cutoffs.known(lines)), requested
    )
    totals_df = aggregate_entries(
        amounts_df,
        {"sale_lines", *requested}.difference(
            *(entries_df.columns for entries_df in first_seen_dfs)
        ),
    )
    for entries_df in first_seen_dfs:
        totals_df = buckets.join(
            totals_df,
            aggregate_entries(entries_df, set(entries_df.columns)).hint("merge"),
            "cutoff_no",
            "left",
        )
    return totals_df.select(*KEY, *_select_measures(SPEND_TOTALS, requested))


def medians_by_cutoff(
    facts_df: DataFrame, key: str, cutoffs: Cutoffs, measures: Mapping[str, str]
) -> DataFrame:
    """Compute, per key and measure, an array of exact medians over the facts before each cutoff."""
    return running_medians(
        cutoffs.tag(facts_df), key, measures, "cutoff_no", len(cutoffs)
    )


def _customer_medians(
    parts: Iterable[DataFrame], cutoffs: Cutoffs, measures: Mapping[str, str]
) -> DataFrame:
    def compute_medians(facts_df: DataFrame) -> DataFrame:
        return medians_by_cutoff(facts_df, "customer_id", cutoffs, measures)

    parts = list(parts)
    return union_all(map_concurrently(parts[0].sparkSession, compute_medians, parts))


def product_mix(
    history: History, cutoffs: Cutoffs, requested: Set[str]
) -> list[DataFrame]:
    """Compute the requested ``PRODUCT_MIX`` measures for each of ``history.parts``."""
    buckets = history.accounts
    group_cols = ["customer_id", "product_group"]
    cutoff_indices = range(len(cutoffs))
    needs_prices = "at_typical_prices" in requested
    products_df = history.products.selectExpr("stock_code", "product_group")
    if needs_prices:
        price_measures = {"typical_prices": to_mills("unit_price")}
        products_df = products_df.join(
            medians_by_cutoff(
                _exclude_cancellations(history.lines),
                "stock_code",
                cutoffs,
                price_measures,
            ),
            "stock_code",
        )
    if len(history.parts) > 1:
        products_df = materialize(products_df)

    def build_totals_expr(cutoff_no: int) -> str:
        median_price_total = (
            f"sum(if(cutoff_no <= {cutoff_no}, quantity * typical_prices[{cutoff_no}], 0))"
            if needs_prices
            else "double(NULL)"
        )
        return struct(
            amount=f"sum(if(cutoff_no <= {cutoff_no}, amount, NULL))",
            worth=median_price_total,
        )

    def build_merge_expr(cutoff_no: int) -> str:
        return struct(
            amount=f"sum(totals[{cutoff_no}].amount)",
            worth=f"sum(totals[{cutoff_no}].worth)",
        )

    def compute_mix(lines: DataFrame, repartition: Callable | None = None) -> DataFrame:
        sales_df = cutoffs.tag(
            _exclude_cancellations(_filter_identified_customers(lines))
        ).selectExpr(
            *KEY,
            "stock_code",
            "invoice_no",
            "invoice_ts",
            "quantity",
            f"{to_mills('line_amount')} AS amount",
        )
        totals_df, *other_totals = (
            part.groupBy(*group_cols).agg(
                *named_exprs(
                    first_no="min(cutoff_no)",
                    totals=array(map(build_totals_expr, cutoff_indices)),
                )
            )
            for part in split_broadcast_join(
                sales_df, products_df, "stock_code", repartition
            )
        )
        if other_totals:
            # A plain union would lose bucketing and force a shuffle.
            combined_df = buckets.keep(map(buckets.deal, [totals_df, *other_totals]))
            totals_df = combined_df.groupBy(*group_cols).agg(
                *named_exprs(
                    first_no="min(first_no)",
                    totals=array(map(build_merge_expr, cutoff_indices)),
                )
            )
        return (
            buckets.deal(totals_df)
            # Sort the groups so that the floating-point sum of logarithms is deterministic.
            .sortWithinPartitions("customer_id", "product_group")
            .selectExpr(
                "customer_id",
                "product_group",
                "first_no",
                "posexplode(totals) AS (cutoff_no, total)",
            )
            .filter("cutoff_no >= first_no")
            .groupBy(*KEY)
            .agg(*named_exprs(**_select_measures(PRODUCT_MIX, requested)))
        )

    bucketed_df, *skewed_parts = history.parts
    return [
        compute_mix(bucketed_df, history.accounts.deal),
        *map(compute_mix, skewed_parts),
    ]


def _compute_order_measures(
    history: History, cutoffs: Cutoffs, requested: Set[str], active_days: int
) -> list[DataFrame]:
    """Compute order totals for active customers and, if requested, the order medians."""
    derived_cols = named_exprs(
        is_morning="hour < 12", amount=to_mills("invoice_amount")
    )
    parts = [
        cutoffs.known(orders_df).select("*", *derived_cols)
        for orders_df in history.orders
    ]
    median_measures = _select_measures(ORDER_MEDIANS, requested)

    def materialize_active_totals() -> DataFrame:
        all_totals = (
            order_totals(part, cutoffs, requested | {"youngest_order"})
            for part in parts
        )
        return history.accounts.keep(
            part.filter(f"youngest_order <= {active_days}") for part in all_totals
        )

    if not median_measures:
        return [materialize_active_totals()]
    return run_concurrently(
        parts[0].sparkSession,
        materialize_active_totals,
        lambda: _customer_medians(parts, cutoffs, median_measures),
    )


def active_customer_measures(
    history: History, cutoffs: Cutoffs, requested: Set[str], active_days: int
) -> DataFrame:
    """Compute the requested measures for customers with an order in the ``active_days`` before a cutoff.

    Only the tables needed for those measures are computed, and their jobs run concurrently.
    """
    buckets, parts = history.accounts, history.parts
    jobs = [lambda: _compute_order_measures(history, cutoffs, requested, active_days)]
    if requested & PRODUCT_MIX.keys():
        if history.products is None:
            raise ValueError("Product features need a history with product groups")
        jobs.append(lambda: [buckets.keep(product_mix(history, cutoffs, requested))])
    if requested & SPEND_TOTALS.keys():
        jobs.append(
            lambda: [
                buckets.keep(
                    spend_totals(lines, buckets, cutoffs, requested) for lines in parts
                )
            ]
        )
    if requested & LINE_MEDIANS.keys():
        jobs.append(
            lambda: [
                _customer_medians(
                    map(
                        _exclude_cancellations, map(_filter_identified_customers, parts)
                    ),
                    cutoffs,
                    LINE_MEDIANS,
                )
            ]
        )
    result_df, *measure_dfs = chain.from_iterable(
        run_concurrently(parts[0].sparkSession, *jobs)
    )
    for measure_df in measure_dfs:
        if "cutoff_no" in measure_df.columns:
            result_df = buckets.join(result_df, measure_df, "cutoff_no", "left")
        else:
            result_df = result_df.join(measure_df, "customer_id", "left")
    return result_df
