"""Purchase labels for active customers over the prediction horizon after each cutoff."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillprint.features.history import Cutoffs, History
from tillprint.functions.expressions import literal, named_exprs
from tillprint.functions.retail import to_mills, mills_to_pounds
from tillprint.settings import Schedule
from tillprint.warehouse.star import select_customer_orders

LABEL = "purchased_in_horizon"
_KEY = ("customer_id", "cutoff_date")


def _expand_to_cutoff_windows(
    daily_df: DataFrame, cutoffs: Cutoffs, min_offset: int, max_offset: int
) -> DataFrame:
    """Explode customer-days by cutoff, keeping rows whose offset ``day_no`` is in the given inclusive range."""
    return (
        daily_df.selectExpr("*", f"explode({literal(cutoffs.days)}) AS cutoff_date")
        .selectExpr("*", "datediff(invoice_date, cutoff_date) AS day_no")
        .filter(f"day_no BETWEEN {min_offset} AND {max_offset}")
    )


def _aggregate_horizon_orders(
    orders_df: DataFrame, repartition: Callable, cutoffs: Cutoffs, schedule: Schedule
) -> DataFrame:
    """Count each active customer's orders within the horizon. ``repartition`` co-locates rows by customer."""
    daily_df = repartition(orders_df.groupBy("customer_id", "invoice_date").count())
    return (
        _expand_to_cutoff_windows(
            daily_df, cutoffs, -schedule.active_days, schedule.horizon_days - 1
        )
        .groupBy(*_KEY)
        .agg(
            *named_exprs(
                was_active="bool_or(day_no < 0)",
                n_future_orders="sum(if(day_no < 0, 0, count))",
            )
        )
        .filter("was_active")
        .selectExpr(*_KEY, f"int(n_future_orders > 0) AS {LABEL}", "n_future_orders")
    )


def compute_binary_labels(
    invoices_df: DataFrame, cutoffs: Cutoffs, schedule: Schedule = Schedule()
) -> DataFrame:
    """Compute the binary label for each active customer and cutoff from invoices alone."""
    outcomes_df = _aggregate_horizon_orders(
        select_customer_orders(invoices_df),
        lambda df: df.repartition("customer_id"),
        cutoffs,
        schedule,
    )
    return outcomes_df.select(*_KEY, LABEL)


def materialize_binary_labels(
    history: History, cutoffs: Cutoffs, schedule: Schedule = Schedule()
) -> DataFrame:
    """Materialize the same labels as :func:`compute_binary_labels` from a history, bucketed by customer."""
    outcome_parts = (
        _aggregate_horizon_orders(orders_df, history.accounts.deal, cutoffs, schedule)
        for orders_df in history.orders
    )
    return history.accounts.keep(part.select(*_KEY, LABEL) for part in outcome_parts)


def purchase_labels(
    history: History, cutoffs: Cutoffs, schedule: Schedule = Schedule()
) -> DataFrame:
    """Materialize each active customer's label, order count and net spend over the horizon, bucketed by customer.

    A label window that extends past the last day of the data is marked incomplete.
    """
    buckets = history.accounts
    label_end_date = f"date_add(cutoff_date, {schedule.horizon_days})"

    def compute_labels(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        future_lines_df = lines_df.filter(
            f"customer_id IS NOT NULL AND invoice_date >= {literal(cutoffs.days[0])}"
        )
        daily_df = future_lines_df.groupBy("customer_id", "invoice_date").agg(
            *named_exprs(amount=f"sum({to_mills('line_amount')})")
        )
        horizon_df = _expand_to_cutoff_windows(
            buckets.deal(daily_df), cutoffs, 0, schedule.horizon_days - 1
        )
        amounts_df = horizon_df.groupBy(*_KEY).agg(*named_exprs(amount="sum(amount)"))
        outcomes_df = _aggregate_horizon_orders(
            orders_df, buckets.deal, cutoffs, schedule
        )
        return buckets.join(
            outcomes_df, amounts_df.hint("merge"), "cutoff_date", "left"
        ).selectExpr(
            *_KEY,
            f"{label_end_date} AS label_end_date",
            LABEL,
            "n_future_orders",
            f"{mills_to_pounds('coalesce(amount, 0)')} AS future_net_spend",
            f"{label_end_date} <= {literal(history.today)} AS label_window_complete",
        )

    return buckets.keep(map(compute_labels, history.orders, history.parts))
