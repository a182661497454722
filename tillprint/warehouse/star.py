"""Build the star schema: two fact tables and three dimensions derived from cleaned invoice lines."""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column, DataFrame

from tillprint.functions import dates
from tillprint.functions.expressions import case_when, literal, named_exprs
from tillprint.runtime.bounded import collect_bounded

UNDESCRIBED_GROUP = "unknown"
UNMATCHED_GROUP = "other"

FACT_LINE_COLUMNS = (
    "line_id",
    "invoice_no",
    "customer_id",
    "stock_code",
    "invoice_ts",
    "invoice_date",
    "quantity",
    "unit_price",
    "line_amount",
    "is_cancel",
)


def fact_line(lines: DataFrame) -> DataFrame:
    """Select sale and cancellation lines, omitting text columns stored in the dimensions."""
    return lines.selectExpr(*FACT_LINE_COLUMNS)


def fact_invoice(
    lines: DataFrame, *partition_cols: Column, **extra_aggregates: str
) -> DataFrame:
    """Aggregate lines to one row per invoice, using the earliest line's timestamp.

    If ``lines`` is already partitioned by ``partition_cols``, grouping by them avoids a shuffle.
    These columns must be constant within each invoice.
    """
    return lines.groupBy("invoice_no", *partition_cols).agg(
        *named_exprs(
            customer_id="max(customer_id)",
            invoice_ts="min(invoice_ts)",
            invoice_date="date(min(invoice_ts))",
            is_cancel="bool_or(is_cancel)",
            n_lines="count(*)",
            # A distinct count would shuffle every line along with all the other aggregates.
            n_products="bigint(size(collect_set(stock_code)))",
            total_quantity="sum(quantity)",
            invoice_amount="sum(line_amount)",
            **extra_aggregates,
        )
    )


def select_customer_orders(invoices: DataFrame) -> DataFrame:
    """Return non-cancellation invoices that have a customer ID."""
    return invoices.filter("NOT is_cancel AND customer_id IS NOT NULL")


def product_group(description_col: str, keywords: DataFrame) -> str:
    """Build a SQL expression mapping a description to a product group by whole-word keyword match."""
    rules = sorted(
        (rule.priority, rule.product_group, rule.keyword)
        for rule in collect_bounded(keywords, "product keywords")
    )
    branches = [(f"{description_col} IS NULL", literal(UNDESCRIBED_GROUP))]
    for (_, group), group_rules in groupby(rules, key=lambda rule: rule[:2]):
        alternation = "|".join(re.escape(keyword) for *_, keyword in group_rules)
        pattern = f"(?<![A-Za-z0-9_])(?:{alternation})(?![A-Za-z0-9_])"
        branches.append((f"{description_col} RLIKE {literal(pattern)}", literal(group)))
    return case_when(branches, literal(UNMATCHED_GROUP))


def dim_product(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per product with its most frequent description and derived product group."""
    return (
        lines.groupBy("stock_code", "description")
        .agg(*named_exprs(uses="count(description)"))
        .groupBy("stock_code")
        .agg(
            *named_exprs(
                description="min(struct(-uses, description)).description",
                n_descriptions="count(description)",
            )
        )
        .selectExpr("*", f"{product_group('description', keywords)} AS product_group")
    )


def get_dominant_countries(lines: DataFrame) -> DataFrame:
    """Return each customer's most frequent country by line count, breaking ties by recency, then name."""
    sort_key = "struct(-uses, TIMESTAMP_NTZ '1970-01-01' - last_used, country IS NULL, country)"
    return (
        lines.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "country")
        .agg(*named_exprs(uses="count(*)", last_used="max(invoice_ts)"))
        .groupBy("customer_id")
        .agg(*named_exprs(country=f"min({sort_key}).country", n_countries="count(*)"))
    )


def dim_customer(lines: DataFrame) -> DataFrame:
    """Return one row per customer ID with country, first and last purchase times, and invoice counts."""
    activity = (
        lines.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "invoice_no", "is_cancel")
        .agg(*named_exprs(first_ts="min(invoice_ts)", last_ts="max(invoice_ts)"))
        .groupBy("customer_id")
        .agg(
            *named_exprs(
                first_purchase_ts="min(if(is_cancel, NULL, first_ts))",
                last_purchase_ts="max(if(is_cancel, NULL, last_ts))",
                n_purchase_invoices="count_if(NOT is_cancel)",
                n_cancel_invoices="count_if(is_cancel)",
                has_purchase="bool_or(NOT is_cancel)",
            )
        )
    )
    return get_dominant_countries(lines).join(activity, "customer_id")


def dim_date(lines: DataFrame) -> DataFrame:
    """Return one row per calendar day from the earliest to the latest invoice date, inclusive."""
    iso_dow = dates.iso_weekday("date_key")
    return (
        lines.agg(*named_exprs(days="sequence(min(invoice_date), max(invoice_date))"))
        .selectExpr("explode(days) AS date_key")
        .select(
            "date_key",
            *named_exprs(
                year="year(date_key)",
                quarter="quarter(date_key)",
                month="month(date_key)",
                year_month=dates.year_month("date_key"),
                month_start=dates.month_start("date_key"),
                week_start=dates.week_start("date_key"),
                iso_dow=iso_dow,
                day_name=dates.day_name(iso_dow),
                is_weekend=f"{iso_dow} >= 6",
            ),
        )
    )
