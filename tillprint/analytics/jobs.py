"""Job that runs the analytics queries against the stored warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillprint.analytics import retention, revenue, value
from tillprint.functions.retail import sum_money
from tillprint.runtime.bounded import create_local_df
from tillprint.runtime.parallel import map_concurrently
from tillprint.sources.reports import markdown_report, preview
from tillprint.sources.store import OutputStore

_MAX_REPORT_ROWS = 15


@dataclass(frozen=True)
class AnalyticsQuery:
    """A query function with its input tables, control total column and report sort order."""

    answer: Callable[..., DataFrame]
    reads: Sequence[str]
    control: str
    order: Sequence[str]


ANALYTICS_QUERIES = {
    "top_customers": AnalyticsQuery(
        value.top_customers,
        reads=["fact_line", "dim_customer"],
        control="net_revenue",
        order=["revenue_rank", "customer_id"],
    ),
    "rfm_segments": AnalyticsQuery(
        lambda lines_df: value.rfm_segments(value.rfm_scores(lines_df)),
        reads=["fact_line"],
        control="n_customers",
        order=["pct_revenue DESC", "rfm_segment"],
    ),
    "top_products_by_group": AnalyticsQuery(
        revenue.top_products_by_group,
        reads=["fact_line", "dim_product"],
        control="net_revenue",
        order=["product_group", "revenue_rank"],
    ),
    "monthly_revenue": AnalyticsQuery(
        revenue.monthly_revenue,
        reads=["fact_line"],
        control="net_revenue",
        order=["month"],
    ),
    "weekly_revenue": AnalyticsQuery(
        revenue.weekly_revenue,
        reads=["fact_line"],
        control="net_revenue",
        order=["week_start"],
    ),
    "order_timing": AnalyticsQuery(
        revenue.order_timing,
        reads=["fact_invoice"],
        control="revenue",
        order=["iso_dow", "hour_band"],
    ),
    "repeat_rate": AnalyticsQuery(
        retention.repeat_rate,
        reads=["fact_invoice", "dim_customer"],
        control="new_customers",
        order=["market", "first_quarter"],
    ),
    "lapsed_customers": AnalyticsQuery(
        retention.lapsed_customers,
        reads=["fact_line", "fact_invoice", "dim_customer"],
        control="lifetime_net_revenue",
        order=["status = 'lapsed' DESC", "lifetime_net_revenue DESC", "customer_id"],
    ),
    "customer_spend_trend": AnalyticsQuery(
        value.customer_spend_trend,
        reads=["fact_line"],
        control="net_spend",
        order=["customer_id", "month"],
    ),
    "cohort_retention": AnalyticsQuery(
        retention.cohort_retention,
        reads=["fact_line"],
        control="active_customers",
        order=["cohort_month", "months_since_first"],
    ),
}
TABLES = tuple(f"analytics/{name}" for name in ANALYTICS_QUERIES)


def analytics_report(store: OutputStore) -> DataFrame:
    """Write each query result under ``analytics/`` and report its row count and control total."""
    spark = store.spark
    table_names = sorted(
        {table for query in ANALYTICS_QUERIES.values() for table in query.reads}
    )
    warehouse_dfs = dict(
        zip(table_names, map_concurrently(spark, store.read, table_names))
    )

    def publish_query(name: str) -> tuple[tuple, tuple[str, str]]:
        query = ANALYTICS_QUERIES[name]
        result_df = query.answer(*(warehouse_dfs[table] for table in query.reads))
        stored_df = store.write(f"analytics/{name}", result_df)
        control_total_expr = sum_money(f"coalesce(sum({query.control}), 0)")
        n_rows, total = stored_df.selectExpr("count(*)", control_total_expr).first()
        section = (
            f"{n_rows:,} rows\n\n{preview(stored_df, query.order, _MAX_REPORT_ROWS)}"
        )
        return (name, n_rows, total), (name, section)

    totals, sections = zip(*map_concurrently(spark, publish_query, ANALYTICS_QUERIES))
    store.write_text(
        "reports/analytics.md", markdown_report("Business questions", sections)
    )
    return create_local_df(
        spark, totals, "query_name string, n_rows bigint, control_total decimal(28,3)"
    )
