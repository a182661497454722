"""Incrementally maintained summary tables. Each batch upserts only the keys it affects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillprint.functions.expressions import is_in, named_exprs
from tillprint.functions.retail import sum_money
from tillprint.operators.joins import (
    join_dimension,
    split_by_bloom_filter,
    drop_existing_rows,
)
from tillprint.operators.reshape import union_all
from tillprint.runtime.bounded import collect_bounded
from tillprint.runtime.scratch import materialize, materialize_with_metrics
from tillprint.sources.store import OutputStore
from tillprint.streaming.feed import MicroBatch
from tillprint.streaming.tables import BatchTable
from tillprint.warehouse.star import fact_invoice


class DailyRevenue:
    """Sales, cancellations and orders per day. A late-arriving line causes its day to be recomputed."""

    SCHEMA = """invoice_date date, n_lines bigint, gross_sales decimal(28,3),
        cancelled_value decimal(28,3), net_revenue decimal(28,3), n_orders bigint"""

    def __init__(self, store: OutputStore):
        self.table = BatchTable(store, "daily_revenue", self.SCHEMA, key="invoice_date")

    def changes(self, batch: MicroBatch) -> DataFrame:
        days = [
            day
            for (day,) in collect_bounded(
                batch.new_lines.selectExpr("invoice_date").distinct(), "days"
            )
        ]
        return (
            batch.lines_in({day.replace(day=1) for day in days})
            .filter(is_in("invoice_date", days))
            .groupBy("invoice_date")
            .agg(
                *named_exprs(
                    n_lines="count(*)",
                    gross_sales=sum_money(
                        "coalesce(sum(if(is_cancel, 0, line_amount)), 0)"
                    ),
                    cancelled_value=sum_money(
                        "coalesce(sum(if(is_cancel, -line_amount, 0)), 0)"
                    ),
                    net_revenue=sum_money("coalesce(sum(line_amount), 0)"),
                    n_orders="count(DISTINCT if(is_cancel, NULL, invoice_no))",
                )
            )
        )


class CustomerActivity:
    """Each customer's first and last purchase, invoice counts and net revenue.

    Historical lines are never re-read. A state table of each customer's known invoices ensures that
    an invoice spanning several batches is counted once. That table is bucketed by invoice number
    prefix (``series``). Invoice numbers are sequential, so a batch reads only the few buckets it touches.
    """

    SCHEMA = """customer_id bigint, first_purchase_ts timestamp_ntz, last_purchase_ts timestamp_ntz,
        n_purchase_invoices bigint, n_cancel_invoices bigint, net_revenue decimal(28,3)"""
    INVOICES = "customer_id bigint, invoice_no string, is_cancel boolean, series int"
    SERIES = "int(pmod(xxhash64(left(invoice_no, length(invoice_no) - 4)), 65536))"

    def __init__(self, store: OutputStore):
        self.table = BatchTable(
            store, "customer_activity", self.SCHEMA, key="customer_id"
        )
        self._invoices = BatchTable(
            store, "customer_invoices", self.INVOICES, cluster_by=["series"]
        )

    def changes(self, batch: MicroBatch) -> DataFrame:
        lines = batch.new_lines.filter("customer_id IS NOT NULL")
        invoices, metrics = materialize_with_metrics(
            lines.selectExpr(
                "customer_id", "invoice_no", "is_cancel", f"{self.SERIES} AS series"
            ).distinct(),
            n="count(*)",
            series="collect_set(series)",
        )
        existing_invoices = self._invoices.as_of(batch.no - 1).filter(
            is_in("series", metrics.series)
        )
        new_invoices = self._invoices.add(
            batch.no,
            drop_existing_rows(
                invoices, metrics.n, existing_invoices, invoices.columns
            ),
        )
        contributions = [
            self.table.as_of(
                batch.no - 1, only=lines.selectExpr("customer_id").distinct()
            ),
            lines.selectExpr(
                "customer_id",
                "if(is_cancel, NULL, invoice_ts) AS first_purchase_ts",
                "if(is_cancel, NULL, invoice_ts) AS last_purchase_ts",
                "line_amount AS net_revenue",
            ),
            new_invoices.selectExpr(
                "customer_id",
                "bigint(NOT is_cancel) AS n_purchase_invoices",
                "bigint(is_cancel) AS n_cancel_invoices",
            ),
        ]
        return (
            union_all(contributions)
            .groupBy("customer_id")
            .agg(
                *named_exprs(
                    first_purchase_ts="min(first_purchase_ts)",
                    last_purchase_ts="max(last_purchase_ts)",
                    n_purchase_invoices="sum(n_purchase_invoices)",
                    n_cancel_invoices="sum(n_cancel_invoices)",
                    net_revenue=sum_money("sum(net_revenue)"),
                )
            )
        )


class InvoiceFact:
    """The invoice fact table, with the first and last load that added a line to each invoice.

    Each invoice stores the ``months`` of its lines, so an update reads only those partitions.
    """

    SCHEMA = """invoice_no string, customer_id bigint, invoice_ts timestamp_ntz, invoice_date date,
        is_cancel boolean, n_lines bigint, n_products bigint, total_quantity bigint,
        invoice_amount decimal(28,3), first_sheet string, last_sheet string, months array<date>"""

    def __init__(self, store: OutputStore):
        self.table = BatchTable(store, "invoice_fact", self.SCHEMA, key="invoice_no")

    def changes(self, batch: MicroBatch) -> DataFrame:
        affected_keys = batch.new_lines.selectExpr("invoice_no").distinct()
        existing_invoices = materialize(
            self.table.as_of(batch.no - 1, only=affected_keys).selectExpr(
                "invoice_no", "months"
            )
        )
        months = collect_bounded(
            existing_invoices.selectExpr("explode(months)").distinct(), "months"
        )
        previous_lines = batch.lines_in([month for (month,) in months]).filter(
            f"batch_no < {batch.no}"
        )
        candidate_lines, _ = split_by_bloom_filter(
            previous_lines, existing_invoices, ["invoice_no"]
        )
        matched_lines = join_dimension(
            candidate_lines,
            existing_invoices.selectExpr("invoice_no"),
            "invoice_no",
            "left_semi",
        )
        return fact_invoice(
            batch.new_lines.selectExpr("*", f"{batch.no}L AS batch_no").unionByName(
                matched_lines
            ),
            first_sheet="min_by(load_name, batch_no)",
            last_sheet="max_by(load_name, batch_no)",
            months="sort_array(collect_set(month))",
        )
