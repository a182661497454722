"""Transaction history and point-in-time cutoffs for computing features and labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillprint.functions.expressions import case_when, literal, named_exprs
from tillprint.operators.buckets import SkewAwareBuckets
from tillprint.operators.joins import split_by_bloom_filter
from tillprint.operators.reshape import union_all
from tillprint.runtime.parallel import run_concurrently, map_concurrently
from tillprint.runtime.scratch import materialize
from tillprint.sources.store import OutputStore
from tillprint.warehouse import staging, star


def _select_orders(invoices_df: DataFrame) -> DataFrame:
    return star.select_customer_orders(invoices_df).selectExpr(
        "customer_id",
        "invoice_date",
        "hour(invoice_ts) AS hour",
        "invoice_amount",
        "total_quantity",
        "n_products",
    )


def _materialize_orders(
    buckets: SkewAwareBuckets, bucketed_df: DataFrame, skewed_parts: Sequence[DataFrame]
) -> list[DataFrame]:
    """Materialize orders, split like the lines. Single-customer invoices are aggregated within their bucket."""
    invoice_customers_df = union_all(
        part.select("customer_id", "invoice_no").distinct()
        for part in [bucketed_df, *skewed_parts]
    )
    maybe_shared_df, single_customer_df = split_by_bloom_filter(
        bucketed_df,
        invoice_customers_df.groupBy("invoice_no").count().filter("count > 1"),
        ["invoice_no"],
    )
    other_orders_df = _select_orders(
        star.fact_invoice(union_all([maybe_shared_df, *skewed_parts]))
    )
    regular_orders_df, *skewed_orders = buckets.divide(
        materialize(other_orders_df) if skewed_parts else other_orders_df
    )
    return [
        buckets.keep(
            [
                _select_orders(
                    star.fact_invoice(
                        single_customer_df, *named_exprs(account="customer_id")
                    )
                ),
                regular_orders_df,
            ]
        ),
        *skewed_orders,
    ]


@dataclass(frozen=True)
class History:
    """The star schema tables used to compute features. Product group features require ``products``.

    Lines are split into ``parts``, with all of a customer's lines in the same part: first the lines
    bucketed by ``accounts``, then those of any skewed keys. ``orders`` is split the same way.
    """

    accounts: SkewAwareBuckets
    parts: Sequence[DataFrame]
    orders: Sequence[DataFrame]
    customers: DataFrame
    products: DataFrame | None
    last_day: dt.date | None

    @classmethod
    def from_raw(
        cls, raw_df: DataFrame, keywords_df: DataFrame | None = None
    ) -> History:
        """Clean the raw lines and aggregate them into orders once; the other tables are evaluated lazily."""
        buckets = SkewAwareBuckets.plan(raw_df, "customer_id", "raw_row_id")
        regular_df, *raw_skewed_parts = buckets.separate(raw_df)
        codebook = (
            staging.build_product_codebook(raw_df, 1 / buckets.n_full)
            if buckets.n_full > 1
            else None
        )
        # Features do not depend on which duplicate came first, so the row id need not be shuffled.
        normalized_df = staging.normalize_lines(regular_df).selectExpr(
            "* EXCEPT (raw_row_id)", "0L AS raw_row_id"
        )
        bucketed_df, skewed_parts = run_concurrently(
            raw_df.sparkSession,
            lambda: buckets.keep(
                [
                    staging.deduplicate_lines(
                        normalized_df, buckets.deal, codebook
                    ).drop("line_id")
                ]
            ),
            lambda: [
                materialize(staging.build_clean_lines(part, codebook).drop("line_id"))
                for part in raw_skewed_parts
            ],
        )
        lines_df = union_all(parts := [bucketed_df, *skewed_parts])
        products_df = (
            None if keywords_df is None else star.dim_product(lines_df, keywords_df)
        )
        order_parts = _materialize_orders(buckets, bucketed_df, skewed_parts)
        customers_df = star.get_dominant_countries(lines_df)
        return cls(
            buckets,
            parts,
            order_parts,
            customers_df,
            products_df,
            lines_df.selectExpr("max(invoice_date)").first()[0],
        )

    @classmethod
    def from_store(cls, store: OutputStore) -> History:
        table_names = (
            "fact_line",
            "fact_invoice",
            "dim_customer",
            "dim_product",
            "dim_date",
        )
        lines_df, invoices_df, *dimensions, calendar_df = map_concurrently(
            store.spark, store.read, table_names
        )
        buckets = SkewAwareBuckets.plan(lines_df, "customer_id", "line_id")

        def split_and_bucket(facts_df: DataFrame) -> list[DataFrame]:
            regular_df, *skewed_parts = buckets.divide(facts_df)
            return [buckets.keep([regular_df]), *skewed_parts]

        parts, order_parts = map_concurrently(
            store.spark,
            split_and_bucket,
            [lines_df.drop("line_id"), _select_orders(invoices_df)],
        )
        return cls(
            buckets,
            parts,
            order_parts,
            *dimensions,
            last_day=calendar_df.selectExpr("max(date_key)").first()[0],
        )

    @property
    def lines(self) -> DataFrame:
        return union_all(self.parts)

    @property
    def today(self) -> dt.date:
        """The day after the last transaction. Arbitrary for an empty history, which never has active customers."""
        return (self.last_day or dt.date(1970, 1, 1)) + dt.timedelta(1)

    def facts_before(self, cutoff: dt.date) -> History:
        """Return a copy with only the facts before ``cutoff``, leaving the dimensions unchanged."""
        before_cutoff = f"invoice_date < {literal(cutoff)}"
        parts, order_parts = (
            [part.filter(before_cutoff) for part in fact_parts]
            for fact_parts in (self.parts, self.orders)
        )
        return replace(self, parts=parts, orders=order_parts)


class Cutoffs:
    """The dates at which customers are observed, indexed chronologically from 0.

    Each fact is tagged with the first cutoff after its date. It is aggregated and shuffled once
    under that tag, and only then replicated to later cutoffs, so a dozen cutoffs shuffle
    little more data than one does.
    """

    def __init__(self, days: Iterable[dt.date]):
        self.days = sorted(set(days))
        if not self.days:
            raise ValueError("At least one cutoff is needed")

    def __len__(self) -> int:
        return len(self.days)

    @property
    def date(self) -> str:
        """The SQL expression for the date of a row's ``cutoff_no``."""
        return self.lookup(self.days)

    @staticmethod
    def lookup(values: Iterable) -> str:
        """Return a SQL expression that indexes ``values`` (one per cutoff) by ``cutoff_no``."""
        return f"{literal(list(values))}[cutoff_no]"

    def known(self, facts_df: DataFrame) -> DataFrame:
        """Filter to facts dated before the last cutoff."""
        return facts_df.filter(f"invoice_date < {literal(self.days[-1])}")

    def tag(self, facts_df: DataFrame) -> DataFrame:
        """Tag each fact with the ``cutoff_no`` of the first cutoff after its date, dropping facts that have none."""
        first_cutoff_no = case_when(
            (
                (f"invoice_date < {literal(day)}", str(i))
                for i, day in enumerate(self.days[:-1])
            ),
            otherwise=str(len(self) - 1),
        )
        return self.known(facts_df).selectExpr("*", f"{first_cutoff_no} AS cutoff_no")

    def repeat(self, tagged_df: DataFrame) -> DataFrame:
        """Explode each tagged row into one row for its own cutoff and one for every later cutoff."""
        if len(self) == 1:
            return tagged_df
        explode_expr = f"explode(sequence(cutoff_no, {len(self) - 1})) AS cutoff_no"
        return tagged_df.selectExpr("* EXCEPT (cutoff_no)", explode_expr)
