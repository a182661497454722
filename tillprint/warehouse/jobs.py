"""Job that builds and writes the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillprint.operators.buckets import ROWS_PER_BUCKET
from tillprint.runtime.parallel import run_concurrently, map_concurrently
from tillprint.runtime.scratch import materialize
from tillprint.sources.reports import markdown_report, preview
from tillprint.sources.store import OutputStore
from tillprint.warehouse import quality, staging, star
from tillprint.warehouse.invariants import layer_totals, unreconciled_steps

TABLES = (
    "stage_lines",
    "fact_line",
    "fact_invoice",
    "dim_customer",
    "dim_product",
    "dim_date",
)
_MAX_REPORT_ROWS = 40


def write_star_schema(
    store: OutputStore, lines: DataFrame, keywords: DataFrame
) -> dict[str, DataFrame]:
    """Write the fact and dimension tables built from the clean lines and return them by name."""
    builders = {
        "fact_line": lambda: star.fact_line(lines),
        "fact_invoice": lambda: star.fact_invoice(lines),
        "dim_customer": lambda: star.dim_customer(lines),
        "dim_product": lambda: star.dim_product(lines, keywords),
        "dim_date": lambda: star.dim_date(lines),
    }
    # Rebalance small inputs by month to avoid writing many small files.
    should_rebalance = lines.count() <= ROWS_PER_BUCKET

    def write_table(name: str) -> DataFrame:
        return store.write(
            name,
            builders[name](),
            "invoice_date" if name.startswith("fact_") else None,
            should_rebalance,
        )

    return dict(zip(builders, map_concurrently(store.spark, write_table, builders)))


def write_warehouse_tables(
    store: OutputStore, raw: DataFrame, keywords: DataFrame
) -> dict[str, DataFrame]:
    """Write the staging table and the star schema, and return them by name along with the raw table."""
    staged = store.write("stage_lines", staging.stage_lines(raw))
    star_tables = write_star_schema(store, staging.select_clean_lines(staged), keywords)
    return {"raw_transactions": raw, "stage_lines": staged, **star_tables}


def write_quality_report(store: OutputStore, tables: dict[str, DataFrame]) -> None:
    """Write each data-quality result under ``quality/`` and combine them into one Markdown report."""
    staged = tables["stage_lines"]
    lines = tables["fact_line"]
    checks = {
        "dq_source_profile": lambda: quality.source_profile(tables["raw_transactions"]),
        "dq_missing_customer_impact": lambda: quality.missing_customer_impact(staged),
        "dq_invoice_types": lambda: quality.invoice_types(staged),
        "dq_anomaly_counts": lambda: quality.anomaly_counts(staged),
        "dq_duplicates": lambda: quality.duplicates(
            staging.select_duplicate_candidates(staged)
        ),
        "dq_non_product_codes": lambda: quality.non_product_codes(staged),
        "dq_value_distributions": lambda: quality.value_distributions(lines),
        "dq_cleaning_funnel": lambda: quality.cleaning_funnel(staged),
        "dq_customer_overview": lambda: quality.customer_overview(lines),
        "taxonomy_coverage": lambda: quality.taxonomy_coverage(
            lines, tables["dim_product"]
        ),
    }

    def run_check(name: str) -> tuple[str, str]:
        result_df = store.write(f"quality/{name}", checks[name]())
        order_by = ["n_lines DESC"] if "n_lines" in result_df.columns else []
        return name, preview(
            result_df, [*order_by, result_df.columns[0]], _MAX_REPORT_ROWS
        )

    sections = map_concurrently(store.spark, run_check, checks)
    store.write_text(
        "reports/data_quality.md", markdown_report("Data quality", sections)
    )


def build_warehouse(
    store: OutputStore, raw: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Write the warehouse and its quality report, and return each table's row count and net amount.

    Raises without publishing anything if revenue does not reconcile across staging, lines and invoices.
    """
    with store.revising() as staging_store:
        tables = write_warehouse_tables(staging_store, raw, keywords)
        totals, _ = run_concurrently(
            store.spark,
            lambda: materialize(layer_totals(tables)),
            lambda: write_quality_report(staging_store, tables),
        )
        if unreconciled_steps(totals).first().violations:
            raise RuntimeError(
                f"Revenue differs between the layers:\n{preview(totals, ['table_name'], 7)}"
            )
    return totals
