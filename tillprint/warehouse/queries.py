"""Warehouse queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillprint.runtime.scratch import cleans_up_scratch, materialize
from tillprint.sources.store import OutputStore
from tillprint.sources.tables import read_raw, read_table
from tillprint.warehouse import jobs, monitors, staging, star


def load_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean lines without materializing them, for single-pass computations."""
    return staging.build_clean_lines(read_raw(spark, folder))


def materialize_clean_lines(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Materialize the given columns of the clean lines, for multi-pass computations."""
    return materialize(load_clean_lines(spark, folder).selectExpr(*columns))


def load_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_keywords")


def _load_typed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return staging.normalize_lines(read_table(spark, folder, "raw_transactions"))


@cleans_up_scratch
def stage_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw line, typed and flagged with its exclusion reason. No rows are dropped."""
    return staging.stage_lines(read_raw(spark, folder))


@cleans_up_scratch
def fact_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid, deduplicated sale and cancellation lines."""
    return star.fact_line(load_clean_lines(spark, folder))


@cleans_up_scratch
def fact_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the clean lines to one row per invoice."""
    return star.fact_invoice(load_clean_lines(spark, folder))


@cleans_up_scratch
def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with their canonical description and keyword-based product group."""
    return star.dim_product(
        load_clean_lines(spark, folder), load_keywords(spark, folder)
    )


@cleans_up_scratch
def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return identified customers with their dominant country and purchase history."""
    columns = ("customer_id", "country", "invoice_no", "invoice_ts", "is_cancel")
    return star.dim_customer(materialize_clean_lines(spark, folder, *columns))


@cleans_up_scratch
def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return a date dimension that covers the trading period without gaps."""
    return star.dim_date(
        staging.select_valid_lines(read_table(spark, folder, "raw_transactions"))
    )


@cleans_up_scratch
def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write staging, the star schema and the quality report, and return each table's row count and revenue."""
    store = OutputStore.temporary(spark)
    return jobs.build_warehouse(
        store, read_raw(spark, folder), load_keywords(spark, folder)
    )


@cleans_up_scratch
def approx_value_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly percentiles of quantity, price and amount."""
    return monitors.approx_value_distributions(load_clean_lines(spark, folder))


@cleans_up_scratch
def approx_group_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers and orders by product group and month, with totals."""
    columns = ("stock_code", "description", "invoice_no", "invoice_date", "customer_id")
    lines = materialize_clean_lines(spark, folder, *columns, "is_cancel")
    return monitors.approx_group_reach(
        lines, star.dim_product(lines, load_keywords(spark, folder))
    )
