"""Analytics queries computed from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillprint.analytics import jobs
from tillprint.runtime.scratch import cleans_up_scratch
from tillprint.sources.store import OutputStore
from tillprint.sources.tables import read_raw, read_table
from tillprint.warehouse import staging, star
from tillprint.warehouse.jobs import write_star_schema
from tillprint.warehouse.queries import (
    load_clean_lines,
    materialize_clean_lines,
    load_keywords,
)
from tillprint.warehouse.staging import select_valid_lines

_INVOICE_COLUMNS = (
    "invoice_no",
    "customer_id",
    "stock_code",
    "invoice_ts",
    "invoice_date",
    "quantity",
    "line_amount",
    "is_cancel",
)
_REVENUE_COLUMNS = (
    "customer_id",
    "invoice_no",
    "invoice_date",
    "line_amount",
    "is_cancel",
)


@cleans_up_scratch
def analytics_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the star schema, run all ten analytics queries on it and return their control totals."""
    store = OutputStore.temporary(spark)
    write_star_schema(
        store,
        staging.stored_clean_lines(read_raw(spark, input_dir)),
        load_keywords(spark, input_dir),
    )
    return jobs.analytics_report(store)
