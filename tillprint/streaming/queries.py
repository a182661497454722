"""Incremental loads of the exports in a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillprint.functions.expressions import literal, named_exprs
from tillprint.runtime.bounded import collect_bounded
from tillprint.runtime.scratch import cleans_up_scratch
from tillprint.sources.store import OutputStore
from tillprint.sources.tables import read_table
from tillprint.streaming.feed import IncrementalPipeline
from tillprint.streaming.summaries import InvoiceFact


@cleans_up_scratch
def incremental_fact_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each export into the invoice fact table in order and return the final table."""
    raw = read_table(spark, folder, "raw_transactions")
    exports = raw.groupBy("source_sheet").agg(*named_exprs(first_row="min(raw_row_id)"))
    store = OutputStore.temporary(spark)
    invoice_fact = InvoiceFact(store)
    pipeline = IncrementalPipeline(store, [invoice_fact])
    for sheet_name, _ in sorted(
        collect_bounded(exports, "exports"), key=lambda export: export.first_row
    ):
        pipeline.load(raw.filter(f"source_sheet = {literal(sheet_name)}"), sheet_name)
    return pipeline.read(invoice_fact).drop("months")
