"""Micro-batch ingestion of raw lines: clean, deduplicate against history and update summaries."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillprint.functions import dates
from tillprint.functions.expressions import is_in, literal, named_exprs
from tillprint.operators.buckets import ROWS_PER_BUCKET
from tillprint.operators.joins import drop_existing_rows
from tillprint.runtime.parallel import run_concurrently, map_concurrently
from tillprint.runtime.scratch import materialize_with_metrics, scratch_scope
from tillprint.sources.store import OutputStore
from tillprint.sources.tables import SCHEMAS
from tillprint.streaming.tables import BatchTable
from tillprint.warehouse import staging

_BUSINESS_SCHEMA = """invoice_no string, stock_code string, description string, quantity int,
    invoice_ts timestamp_ntz, unit_price decimal(18,3), customer_id bigint, country string"""
_LINES_SCHEMA = f"""line_id bigint, {_BUSINESS_SCHEMA}, invoice_date date,
    line_amount decimal(18,3), is_cancel boolean, load_name string, month date"""
_QUARANTINE_SCHEMA = f"raw_row_id bigint, source_sheet string, {_BUSINESS_SCHEMA}, exclusion_reason string"


@dataclass(frozen=True)
class MicroBatch:
    """The lines that one batch appended to the clean lines table, which is partitioned by ``month``."""

    no: int
    new_lines: DataFrame
    stored_lines: BatchTable

    def lines_in(self, months: Iterable[dt.date]) -> DataFrame:
        """Return all stored lines for the given months, up to and including this batch."""
        return self.stored_lines.with_batches(self.no).filter(is_in("month", months))


class IncrementalSummary(Protocol):
    """A keyed table that is maintained incrementally from the clean lines."""

    table: BatchTable

    def changes(self, batch: MicroBatch) -> DataFrame:
        """Return the rows to upsert for the keys affected by the batch."""


class IncrementalPipeline:
    """Maintains clean lines, a quarantine table and summaries in one store, committed together per batch.

    Duplicate lines share a timestamp, so each batch is deduplicated against only the month
    partitions it touches. This catches duplicates however late they arrive, without a watermark
    or an unbounded state store.
    """

    def __init__(
        self, store: OutputStore, summaries: Sequence[IncrementalSummary] = ()
    ):
        self._store = store
        self._summaries = summaries
        self._lines = BatchTable(
            store, "clean_lines", _LINES_SCHEMA, partition_by=["month"]
        )
        self._quarantine = BatchTable(store, "quarantine", _QUARANTINE_SCHEMA)

    @property
    def last_batch(self) -> int:
        """The last committed batch number, or -1 if there is none. Later batches are not visible to readers."""
        return (
            bisect_left(
                range(2**31),
                True,
                key=lambda batch_no: not self._store.has(f"applied/{batch_no}"),
            )
            - 1
        )

    def lines(self) -> DataFrame:
        return self._lines.as_of(self.last_batch)

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their exclusion reasons. Redelivered lines appear only once."""
        return self._quarantine.as_of(self.last_batch)

    def read(self, summary: IncrementalSummary) -> DataFrame:
        return summary.table.as_of(self.last_batch)

    def load(self, raw: DataFrame, load_name: str | None = None) -> None:
        """Apply an export as the next batch, skipping lines that are already stored."""
        self._apply(raw, self.last_batch + 1, load_name)

    def follow(
        self, inbox: str, max_files_per_batch: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start a streaming query that ingests Parquet files from ``inbox``, resuming from the checkpoint.

        By default the query stops after processing all available files. Pass a trigger such as
        ``processingTime="5 minutes"`` to keep it running.
        """
        reader = self._store.spark.readStream.schema(SCHEMAS["raw_transactions"])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return (
            reader.parquet(inbox)
            .writeStream.foreachBatch(self._apply_once)
            .option("checkpointLocation", self._store.path("checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _apply_once(self, raw: DataFrame, epoch_id: int) -> None:
        """Apply a micro-batch idempotently, since Spark may replay the last applied one after a restart."""
        # Epoch IDs reset under a new checkpoint, so the load name includes the streaming query ID.
        load_name = f"batch {epoch_id} of stream {self._store.read_json('checkpoint/metadata')['id']}"
        last_batch = self.last_batch
        if (
            last_batch < 0
            or self._store.read_json(f"loads/{last_batch}.json")["name"] != load_name
        ):
            self._apply(raw, last_batch + 1, load_name)

    def _apply(self, raw: DataFrame, batch_no: int, load_name: str | None) -> None:
        store = self._store
        summary_names = sorted(summary.table.name for summary in self._summaries)
        if (
            batch_no
            and (
                previous_names := store.read_json(f"loads/{batch_no - 1}.json")[
                    "summaries"
                ]
            )
            != summary_names
        ):
            raise ValueError(
                f"The feed in {store.root} keeps {previous_names}; with {summary_names} some would miss batches"
            )
        with scratch_scope():
            new_lines, _ = run_concurrently(
                store.spark,
                lambda: self._add_unseen(raw, batch_no, load_name),
                lambda: self._set_aside(raw, batch_no),
            )
            batch = MicroBatch(batch_no, new_lines, self._lines)
            map_concurrently(
                store.spark,
                lambda summary: summary.table.add(batch_no, summary.changes(batch)),
                self._summaries,
            )
        store.write_json(
            f"loads/{batch_no}.json", {"name": load_name, "summaries": summary_names}
        )
        store.write_text(f"applied/{batch_no}/_SUCCESS", "")

    def _add_unseen(
        self, raw: DataFrame, batch_no: int, load_name: str | None
    ) -> DataFrame:
        metadata_columns = named_exprs(
            load_name=f"string({literal(load_name)})",
            month=dates.month_start("invoice_date"),
        )
        clean_lines, metrics = materialize_with_metrics(
            staging.build_clean_lines(raw).select("*", *metadata_columns),
            n="count(*)",
            months="collect_set(month)",
        )
        existing_lines = self._lines.as_of(batch_no - 1).filter(
            is_in("month", metrics.months)
        )
        new_lines = drop_existing_rows(
            clean_lines,
            metrics.n,
            existing_lines,
            staging.BUSINESS_COLUMNS,
            ["invoice_no", "invoice_ts"],
        )
        return self._lines.add(batch_no, new_lines, gather=metrics.n <= ROWS_PER_BUCKET)

    def _set_aside(self, raw: DataFrame, batch_no: int) -> None:
        invalid_lines, metrics = materialize_with_metrics(
            staging.select_invalid_lines(raw),
            n="count(*)",
            first="min(raw_row_id)",
            last="max(raw_row_id)",
        )
        existing_lines = self._quarantine.as_of(batch_no - 1)
        existing_lines = existing_lines.filter(
            f"raw_row_id BETWEEN {literal(metrics.first)} AND {literal(metrics.last)}"
        )
        self._quarantine.add(
            batch_no,
            drop_existing_rows(
                invalid_lines, metrics.n, existing_lines, invalid_lines.columns
            ),
        )
