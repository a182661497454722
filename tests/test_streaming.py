"""Test that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, collect_records
from tests.inputs import make_raw_line, make_raw_df
from tillprint.cli import main
from tillprint.runtime.bounded import create_local_df
from tillprint.streaming import tables
from tillprint.streaming.feed import IncrementalPipeline
from tillprint.streaming.summaries import CustomerActivity, DailyRevenue, InvoiceFact
from tillprint.streaming.tables import BatchTable
from tillprint.warehouse import staging, star

FIRST_BATCH = [
    make_raw_line("1"),
    make_raw_line("1"),
    make_raw_line("2", "2011-06-01 10:00", customer_id=None, description=None),
    make_raw_line("3", price=0.0),
]
SECOND_BATCH = [
    make_raw_line(" 1", description="red kite"),
    make_raw_line("2", "2011-06-01 10:00", customer_id=None, description=""),
    make_raw_line("1", "2010-12-31 08:00", stock_code="10002"),
    make_raw_line("C4", quantity=-1),
    make_raw_line("5", quantity=None),
]


class FailsOnce(DailyRevenue):
    """Simulate a cluster failure by raising once in the second batch, after its lines are written."""

    has_failed = False

    def changes(self, batch):
        if batch.no == 1 and not self.has_failed:
            self.has_failed = True
            raise RuntimeError("stopped on purpose")
        return super().changes(batch)


def test_stream_recovers_from_failure_and_batch_replay(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    daily_revenue = FailsOnce(store)
    customer_activity = CustomerActivity(store)
    pipeline = IncrementalPipeline(store, [daily_revenue, customer_activity])
    make_raw_df(spark, FIRST_BATCH).write.parquet(input_dir)
    pipeline.follow(input_dir).awaitTermination()
    make_raw_df(spark, SECOND_BATCH, 100).write.mode("append").parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        pipeline.follow(input_dir).awaitTermination()
    assert (
        pipeline.lines().count() == 2
        and pipeline.read(customer_activity).first().net_revenue == 3
    )

    pipeline.follow(input_dir).awaitTermination()
    # Deleting the commit log entry makes Spark replay the completed batch.
    for commit_file in Path(store.path("checkpoint/commits")).glob("*1*"):
        commit_file.unlink()
    pipeline.follow(input_dir).awaitTermination()

    expected_df = staging.build_clean_lines(
        make_raw_df(spark, FIRST_BATCH + SECOND_BATCH)
    ).drop("line_id")
    assert_same_rows(
        collect_records(pipeline.lines().select(*expected_df.columns)),
        collect_records(expected_df),
    )
    reasons = sorted(row.exclusion_reason for row in pipeline.quarantine().collect())
    assert reasons == ["missing_quantity", "non_positive_price"]
    assert sorted(pipeline.read(daily_revenue).collect()) == [
        (dt.date(2010, 12, 31), 1, 3, 0, 3, 1),
        (dt.date(2011, 1, 10), 2, 3, Decimal("1.5"), Decimal("1.5"), 1),
        (dt.date(2011, 6, 1), 1, 3, 0, 3, 1),
    ]
    first_ts = dt.datetime(2010, 12, 31, 8)
    last_ts = dt.datetime(2011, 1, 10, 9)
    assert pipeline.read(customer_activity).collect() == [
        (7, first_ts, last_ts, 1, 1, Decimal("4.5"))
    ]


def test_checkpoint_reset_neither_skips_nor_duplicates_lines(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    pipeline = IncrementalPipeline(store)
    make_raw_df(spark, FIRST_BATCH).write.parquet(input_dir)
    pipeline.follow(input_dir).awaitTermination()
    shutil.rmtree(store.path("checkpoint"))
    make_raw_df(spark, SECOND_BATCH, 100).write.mode("append").parquet(input_dir)
    pipeline.follow(input_dir).awaitTermination()
    assert pipeline.lines().count() == 4
    with pytest.raises(ValueError, match="would miss batches"):
        IncrementalPipeline(store, [DailyRevenue(store)]).load(
            make_raw_df(spark, FIRST_BATCH)
        )


def test_follow_command_updates_all_summaries(spark, store, tmp_path):
    make_raw_df(spark, FIRST_BATCH + SECOND_BATCH).write.parquet(
        str(tmp_path / "inbox")
    )
    assert main(["follow", str(tmp_path / "inbox"), "--store", store.root]) == 0
    row_counts = [
        IncrementalPipeline(store).read(summary_cls(store)).count()
        for summary_cls in (DailyRevenue, CustomerActivity, InvoiceFact)
    ]
    assert row_counts == [3, 1, 3]


def test_late_arriving_line_updates_invoice_and_reload_is_idempotent(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "RUNS_PER_MERGE", 2)
    invoice_fact = InvoiceFact(store)
    pipeline = IncrementalPipeline(store, [invoice_fact])
    assert pipeline.read(invoice_fact).isEmpty()
    for load_name, lines in (
        ("spring", FIRST_BATCH),
        ("autumn", SECOND_BATCH[:3]),
        ("spring", FIRST_BATCH),
        ("nothing", []),
    ):
        pipeline.load(make_raw_df(spark, lines), load_name)
    expected_df = star.fact_invoice(
        staging.build_clean_lines(make_raw_df(spark, FIRST_BATCH + SECOND_BATCH[:3]))
    )
    merged_df = pipeline.read(invoice_fact)
    assert_same_rows(
        collect_records(merged_df.select(*expected_df.columns)),
        collect_records(expected_df),
    )
    source_sheets = (
        merged_df.orderBy("invoice_no").select("first_sheet", "last_sheet").collect()
    )
    assert source_sheets == [("spring", "autumn"), ("spring", "spring")]
    assert [row.invoice_no for row in pipeline.quarantine().collect()] == ["3"]


def test_compaction_bounds_input_file_count(spark, store):
    schema = "name string, version int"
    table = BatchTable(store, "versions", schema, key="name")
    expected = {}
    for batch_id in range(40):
        previous_expected = dict(expected)
        changes = {f"key {batch_id % 11}": batch_id}
        table.add(batch_id, create_local_df(spark, changes.items(), schema))
        expected |= changes
        # At most 7 uncompacted batches (one file each) and 5 compacted runs (one file per shuffle partition).
        assert len(table.as_of(batch_id).inputFiles()) <= 7 + 5 * 3
    assert dict(table.as_of(38).collect()) == previous_expected
    table.add(39, create_local_df(spark, changes.items(), schema))
    assert dict(table.as_of(39).collect()) == expected


def test_batch_never_overwrites_runs_of_previous_snapshot():
    for n_batches in range(5000):
        *unchanged_runs, new_run = tables._compacted_run_names(n_batches + 1)
        previous_runs = tables._compacted_run_names(n_batches)
        assert (
            new_run not in previous_runs
            and previous_runs[: len(unchanged_runs)] == unchanged_runs
            and len(previous_runs) <= 28
        )
