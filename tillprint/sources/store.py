"""Directory-backed store for the named tables, reports and exports that jobs share."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillprint.functions import dates
from tillprint.runtime import files
from tillprint.runtime.parallel import map_concurrently
from tillprint.runtime.scratch import (
    low_footprint_write_conf,
    new_scratch_path,
    parquet_writer,
)
from tillprint.sources.tables import MissingInputError

# Use spreadsheet-compatible quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_PLAIN_DOCUMENTS = 10_000
MONTH_PARTITION_COLUMN = "stored_month"
REPLACED_MARKER = "_replaced"


def _write_by_month(df: DataFrame, day: str, gather: bool, path: str) -> None:
    with_month = df.selectExpr(
        "*", f"{dates.month_start(day)} AS {MONTH_PARTITION_COLUMN}"
    )
    parquet_writer(
        with_month.hint("rebalance", MONTH_PARTITION_COLUMN) if gather else with_month
    ).partitionBy(MONTH_PARTITION_COLUMN).parquet(path)
    if not files.list_subfolders(df.sparkSession, path):
        # An empty DataFrame produces no partitions, so write an empty file to preserve the schema.
        df.limit(0).write.mode("append").parquet(path)


class OutputStore:
    """Store of named outputs. Each write overwrites the previous version, so jobs can be rerun.

    Outputs are written to a staging directory and moved into place once complete, so a failed job
    leaves the last good version readable. Previous versions are kept under ``_replaced`` for rollback.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def temporary(cls, spark: SparkSession) -> OutputStore:
        """Create an empty store in the shared checkpoint directory, scoped to the application's lifetime."""
        return cls(spark, new_scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        return files.join(self.root, name)

    def has(self, table: str) -> bool:
        """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
        return files.exists(self.spark, files.join(self.path(table), "_SUCCESS"))

    def read(self, table: str) -> DataFrame:
        if not self.has(table):
            raise MissingInputError(
                f"Table {table} is missing or incomplete in {self.root}: "
                "run the step that writes it first"
            )
        return self.spark.read.parquet(self.path(table)).drop(MONTH_PARTITION_COLUMN)

    @contextmanager
    def revising(self) -> Iterator[OutputStore]:
        """Yield a staging store. Publish all its outputs when the block exits, or none if it raises."""
        version = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        staging_dir = files.ManagedFolder(self.spark, self.path(f"draft-{version}"))
        staging_store = _StagedOutputs(self.spark, staging_dir.path)
        try:
            yield staging_store
            for name in staging_store.names:
                if files.exists(self.spark, self.path(name)):
                    files.move(
                        self.spark,
                        self.path(name),
                        self.path(f"{REPLACED_MARKER}/{version}/{name}"),
                    )
                files.move(self.spark, staging_store.path(name), self.path(name))
        finally:
            staging_dir.discard()

    def _publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        with self.revising() as staging_store:
            staging_store._publish(name, write_fn)

    def write(
        self,
        table: str,
        df: DataFrame,
        by_month_of: str | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back, partitioning by the month of ``by_month_of`` if given.

        With ``gather=False``, rows are not rebalanced by month, which saves a shuffle but produces more files.
        """
        write_partitioned = partial(_write_by_month, df, by_month_of, gather)
        self._publish(
            table, write_partitioned if by_month_of else parquet_writer(df).parquet
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(table))
            .drop(MONTH_PARTITION_COLUMN)
        )

    def write_all(self, builders: Mapping) -> dict[str, DataFrame]:
        """Build and write tables concurrently, given a zero-argument builder for each table name."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, builders[name]()), builders
        )
        return dict(zip(builders, written_dfs))

    def export_csv(self, name: str, df: DataFrame) -> None:
        self._publish(name, df.write.options(**CSV_OPTIONS).csv)

    def export_json(self, name: str, df: DataFrame) -> None:
        """Export as JSON Lines with explicit nulls. Large exports are gzipped, since every record repeats its keys."""
        compression = "gzip" if df.count() > MAX_PLAIN_DOCUMENTS else "none"
        self._publish(
            name, df.write.options(ignoreNullFields=False, compression=compression).json
        )

    def write_text(self, name: str, text: str) -> None:
        self._publish(name, partial(files.write_text, self.spark, text=text))

    def write_json(self, name: str, document) -> None:
        self.write_text(
            name, json.dumps(document, indent=2, default=str, allow_nan=False)
        )

    def read_json(self, name: str):
        if not files.exists(self.spark, self.path(name)):
            raise MissingInputError(f"{name} is missing in {self.root}")
        return json.loads(files.read_text(self.spark, self.path(name)))


class _StagedOutputs(OutputStore):
    """Staging store for unpublished outputs. Each output should be written only once."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.names: list[str] = []

    @contextmanager
    def revising(self) -> Iterator[OutputStore]:
        yield self

    def _publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        with low_footprint_write_conf(self.spark):
            write_fn(self.path(name))
        self.names.append(name)
