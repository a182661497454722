"""Incrementally written Parquet tables that use tiered compaction to keep reads cheap.

Batches are compacted into runs according to the base-8 digits of the batch count: every eighth
batch is merged with the previous seven, every 64th also with the previous seven runs of eight, and
so on. Both the number of directories a reader opens and the number of times a row is rewritten
therefore grow logarithmically with the batch count. Each batch writes one directory, overwriting
any superseded run at that path. Readers of the previous batch never need that directory, so
retrying an interrupted batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillprint.runtime import files
from tillprint.runtime.bounded import create_local_df
from tillprint.runtime.scratch import low_footprint_write_conf
from tillprint.sources.store import OutputStore

RUNS_PER_MERGE = 8


def _compacted_run_names(n_batches: int) -> list[str]:
    """Return the runs that hold ``n_batches`` batches, oldest first, named by size and index within the tier."""
    names, run_size = [], 1
    while n_batches:
        n_batches, n_runs = divmod(n_batches, RUNS_PER_MERGE)
        names[:0] = [f"run={run_size}x{index}" for index in range(n_runs)]
        run_size *= RUNS_PER_MERGE
    return names


@dataclass(frozen=True)
class BatchTable:
    """A table written in batches: append-only by default, or upserted by ``key`` if one is set.

    Rows are partitioned by ``partition_by`` and clustered by ``cluster_by``, so filters on these
    columns benefit from partition pruning and data skipping.
    """

    store: OutputStore
    name: str
    schema: str
    key: str | None = None
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    def _read(self, runs: Sequence[str], only: DataFrame | None = None) -> DataFrame:
        spark = self.store.spark
        schema = f"{self.schema}, batch_no bigint"
        base_path = self.store.path(self.name)
        if not runs:
            return create_local_df(spark, [], schema)
        paths = (files.join(base_path, run) for run in runs)
        df = (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .drop("run")
        )
        return df if only is None else df.join(only, self.key, "left_semi")

    def _latest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        latest_batch_expr = f"max(batch_no) OVER (PARTITION BY {self.key}) AS latest"
        return (
            df.selectExpr("*", latest_batch_expr)
            .filter("batch_no = latest")
            .drop("latest")
        )

    def add(self, batch_no: int, df: DataFrame, gather: bool = True) -> DataFrame:
        """Write ``df`` as the next consecutive batch and return its rows read back from storage.

        With ``gather=False``, rows are not rebalanced before writing unless this batch triggers a compaction.
        """
        *retained_runs, target_run = _compacted_run_names(batch_no + 1)
        df = df.selectExpr("*", f"{batch_no}L AS batch_no")
        if runs_to_compact := _compacted_run_names(batch_no)[len(retained_runs) :]:
            df = self._latest(df.unionByName(self._read(runs_to_compact)))
        if layout_columns := [*self.partition_by, *self.cluster_by]:
            df = (
                df.hint("rebalance", *layout_columns)
                if gather or runs_to_compact
                else df
            ).sortWithinPartitions(*layout_columns)
        with low_footprint_write_conf(self.store.spark):
            df.write.mode("overwrite").partitionBy(*self.partition_by).parquet(
                self.store.path(f"{self.name}/{target_run}")
            )
        return (
            self._read([target_run]).filter(f"batch_no = {batch_no}").drop("batch_no")
        )

    def with_batches(self, batch_no: int, only: DataFrame | None = None) -> DataFrame:
        """Return a snapshot as of the given batch, including the ``batch_no`` that wrote each row.

        Only the latest two batches are supported. If ``only`` is given, return just the keys it contains.
        """
        return self._latest(self._read(_compacted_run_names(batch_no + 1), only))

    def as_of(self, batch_no: int, only: DataFrame | None = None) -> DataFrame:
        return self.with_batches(batch_no, only).drop("batch_no")
