"""Matrix statistics of a table, computed per block of rows on the executors and merged by tree aggregation."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from tillprint.operators.sampling import draw_sample
from tillprint.runtime.parallel import register_pickle_by_value
from tillprint.runtime.scratch import cleans_up_scratch, materialize

BLOCK_ROWS = 2048
_ROWS_PER_TASK = 500_000
_WORK_PER_TASK = 4_000_000
_FAN_IN = 32

# Reduces a block to a partial aggregate whose size does not depend on the row count.
Statistic = Callable[[pa.RecordBatch], object]


def arrow_to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, with NaN for null elements."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1 if width is None else width)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def add(left, right):
    """Add two statistics: numbers, arrays, or lists or tuples of them with matching structure."""
    if isinstance(left, (list, tuple)):
        return [add(x, y) for x, y in zip(left, right, strict=True)]
    return left + right


def _merge_statistics(
    statistics: Iterator, merge: Callable
) -> Iterator[pa.RecordBatch]:
    first = next(statistics, None)
    if first is not None:
        serialised = pickle.dumps(reduce(merge, statistics, first))
        yield pa.record_batch({"statistic": pa.array([serialised], pa.binary())})


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, BLOCK_ROWS)
        for batch in batches
        for start in range(0, batch.num_rows, BLOCK_ROWS)
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``n_rows`` rows. Never yields an empty batch."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= n_rows:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that rows with the same key share a batch."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = combined[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield combined.slice(0, last_key_start)
        remainder = combined.slice(last_key_start)
    if remainder is not None:
        yield remainder


def summarise(
    df: DataFrame,
    n_partitions: int,
    cut: Callable,
    statistic: Callable,
    merge: Callable = add,
):
    """Split each partition's batches into blocks with ``cut`` and merge ``statistic(block)`` over all blocks.

    Tree aggregation limits each task, and the driver, to a few dozen partial results.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_statistics(map(statistic, cut(batches)), merge)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = (
            payload.as_py() for batch in batches for payload in batch["statistic"]
        )
        return _merge_statistics(map(pickle.loads, payloads), merge)

    partials = df.mapInArrow(aggregate_partition, "statistic binary")
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        partials = partials.repartition(n_partitions).mapInArrow(
            merge_partials, "statistic binary"
        )
    results = [pickle.loads(row.statistic) for row in partials.collect()]
    return reduce(merge, results) if results else None


def aggregate_cached_blocks(blocks: RDD, statistic: Callable):
    """Sum ``statistic(block)`` over cached blocks, for iterative jobs where per-pass query planning would dominate."""

    def sum_and_compress(statistics: Iterator) -> Iterator[tuple[bytes, int]]:
        if (first := next(statistics, None)) is not None:
            serialised = pickle.dumps(reduce(add, statistics, first))
            yield pa.compress(serialised, "zstd", asbytes=True), len(serialised)

    def decompress(payload: tuple[bytes, int]):
        return pickle.loads(pa.decompress(*payload, "zstd"))

    partials = blocks.mapPartitions(
        lambda partition: sum_and_compress(map(statistic, partition))
    )
    while (n_partitions := partials.getNumPartitions()) > _FAN_IN:
        keyed = partials.mapPartitionsWithIndex(
            lambda i, payloads: ((i // _FAN_IN, payload) for payload in payloads)
        )
        shuffled = (
            keyed.partitionBy(math.ceil(n_partitions / _FAN_IN), int)
            .values()
            .coalesce(math.ceil(n_partitions / _FAN_IN))
        )
        partials = shuffled.mapPartitions(
            lambda payloads: sum_and_compress(map(decompress, payloads))
        )
    return reduce(add, map(decompress, partials.collect()))


def choose_num_partitions(df: DataFrame, n_rows: int) -> int:
    """Return a partition count that uses every core and bounds the number of rows per partition."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / _ROWS_PER_TASK),
    )


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    materialized = materialize(df)
    return materialize(
        materialized.repartition(
            choose_num_partitions(materialized, materialized.count()), key
        )
    )


def aggregate_blocks_by_key(df: DataFrame, n_rows: int, key: str, statistic: Statistic):
    """Sum ``statistic(block)`` over blocks that never split a key. Keys must be numeric and have few rows each."""
    n_partitions = choose_num_partitions(df, n_rows)
    sorted_df = df.repartition(n_partitions, key).sortWithinPartitions(key)
    return summarise(
        sorted_df, n_partitions, partial(rebatch_by_key, key=key), statistic, add
    )


class BlockDataset:
    """Rows materialized in balanced partitions for one or more numeric passes.

    Input that is already evenly partitioned (``is_balanced``) is written once, without a shuffle.
    """

    def __init__(self, df: DataFrame, key: str, is_balanced: bool = False):
        self.rows = (
            materialize(df)
            if is_balanced
            else cleans_up_scratch(_repartition_by_key)(df, key)
        )
        self.n_rows = self.rows.count()
        self.key = key

    def sample(self, size: int, seed: int) -> pa.RecordBatch:
        """Return a deterministic sample of about ``size`` rows, or all rows if there are at most ``size``."""
        return draw_sample(
            self.rows, self.key, f"{size} / {max(self.n_rows, 1)}", size, seed
        )

    def summarise(
        self,
        statistic: Statistic,
        merge: Callable = add,
        work_per_row: int | None = None,
    ):
        """Merge ``statistic(block)`` over all blocks. Return None if there are no rows.

        ``work_per_row``, the number of distances computed per row, caps the task count so cheap passes use fewer tasks.
        """
        n_partitions = choose_num_partitions(self.rows, self.n_rows)
        if work_per_row:
            n_partitions = min(
                n_partitions, 1 + self.n_rows * work_per_row // _WORK_PER_TASK
            )
        return summarise(
            self.rows.coalesce(n_partitions),
            n_partitions,
            _split_into_blocks,
            statistic,
            merge,
        )


register_pickle_by_value(__name__)
