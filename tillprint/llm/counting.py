"""Counting and matching of high-cardinality keys, with roughly one key per word in the corpus."""

from __future__ import annotations

import ctypes
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillprint.llm.tokens import run_start_mask, iter_text_blocks
from tillprint.operators.blocks import coalesce_batches
from tillprint.runtime.parallel import register_pickle_by_value

POSTINGS_PER_BATCH = 250_000

_HOT_KEY_THRESHOLD = 4
_HOT_KEY_TABLE_SIZE = 1 << 19
_STRIPE_SLOTS = 1 << 14

Batches = Iterator[pa.RecordBatch]


def with_memory_release(
    func: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a task with large buffers to release unused memory to the OS afterwards, since workers are reused."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        # malloc_trim is only available in glibc.
        with suppress(AttributeError):
            ctypes.pythonapi.malloc_trim(0)

    return wrapper


def count_slots(
    texts: DataFrame, extract_slots: Callable[[pa.RecordBatch], tuple], n_slots: int
) -> np.ndarray:
    """Compute totals for ``n_slots`` slots over ``texts``; ``extract_slots(block)`` returns slots and integer increments.

    Each task aggregates locally and shuffles its counts in stripes, which are summed independently.
    Neither task memory nor the size of the result grows with the corpus.
    """

    @with_memory_release
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_slots, np.int64)
        for block in iter_text_blocks(batches):
            np.add.at(counts, *extract_slots(block))
        for start in range(0, n_slots, _STRIPE_SLOTS):
            if (stripe := counts[start : start + _STRIPE_SLOTS]).any():
                yield pa.record_batch({"first": [start], "counts": [stripe.tobytes()]})

    @with_memory_release
    def sum_stripes(stripes: Batches) -> Batches:
        total = 0
        for batch in stripes:
            total += sum(
                np.frombuffer(stripe.as_buffer(), np.int64)
                for stripe in batch["counts"]
            )
        yield pa.record_batch(
            {"first": batch["first"][:1], "counts": [zlib.compress(total, 1)]}
        )

    schema = "first bigint, counts binary"
    totals = np.zeros(n_slots, np.int64)
    for start, stripe in (
        texts.mapInArrow(count_partition, schema)
        .groupBy("first")
        .applyInArrow(sum_stripes, schema)
        .collect()
    ):
        totals[start : start + _STRIPE_SLOTS] = np.frombuffer(
            zlib.decompress(stripe), np.int64
        )
    return totals


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, and each distinct key's start offset and count in that order."""
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return order, run_starts, np.diff(run_starts, append=len(keys))


def _find_hot_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all hot key occurrences, and the same indices without the first for each key."""
    slots = (keys >> 32) & (_HOT_KEY_TABLE_SIZE - 1)
    candidates = np.flatnonzero(np.bincount(slots)[slots] > _HOT_KEY_THRESHOLD)
    order, _, counts = _group_by_key(keys[candidates])
    hot_idx = candidates[order[np.repeat(counts > _HOT_KEY_THRESHOLD, counts)]]
    return hot_idx, hot_idx[~run_start_mask(keys[hot_idx])]


def _pack(records: np.ndarray) -> bytes:
    """Serialise records as byte planes (all first bytes, then all second bytes, etc.) to improve compression."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def _unpack(payloads: list[bytes], dtype: np.dtype) -> np.ndarray:
    planes = np.hstack(
        [
            np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
            for payload in payloads
        ]
    )
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def shared_postings(
    df: DataFrame,
    sort_columns: Sequence[str],
    generate_postings: Callable[[Batches], Batches],
    schema: str,
    expected: int,
    refine: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table] | None = None,
    refined_schema: str | None = None,
) -> DataFrame:
    """Return exactly the rows of ``df.mapInArrow(generate_postings, schema)`` whose ``key`` occurs more than once.

    All columns must be integers, and the key is a 64-bit hash. Nearly all of the ``expected``
    postings have a unique key, so postings are shuffled as one binary payload per key bucket and
    only those with a shared key become rows. A key that is hot within a task is already known to
    be shared: to avoid skew, the task sends one of its postings to the key's bucket and distributes
    the rest round-robin. Partitions are sorted by ``sort_columns``, which must uniquely identify
    rows, so that a retried task assigns the same buckets.

    ``refine`` optionally transforms each bucket's result into rows of ``refined_schema``. It receives
    the postings grouped by key, the count per key, and whether the bucket holds all of each key's postings.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    record_dtype = np.dtype(
        [
            *((field.name, field.type.to_pandas_dtype()) for field in arrow_schema),
            ("is_dealt_out", bool),
        ]
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(3 * n_partitions, expected // POSTINGS_PER_BATCH)

    @with_memory_release
    def pack_buckets(batches: Batches) -> Batches:
        for batch in coalesce_batches(generate_postings(batches), POSTINGS_PER_BATCH):
            keys = batch["key"].to_numpy()
            hot_idx, repeat_idx = _find_hot_keys(keys)
            buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
            buckets[repeat_idx] = (buckets[0] + np.arange(len(repeat_idx))) % n_buckets
            records = np.zeros(len(keys), record_dtype)
            for name in arrow_schema.names:
                records[name] = batch[name].to_numpy()
            records["is_dealt_out"][hot_idx] = True
            bucket_order = np.argsort(buckets, kind="stable")
            run_starts = np.flatnonzero(run_start_mask(buckets[bucket_order]))
            payloads = [
                _pack(records.take(indices))
                for indices in np.split(bucket_order, run_starts[1:])
            ]
            yield pa.record_batch(
                {
                    "bucket": buckets[bucket_order[run_starts]].astype(np.int64),
                    "parcel": payloads,
                }
            )

    @with_memory_release
    def filter_shared_keys(bucket: Batches) -> Batches:
        records = np.concatenate(
            [_unpack(batch["parcel"].to_pylist(), record_dtype) for batch in bucket]
        )
        key_order, run_starts, counts = _group_by_key(records["key"].copy())
        is_complete = ~np.logical_or.reduceat(
            records["is_dealt_out"][key_order], run_starts
        )
        is_shared = (counts > 1) | ~is_complete
        records = records.take(key_order[np.repeat(is_shared, counts)])
        shared = pa.table({name: records[name].copy() for name in arrow_schema.names})
        yield from (
            refine(shared, counts[is_shared], is_complete[is_shared])
            if refine
            else shared
        ).to_batches()

    packed = df.sortWithinPartitions(*sort_columns).mapInArrow(
        pack_buckets, "bucket bigint, parcel binary"
    )
    return packed.groupBy("bucket").applyInArrow(
        filter_shared_keys, refined_schema or schema
    )


register_pickle_by_value(__name__)
