"""Materialise intermediate tables in the cluster's shared checkpoint directory.

A result used by several downstream queries is written once as Parquet. Unlike a cache, the table
survives executor loss, truncates the lineage, supports column pruning, and gives the optimiser
accurate size statistics, so a join broadcasts it only if it really is small. Upstream shuffle
files are deleted immediately, and the table itself is deleted once it is no longer referenced.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

from tillprint.functions.expressions import named_exprs
from tillprint.runtime import files

_scratch_folders: dict[str, files.ManagedFolder] = {}
_scratch_folders_lock = threading.Lock()
_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# A line item takes about 12 bytes in Parquet, so Spark's default 128 MB splits would spill in aggregations and sorts.
MAX_SPLIT_BYTES = 32 << 20
_active_writers: Counter[SparkSession] = Counter()
_saved_conf: dict[SparkSession, dict[str, str]] = {}
_writers_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir``. Only local sessions may run without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _create_local_temp_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def _create_local_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory for a local session. It is deleted when the application exits."""
    return files.ManagedFolder(
        spark, files.join(tempfile.gettempdir(), f"tillprint-{uuid.uuid4().hex}")
    ).path


def _get_scratch_folder(spark: SparkSession) -> files.ManagedFolder:
    app_id = spark.sparkContext.applicationId
    with _scratch_folders_lock:
        if app_id not in _scratch_folders:
            path = files.join(
                get_checkpoint_dir(spark), f"tillprint-{uuid.uuid4().hex}"
            )
            _scratch_folders[app_id] = files.ManagedFolder(spark, path)
        return _scratch_folders[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage. Its contents are kept until the application exits."""
    return files.join(_get_scratch_folder(spark).path, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def low_footprint_write_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size to fit task memory, and delete shuffle files when each query ends."""
    with _writers_lock:
        if not _active_writers[spark]:
            original_conf = _saved_conf[spark] = {
                name: spark.conf.get(name)
                for name in (_SHUFFLE_CLEANUP_KEY, _MAX_PARTITION_BYTES_KEY)
            }
            split_bytes = (
                spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                    original_conf[_MAX_PARTITION_BYTES_KEY]
                )
            )
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, min(split_bytes, MAX_SPLIT_BYTES))
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _writers_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                for name, value in _saved_conf.pop(spark).items():
                    spark.conf.set(name, value)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Zstandard Parquet writer. Snappy, the default, barely compresses doubles and dictionary indices."""
    return df.write.option("compression", "zstd")


def _allocate_scratch_table(spark: SparkSession) -> tuple[str, str]:
    folder = _get_scratch_folder(spark)
    table_name = f"table_{uuid.uuid4().hex}"
    if scope := _current_scope.get():
        scope.tables[table_name] = folder
    return table_name, files.join(folder.path, table_name)


def _store(df: DataFrame) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    table_name, path = _allocate_scratch_table(spark)
    with low_footprint_write_conf(spark):
        parquet_writer(df).parquet(path)
    # The alias appears in downstream query plans, which lets a scope detect that the table is still in use.
    return spark.read.schema(df.schema).parquet(path).alias(table_name), path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads from it."""
    return _store(df)[0]


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so that aggregations and joins on it avoid a shuffle.

    Bucketing requires a catalog table. The catalog entry is dropped immediately; the files and the
    returned DataFrame remain valid.
    """
    spark = df.sparkSession
    table_name, path = _allocate_scratch_table(spark)
    with low_footprint_write_conf(spark):
        parquet_writer(df).bucketBy(n_buckets, key).saveAsTable(
            table_name, format="parquet", path=path
        )
    try:
        return spark.table(table_name).alias(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the table's size in bytes."""
    materialized_df, path = _store(df)
    return materialized_df, files.size_in_bytes(df.sparkSession, path)


def materialize_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, but also return the given aggregates computed over the whole table.

    This costs an extra scan of a few columns. An ``Observation`` would avoid the scan, but in Spark 4.1
    it leaves the session unserialisable, which breaks any MLlib models that share the session.
    """
    materialized_df = materialize(df)
    (metrics,) = materialized_df.agg(*named_exprs(**aggregates)).collect()
    return materialized_df, metrics


class ScratchScope:
    """Tracks the scratch tables created by one unit of work."""

    def __init__(self):
        self.tables: dict[str, files.ManagedFolder] = {}

    def keep_only(self, *dfs: DataFrame) -> None:
        """Delete every tracked table that none of ``dfs`` references. In a loop, call this after each iteration."""
        plans = "".join(
            df._jdf.queryExecution().analyzed().toString() for df in dfs if self.tables
        )
        for name in [name for name in self.tables if name not in plans]:
            self.tables.pop(name).discard(name)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the scratch tables created inside the ``with`` block on exit.

    Use this for work that writes out all of its results, such as a pipeline step or a streaming micro-batch.
    """
    scope = ScratchScope()
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        scope.keep_only()


def cleans_up_scratch(func: Callable) -> Callable:
    """Decorate a function to delete its scratch tables, except those referenced by the DataFrame it returns.

    If it returns anything else, such as a fitted model, all of its scratch tables are deleted.
    """

    @wraps(func)
    def wrapper(*args, **kwargs):
        parent_scope = _current_scope.get()
        with scratch_scope() as scope:
            result = func(*args, **kwargs)
            if isinstance(result, DataFrame):
                scope.keep_only(result)
                if parent_scope:
                    parent_scope.tables.update(scope.tables)
                scope.tables.clear()
        return result

    return wrapper


def keep_only(*dfs: DataFrame) -> None:
    """Delete the current scope's tables that none of ``dfs`` references. Use within :func:`cleans_up_scratch`."""
    _current_scope.get().keep_only(*dfs)
