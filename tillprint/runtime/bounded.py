"""Size-checked collect and broadcast helpers. All row transfers to and from the driver go through this module."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECTED_ROWS = 100_000
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 << 20


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame, such as a model table. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} rows of {description}, but there are more"
        )
    return rows


def collect_records(df: DataFrame, description: str) -> list[dict]:
    """Like :func:`collect_bounded`, but return plain dictionaries for JSON serialisation."""
    return [row.asDict(recursive=True) for row in collect_bounded(df, description)]


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` is within the broadcast limit, and a sort-merge join otherwise.

    Spark cannot estimate how many rows an explode produces, so without a hint it might broadcast the other side.
    """
    return df.hint("broadcast" if n_rows <= MAX_BROADCAST_ROWS else "merge")


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Eagerly compute and broadcast the small side of a join, falling back to a shuffle join if it is too large.

    Adaptive query execution would only discover the size after shuffling the other side.
    """
    rows = df.limit(MAX_COLLECTED_ROWS + 1).collect()
    if len(rows) > MAX_COLLECTED_ROWS:
        return df
    return F.broadcast(create_local_df(df.sparkSession, rows, df.schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame that has known size statistics and can be read without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
