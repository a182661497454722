"""Helpers for inspecting Spark physical plans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def forbid_cross_joins() -> Iterator[None]:
    """Fail any Parquet write or collect whose plan contains a Cartesian product or broadcast nested loop join."""

    def with_plan_check(action, get_df):
        def wrapper(instance, *args, **kwargs):
            plan = get_executed_plan(get_df(instance))
            assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan), plan
            return action(instance, *args, **kwargs)

        return wrapper

    with (
        patch.object(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        ),
        patch.object(
            DataFrame, "collect", with_plan_check(DataFrame.collect, lambda df: df)
        ),
    ):
        yield


@contextmanager
def capture_writes() -> Iterator[list[DataFrame]]:
    """Yield a list that records every DataFrame written as Parquet inside the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs
