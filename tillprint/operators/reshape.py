"""Reshape DataFrames between wide (one column per measure) and long (one row per measure) formats."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tillprint.functions.expressions import array


def melt(df: DataFrame, measures: Iterable[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``measures`` into rows of ``measure_no`` (the expression's index) and a double ``value``."""
    values_expr = array(f"double({measure})" for measure in measures)
    return df.selectExpr(
        *keep,
        f"posexplode(cast({values_expr} AS array<double>)) AS (measure_no, value)",
    )


def pivot_measure_expr(measure_no: int, value_expr: str) -> str:
    """Return a SQL aggregate that pivots one melted measure back into a column."""
    return f"max(if(measure_no = {measure_no}, {value_expr}, NULL))"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
