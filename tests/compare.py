"""Helpers for comparing Spark results with their reference SQL definitions."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, input_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``input_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return repr(actual) == repr(expected) or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=1e-9
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            is_close(actual[key], expected[key]) for key in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return type(actual) is type(expected) and actual == expected


def _row_sort_key(row: dict) -> tuple:
    exact_values = [
        repr(v) for v in row.values() if not isinstance(v, (float, list, dict))
    ]
    return exact_values, [
        () if math.isnan(v) else (round(v, 6),)
        for v in row.values()
        if isinstance(v, float)
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows, columns and types match, ignoring row order. Floats use a tolerance of 1e-9."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        mismatches = {
            key: (row[key], expected_row[key])
            for key in row
            if not is_close(row[key], expected_row[key])
        }
        assert (
            not mismatches
        ), f"(actual, expected) differ in {mismatches} for row {list(row.values())[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    assert_same_rows(collect_records(df), run_sql(sql, input_dir))
