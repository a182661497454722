"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument for ``select`` or ``agg``, e.g. ``named_exprs(n="count(*)")``."""
    return [
        F.expr(f"({sql}) AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]


def quote_identifier(name: str) -> str:
    """Quote and escape an arbitrary column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """Convert a Python value to an exact SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    return array(map(literal, value))


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def struct(**fields: str) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def is_in(column: str, values: Iterable) -> str:
    """Build an ``IN`` predicate over literals, which allows predicate pushdown and partition pruning."""
    in_list = ", ".join(map(literal, values))
    return f"({column} IN ({in_list}))" if in_list else "false"


def case_when(rules: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from ``(condition, result)`` rules; the first match applies."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in rules
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def case_when_label(rules: dict[str, str], otherwise: str | None) -> str:
    """Build a ``CASE`` expression that returns the first label whose condition is true."""
    branches = ((condition, literal(label)) for label, condition in rules.items())
    return case_when(branches, literal(otherwise))


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def percent(numerator: str, denominator: str) -> str:
    return ratio(f"100 * double({numerator})", denominator)


def percent_of_total(column: str, *partition_cols: str) -> str:
    """Compute a row's percentage of the column total. Use only on summaries with one row per category or period."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return percent(column, f"sum({column}) OVER ({partition_clause})")


def sigmoid(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


def round_float_noise(value: str) -> str:
    """Round a double to nine decimal places so that floating-point error does not make equal values differ.

    Magnitudes of one million or more are left unchanged, as nine decimals reach the limit of double precision.
    """
    return f"if(abs({value}) < 1e6, rint(({value}) * 1e9) / 1e9, {value})"
