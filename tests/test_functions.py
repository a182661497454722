"""Tests for parsing, SQL literals and number formatting. The malformed strings are synthetic."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillprint.functions.expressions import literal
from tillprint.functions.formatting import format_value
from tillprint.runtime.bounded import create_local_df

INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "e5",
    "1e",
    "+",
    "--1",
    "1.2.3",
    "1,200",
    "£3",
    "NaN",
    "Infinity",
    "0x1F",
    "1d",
    "１２",
    "12\n",
    "\t12",
    "1 2",
    "9" * 5000 + "x",
]


def evaluate(spark, expression: str, inputs, data_type: str = "string") -> dict:
    df = create_local_df(spark, ((value,) for value in inputs), f"x {data_type}")
    return dict(df.repartition(1).selectExpr("x", expression).collect())


def test_sql_literals_round_trip(spark):
    values = [
        "it's a \\ back\\'slash",
        "${env:HOME}",
        "\\u0041 \\%\n木",
        0.1 + 0.2,
        -5e-324,
        float("inf"),
        -(2**63),
        Decimal("-1.230"),
        dt.date(2011, 1, 2),
        None,
        True,
        [1.5, 2.5],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "gbp",
            {
                1234.5: "£1,234",
                12.5: "£12.50",
                99.9999999999: "£100",
                2.675: "£2.68",
                -0.001: "£0.00",
            },
        ),
        (
            "pct",
            {0.456: "46%", 0.125: "12%", 0.135: "14%", 12.3: "1230%", -0.001: "0%"},
        ),
        ("days", {1200.0: "1,200 days", 1.0: "1 days", 2.5: "2 days", None: "n/a"}),
        ("int", {-1200.0: "-1,200", -0.4: "0", 3.5: "4"}),
        ("ratio", {1234.565: "1234.56", -0.004: "0.00", -0.5: "-0.50"}),
        ("float", {1200.45: "1,200.4", 0.0: "0.0"}),
    ],
)
def test_format_value_rounds_half_to_even(spark, kind, expected):
    assert evaluate(spark, format_value("x", kind), expected, "double") == expected
