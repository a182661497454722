"""Tests against hand-computed results on small synthetic inputs with ties, gaps and null countries."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from tests.inputs import make_raw_line, make_raw_df
from tillprint.evaluation import curves, score_log
from tillprint.features.correlation import feature_correlations
from tillprint.runtime.bounded import create_local_df
from tillprint.runtime.scratch import materialize
from tillprint.warehouse import staging

DEC = dt.date(2010, 12, 1)
JAN = dt.date(2011, 1, 1)
MAR = dt.date(2011, 3, 1)
APR = dt.date(2011, 4, 1)
LAST_DAY = dt.date(2011, 12, 1)


def assert_rows(df, expected: list[tuple], n_keys: int = 1) -> None:
    actual = sorted(df.collect(), key=lambda row: row[:n_keys])
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert tuple(
            float(value) if isinstance(value, Decimal) else value for value in row
        ) == pytest.approx(expected_row)


def orders(
    spark,
    days_ago: dict[int, list[int]],
    *extra_lines: dict,
    uk_customers: range = range(0),
):
    """Build clean lines with a GBP 10 order on each given day. Only ``uk_customers`` have a non-null country."""
    lines = [
        make_raw_line(
            f"{customer_id}0{i}",
            f"{LAST_DAY - dt.timedelta(offset)} 09:00",
            quantity=10,
            price=1.0,
            customer_id=customer_id,
        )
        | {"country": "United Kingdom" if customer_id in uk_customers else None}
        for customer_id, offsets in days_ago.items()
        for i, offset in enumerate(offsets)
    ]
    return materialize(
        staging.build_clean_lines(make_raw_df(spark, [*lines, *extra_lines]))
    )


@pytest.fixture(scope="module")
def ledger(spark):
    """Build clean lines with a week spanning New Year, no February data, and only a cancellation in March."""
    transactions = [
        ("1", "2010-12-27 09:59", 1, "10001", 10),
        ("2", "2011-01-02 10:00", 1, "10002", 20),
        ("3", "2011-01-02 12:59", 2, "10001", 10),
        ("4", "2011-01-03 13:00", None, "10003", 30),
        ("C5", "2011-03-01 10:00", 1, "10003", -20),
        ("6", "2011-04-04 16:00", 1, "10004", 30),
    ]
    lines = [
        make_raw_line(
            invoice,
            timestamp,
            customer_id=customer_id,
            stock_code=stock_code,
            quantity=amount,
            price=1.0,
        )
        for invoice, timestamp, customer_id, stock_code, amount in transactions
    ]
    return materialize(staging.build_clean_lines(make_raw_df(spark, lines)))


def test_calibration_and_reliability(spark):
    samples = [(0.3, 0), (0.3, 1), (0.25, 0), (0.8, 1), (1.0, 0)]
    schema = (
        "model_name string, scoring_cutoff date, score double, purchased_in_horizon int"
    )
    scored_df = create_local_df(
        spark, (("m", JAN, *sample) for sample in samples), schema
    )
    brier = (0.09 + 0.49 + 0.0625 + 0.04 + 0.999999**2) / 5
    log_loss = -math.log(0.7 * 0.3 * 0.75 * 0.8 * 0.000001) / 5
    ece = (0.25 + 0.4 + 0.2 + 0.999999) / 5
    assert_rows(
        score_log.calibration_metrics(scored_df),
        [("m", JAN, 5, 0.4, 2.649999 / 5, brier, log_loss, ece)],
    )
    # The bin edges are 0.25 twice, 0.3 five times and 0.8 twice.
    reliability_df = curves.reliability_table(
        curves.score_curve(scored_df, ["model_name"]), ["model_name"]
    )
    assert_rows(
        reliability_df,
        [
            ("m", 0, 1, 0.25, 0),
            ("m", 2, 2, 0.3, 0.5),
            ("m", 7, 1, 0.8, 1),
            ("m", 9, 1, 1, 0),
        ],
        n_keys=2,
    )
