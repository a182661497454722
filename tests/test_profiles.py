"""Test actions, text formatting, lookups and contact lists on synthetic profiles."""

from __future__ import annotations

import csv
import math

from tillprint.profiles import documents, targeting, wording
from tillprint.runtime.bounded import create_local_df


def make_profiles_df(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "id AS customer_id",
        "if(id % 3 = 0, 'Big, \"loyal\"', 'Small') AS segment_name",
        "int(1 + id % 10) AS propensity_decile",
        "(id % 10) / 10 AS propensity_90d",
        "double(id % 7) AS gross_spend_365d",
        "(id % 7) / 6 AS pct_spend_365d",
        "DATE '2011-12-15' AS cutoff_date",
        "1 AS recency_days",
        "1L AS frequency_365d",
        "double(NULL) AS overdue_ratio",
    )


def test_spend_trend_omits_percentage_for_near_zero_spend(spark):
    expected = {
        (0.0, 0.999): "flat (no spend in either period)",
        (271.0, 0.0): "up (no spend in the previous 90 days)",
        (0.5, 1.0): "down (no spend in the last 90 days)",
        (110.0, 100.0): "flat (+10%)",
        (90.0, 100.0): "flat (-10%)",
        (99.9, 100.0): "flat (+0%)",
        (112.5, 100.0): "up (+12%)",
        (86.5, 100.0): "down (-14%)",
        (5000.0, 1.0): "up (+499900%)",
    }
    rows = [
        (current, previous, math.log((current + 1) / (previous + 1)))
        for current, previous in expected
    ]
    spend_df = create_local_df(
        spark,
        rows,
        "gross_spend_90d double, before double, spend_trend_90d_log_ratio double",
    )
    actual = spend_df.selectExpr(
        "gross_spend_90d", "before", wording.spend_trend_expr()
    ).collect()
    assert {(current, previous): text for current, previous, text in actual} == expected


def test_lookup_returns_one_row_per_distinct_request(spark):
    id_by_key = {
        " 012 ": 12,
        "+1.2e1": 12,
        "0": 0,
        **dict.fromkeys(["12.5", "-12", "999", "x" * 9999, "", None]),
    }
    requests_df = create_local_df(
        spark, list(enumerate(id_by_key)) * 2, "request_id bigint, customer_key string"
    )
    responses = documents.lookup_profiles(
        requests_df, make_profiles_df(spark, 20)
    ).collect()
    assert (
        len(responses) == len(id_by_key)
        and {row.customer_key: row.customer_id for row in responses} == id_by_key
    )
    for row in responses:
        assert (
            row.found
            == (row.customer_id is not None)
            == (row.action is not None)
            == (row.message is None)
        )
        assert row.found or row.message.endswith(
            "the 20 customers who were active on 2011-12-15."
        )


def test_holdout_is_ten_percent_and_depends_only_on_customer_id(spark):
    assigned_pdf = (
        targeting.assign_holdout(make_profiles_df(spark, 20_000))
        .toPandas()
        .set_index("customer_id")
    )
    for stratum in ("segment_name", "propensity_decile"):
        for _, flags in assigned_pdf.groupby(stratum)["is_holdout"]:
            assert abs(flags.sum() - len(flags) / 10) <= 1.2 * math.sqrt(len(flags)) + 2
    subset_rows = targeting.assign_holdout(
        make_profiles_df(spark, 500).repartition(7)
    ).collect()
    assert all(
        row.is_holdout == assigned_pdf["is_holdout"][row.customer_id]
        for row in subset_rows
    )
