"""Tests for point-in-time features: worked examples, window boundaries and leakage."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tests.inputs import make_raw_line, make_raw_df
from tillprint.features.catalog import Catalog, Feature
from tillprint.features.customer import MODEL_INPUTS, customer_features
from tillprint.features.history import Cutoffs, History
from tillprint.features.labels import purchase_labels
from tillprint.features.scaling import FeatureScaler, VectorScaler
from tillprint.runtime.bounded import create_local_df
from tillprint.sources.tables import SCHEMAS

CUTOFF = dt.date(2011, 3, 1)


def days_before(days: int) -> str:
    return f"{CUTOFF - dt.timedelta(days)} 09:00"


def test_catalog_matches_model_inputs(catalog):
    assert sorted(catalog.names) == sorted(MODEL_INPUTS)


def test_customer_features_match_hand_computed_values(spark):
    lines = [
        make_raw_line("1", days_before(100), quantity=10, price=1.0),
        make_raw_line("2", days_before(40), quantity=10, price=3.0),
        make_raw_line(
            "3",
            days_before(10),
            stock_code="10002",
            description="ELF",
            quantity=4,
            price=10.0,
        ),
        make_raw_line("C4", days_before(5), quantity=-2, price=4.0),
        make_raw_line("5", days_before(3), customer_id=None, price=4.0),
        make_raw_line("6", days_before(0), quantity=1000, price=100.0),
    ]
    keywords_df = create_local_df(
        spark, [("ELF", "seasonal_christmas", 1)], SCHEMAS["product_keywords"]
    )
    (row,) = customer_features(
        History.from_raw(make_raw_df(spark, lines), keywords_df), Cutoffs([CUTOFF])
    ).collect()
    expected = {
        "recency_days": 10,
        "tenure_days": 100,
        "frequency_90d": 2,
        "median_order_value": 30,
        "gross_spend_total": 80,
        "cancel_rate": 1 / 3,
        "cancel_value_share": 0.1,
        "price_index": 80 / (20 * 3 + 4 * 10),
        "product_group_entropy": math.log(2),
        "christmas_share": 0.5,
        "repeat_sku_share": 1 / 3,
        "median_gap_days": 45,
        "gap_cv": math.sqrt(450) / 45,
        "spend_trend_90d_log_ratio": math.log(71 / 11),
        "active_windows_12m": 3,
        "spend_slope_rel_12m": (2.5 * 10 + 4.5 * 30 + 5.5 * 40) / 143 / (80 / 12),
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_activity_and_label_window_boundaries(spark):
    offsets_by_customer = {
        1: [365, 0],
        2: [366, 0],
        3: [1, -89],
        4: [1, -90],
        5: [0],
        6: [1],
    }
    lines = [
        make_raw_line(
            f"{customer_id}0{i}", days_before(offset), customer_id=customer_id
        )
        for customer_id, offsets in offsets_by_customer.items()
        for i, offset in enumerate(offsets)
    ]
    lines.append(make_raw_line("C7", days_before(-5), customer_id=6, quantity=-2))
    cutoffs = Cutoffs([CUTOFF + dt.timedelta(days) for days in (0, 1, 2)])
    labels = purchase_labels(
        History.from_raw(make_raw_df(spark, lines)), cutoffs
    ).collect()
    labels_at_cutoff = {
        r.customer_id: (r.purchased_in_horizon, r.future_net_spend)
        for r in labels
        if r.cutoff_date == CUTOFF
    }
    assert labels_at_cutoff == {1: (1, 3.0), 3: (1, 3.0), 4: (0, 0.0), 6: (0, -3.0)}
    assert {row.cutoff_date for row in labels if not row.label_window_complete} == {
        cutoffs.days[-1]
    }


def test_scaler_handles_constant_and_all_null_features_and_round_trips(spark):
    names = ("plain", "constant", "empty")
    catalog = Catalog(
        Feature(name, i, "", "", "", "", False, False) for i, name in enumerate(names)
    )
    df = spark.range(101).selectExpr(
        "id AS plain", "0.1D AS constant", "double(NULL) AS empty"
    )
    scaler = VectorScaler.fit(df, catalog)
    assert (scaler[0].low, scaler[0].fill, scaler[0].high) == (1, 50, 99)
    assert scaler[1:] == (
        FeatureScaler("constant", False, 0.1, 0.1, 0.1, 0.1, 1.0),
        FeatureScaler("empty", False),
    )
    assert VectorScaler.load(scaler.to_table(spark), catalog) == scaler
