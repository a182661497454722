"""Tests for evaluation metrics, bootstrap intervals and calibration against brute-force references."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from tillprint.evaluation import score_log
from tillprint.runtime.bounded import create_local_df

VALID = dt.date(2011, 6, 1)
TEST = dt.date(2011, 9, 1)


def make_scored_df(spark, runs: dict):
    """Build a scored DataFrame from a mapping of (model, cutoff) to (scores, labels)."""
    rows = [
        (model, cutoff, customer_id, float(score), int(label))
        for (model, cutoff), (scores, labels) in runs.items()
        for customer_id, (score, label) in enumerate(zip(scores, labels))
    ]
    schema = "model_name string, scoring_cutoff date, customer_id bigint, score double, purchased_in_horizon int"
    return create_local_df(spark, rows, schema)


def make_overconfident_scores(
    n: int, logit_scale: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    true_logits = rng.normal(size=n)
    labels = rng.random(n) < 1 / (1 + np.exp(-true_logits))
    return (1 / (1 + np.exp(-logit_scale * true_logits))).round(2), labels.astype(int)


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    predicted_positive = scores >= scores[labels == 1][:, None]
    return float((predicted_positive @ labels / predicted_positive.sum(axis=1)).mean())


def test_aucs_are_null_for_single_class_and_ties_count_half(spark):
    runs = {
        ("flat", TEST): ([0.5] * 4, [0, 1, 0, 1]),
        ("sure", TEST): ([0.2, 0.9], [1, 1]),
        ("none", TEST): ([0.3], [0]),
    }
    actual = {
        row.model_name: row[4:]
        for row in score_log.ranking_metrics(make_scored_df(spark, runs)).collect()
    }
    assert actual == {
        "flat": (0.5, 0.5, 0, 0),
        "sure": (None, None, 1, 1),
        "none": (None, None, 0, None),
    }


def test_selects_lowest_threshold_on_tie(spark):
    runs = {
        ("m", VALID): ([0.9, 0.7, 0.6, 0.5, 0.1], [1, 0, 0, 1, 0]),
        ("m", TEST): ([0.95, 0.5], [1, 0]),
    }
    assert (
        score_log.select_thresholds(make_scored_df(spark, runs)).first().threshold
        == 0.5
    )


def test_platt_calibration_converges_and_applies_only_when_brier_improves(spark):
    runs = {
        ("bold", VALID): make_overconfident_scores(2000, 3, seed=7),
        ("bold", TEST): make_overconfident_scores(500, 3, seed=8),
        ("fair", VALID): make_overconfident_scores(2000, 1, seed=9),
        ("separable", VALID): ([0.0, 0.2, 0.8], [0, 0, 1]),
        ("one outcome", VALID): ([0.1, 0.2], [1, 1]),
    }
    actual = {
        row.model_name: row
        for row in score_log.platt_calibration(make_scored_df(spark, runs)).collect()
    }
    assert actual.keys() == {"bold", "fair", "separable"}
    for name, row in actual.items():
        scores, labels = map(np.array, runs[name, VALID])
        clipped = scores.clip(1e-6, 1 - 1e-6)
        logits = np.log(clipped / (1 - clipped))
        errors = 1 / (1 + np.exp(-row.slope * logits - row.intercept)) - labels
        assert (errors.sum(), errors @ logits + row.slope / 1e6) == pytest.approx(
            (0, 0), abs=1e-8 * len(scores)
        )
        assert row.brier_raw == pytest.approx(np.mean((scores - labels) ** 2))
        assert name == "separable" or 0 < row.brier_cv - np.mean(errors**2) < 0.003
    assert (
        actual["bold"].applied
        and actual["bold"].test_brier_platt < actual["bold"].test_brier_raw
    )
    assert not actual["fair"].applied and actual["fair"].test_brier_raw is None
