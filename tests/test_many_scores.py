"""Tests for batched ROC-AUC computation over multiple scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.inputs import pairwise_auc
from tillprint.evaluation import many_scores
from tillprint.features.labels import LABEL
from tillprint.operators.blocks import matrix_to_arrow


def test_range_partitioned_aucs_match_pairwise_auc(spark, monkeypatch):
    monkeypatch.setattr(many_scores, "ROWS_PER_SLICE", 100)
    rng = np.random.default_rng(3)
    groups = np.arange(600) % 3
    labels = rng.integers(0, 2, 600) * (groups < 2)
    scores = np.column_stack(
        [rng.normal(size=600) + labels, rng.integers(0, 3, 600), np.zeros(600)]
    )
    df = spark.createDataFrame(
        pa.table({"team": groups, LABEL: labels, "scores": matrix_to_arrow(scores)})
    ).repartition(3)
    edges = many_scores.compute_score_edges(df.selectExpr("scores[0] AS score"))
    actual = many_scores.compute_roc_aucs(df, "team", edges).collect()
    assert len(edges) == 5 and len(actual) == 9
    for group, score_no, auc in actual:
        in_group = groups == group
        assert auc == (
            None
            if group == 2
            else pytest.approx(
                pairwise_auc(labels[in_group], scores[in_group, score_no])
            )
        )
