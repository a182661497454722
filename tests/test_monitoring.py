"""Tests for monthly drift and score monitoring, using pandas on the same features as the reference."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.inputs import pairwise_auc
from tillprint.features import queries as features
from tillprint.features.catalog import Catalog, Feature
from tillprint.features.drift import feature_drift
from tillprint.propensity import monitoring
from tillprint.propensity.queries import load_trees
from tillprint.settings import DEFAULT_SETTINGS, Schedule

MONTHS = [day.date() for day in pd.date_range("2010-06-01", "2011-12-01", freq="MS")]


def reference_psi(current: np.ndarray, train: np.ndarray) -> float:
    non_null = np.sort(train[~np.isnan(train)])
    edges = (
        non_null[np.arange(1, 10) * (len(non_null) - 1) // 10] if len(non_null) else []
    )
    current_dist, train_dist = (
        np.maximum(
            np.bincount(
                np.where(np.isnan(x), 10, np.searchsorted(edges, x)), minlength=11
            )
            / len(x),
            1e-4,
        )
        for x in (current, train)
    )
    return ((current_dist - train_dist) * np.log(current_dist / train_dist)).sum()


def test_drift_matches_brute_force_with_ties_and_nulls(spark):
    rng = np.random.default_rng(1)
    month_idx = np.arange(903) % 3
    pdf = pd.DataFrame(
        {
            "cutoff_date": np.array(MONTHS)[month_idx],
            "moving": rng.normal(month_idx, 1).round(6),
            "tied": np.where(rng.random(903) < 0.2, np.nan, rng.poisson(0.6, 903)),
            "new": np.where(month_idx < 2, np.nan, 1.0),
        }
    )
    catalog = Catalog(
        Feature(name, i, "", "", "", "", False, False)
        for i, name in enumerate(pdf.columns[1:])
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    actual = feature_drift(
        df, df.where(f"cutoff_date < '{MONTHS[2]}'"), catalog
    ).collect()
    assert len(actual) == 9
    for row in actual:
        current = pdf[row.feature][pdf["cutoff_date"] == row.cutoff_date]
        train = pdf[row.feature][month_idx < 2]
        assert row[2:] == pytest.approx(
            (
                301,
                100 * current.isna().mean(),
                reference_psi(current.values, train.values),
            )
        )
    assert {row.psi for row in feature_drift(df, df.limit(0), catalog).collect()} == {
        None
    }


def test_drift_covers_every_month_and_behavioural_feature(spark, small_folder, catalog):
    actual = features.feature_drift(spark, small_folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        product(MONTHS, catalog.behavioural.names)
    )
    assert all(row.psi >= 0 for row in actual)


def test_monthly_metrics_match_pandas_and_rerun_is_idempotent(
    spark, store, small_folder, catalog
):
    history = features.load_history(spark, small_folder)
    trees = load_trees(spark, small_folder)
    metrics_by_month = {
        row.cutoff_date: row
        for row in monitoring.monitor_scores(store, history, trees).collect()
    }
    assert sorted(metrics_by_month) == MONTHS
    for cutoff, row in metrics_by_month.items():
        assert row.window_complete == (cutoff + dt.timedelta(90) <= history.today)
        assert {value is not None for value in row[5:]} == {row.window_complete}

    scored_pdf = (
        features.materialize_labelled_rows(history, catalog.names)
        .withColumn("log_odds", trees.log_odds())
        .toPandas()
    )
    for cutoff, month_pdf in scored_pdf.sort_values("customer_id").groupby(
        "cutoff_date"
    ):
        probabilities = 1 / (1 + np.exp(-month_pdf["log_odds"].values))
        labels = month_pdf["purchased_in_horizon"].values
        scores = probabilities.round(4)
        top_quintile = np.argsort(-scores, kind="stable")[
            : max(1, int(len(month_pdf) / 5 + 0.5))
        ]
        ece = np.abs(
            np.bincount((10 * scores).astype(int), labels - scores)
        ).sum() / len(month_pdf)
        brier = np.mean((labels - scores) ** 2)
        expected = (
            labels.mean(),
            pairwise_auc(labels, scores),
            labels[top_quintile].mean(),
            brier,
            ece,
        )
        assert metrics_by_month[cutoff][1:4] == pytest.approx(
            (len(month_pdf), scores.mean(), (probabilities >= 0.34).mean())
        )
        assert metrics_by_month[cutoff][5:] == pytest.approx(expected)

    rows_before_rerun = sorted(
        store.read(monitoring.HISTORY_TABLE).drop("log_odds").collect()
    )
    last_month_settings = replace(
        DEFAULT_SETTINGS, schedule=Schedule(first_train_cutoff=MONTHS[-1])
    )
    assert (
        monitoring.monitor_scores(store, history, trees, last_month_settings).count()
        == 1
    )
    assert (
        sorted(store.read(monitoring.HISTORY_TABLE).drop("log_odds").collect())
        == rows_before_rerun
    )
