"""Tests for multi-column ranking, using pandas as the reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.plans import capture_writes
from tillprint.features.catalog import Catalog, Feature
from tillprint.features.correlation import feature_correlations
from tillprint.runtime.scratch import materialize


def make_edge_case_columns(n_rows: int = 400) -> pd.DataFrame:
    rng = np.random.default_rng(0)
    continuous = rng.normal(size=n_rows).round(6)
    return pd.DataFrame(
        {
            "row_no": np.arange(n_rows, dtype=float),
            "smooth": continuous,
            "tied": np.where(
                rng.random(n_rows) < 0.3, np.nan, np.maximum(continuous, 0).round()
            ),
            "extreme": rng.choice([-np.inf, -0.0, 0.0, 1e300, np.inf, np.nan], n_rows),
            "absent": np.nan,
        }
    )


def test_correlations_match_pandas_without_row_keys_or_scratch_tables(spark):
    pdf = make_edge_case_columns().drop(columns="extreme")
    catalog = Catalog(
        Feature(name, i, "", "", "", "", False, False)
        for i, name in enumerate(pdf.columns)
    )
    with capture_writes() as written_dfs:
        actual = feature_correlations(
            spark.createDataFrame(pa.Table.from_pandas(pdf)), catalog
        ).toPandas()
    expected = pdf.corr("spearman").to_numpy()[np.triu_indices(len(catalog), 1)]
    assert not written_dfs and actual["rho"].to_numpy() == pytest.approx(
        expected, nan_ok=True
    )
