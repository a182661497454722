"""Test the distributed operators against standard window functions, numpy and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_records
from tests.inputs import make_blobs, make_point_blocks
from tillprint.operators import blocks, components, joins, quantiles, ranking
from tillprint.operators.blocks import arrow_to_matrix
from tillprint.operators.sampling import draw_sample
from tillprint.runtime.bounded import create_local_df


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with a hot key, a heavily repeated value and a null-key group."""
    rng = np.random.default_rng(1)
    groups = rng.choice(
        np.array(["hot", "warm", None], dtype=object), 600, p=[0.8, 0.15, 0.05]
    )
    values = np.where(rng.random(600) < 0.5, 1.0, rng.normal(size=600).round(1))
    records = [*zip(range(600), groups, values.tolist()), (600, "single", -0.0)]
    return create_local_df(
        spark, records, "id bigint, team string, value double"
    ).repartition(4)


def test_row_numbers_and_ntiles_match_window_functions(rows):
    over_clause = "OVER (PARTITION BY team ORDER BY value DESC, id)"
    numbered_df = ranking.with_row_numbers(rows, ["value DESC", "id"], ["team"])
    checks = numbered_df.selectExpr(
        f"row_no = row_number() {over_clause}",
        f"{ranking.ntile(7)} = ntile(7) {over_clause}",
        "n_rows = count(*) OVER (PARTITION BY team)",
    ).collect()
    assert len(checks) == 601 and all(map(all, checks))


@pytest.mark.parametrize("n", [2, 10, 23, 102, 4261])
def test_deciles_match_pandas_qcut(spark, n):
    deciles_df = (
        spark.range(1, n + 1)
        .selectExpr("id AS row_no", f"{n} AS n_rows")
        .selectExpr(ranking.decile())
    )
    assert [row[0] for row in deciles_df.collect()] == (
        pd.qcut(np.arange(n), 10, labels=False) + 1
    ).tolist()


def test_running_totals_match_window_functions(rows):
    checks = (
        ranking.with_running_totals(rows, ["value DESC"], ["id"], ["team"])
        .selectExpr(
            "id_running = sum(id) OVER (PARTITION BY team ORDER BY value DESC)",
            "id_tied = sum(id) OVER (PARTITION BY team, value)",
            "id_total = sum(id) OVER (PARTITION BY team)",
        )
        .collect()
    )
    assert len(checks) == 601 and all(map(all, checks))


def test_percent_rank_and_centred_rank_match_pandas(rows):
    rank_exprs = {"share": ranking.percent_rank(), "centred": ranking.centred_rank()}
    ranked_pdf = ranking.with_rank_statistics(
        rows.dropna(), ["team"], "id", **rank_exprs
    ).toPandas()
    by_team = ranked_pdf.groupby("team")["value"]
    n = by_team.transform("size")
    assert len(ranked_pdf) == rows.dropna().count()
    assert np.allclose(
        ranked_pdf["share"], (by_team.rank(method="min") - 1) / np.maximum(n - 1, 1)
    )
    assert np.allclose(ranked_pdf["centred"], by_team.rank() - (n + 1) / 2)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_regular_join(spark, rows, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_SALT", 20)
    teams_df = create_local_df(
        spark,
        [("hot", 1), ("single", 2), ("idle", 3), (None, 4)],
        "team string, floor int",
    )
    assert_same_rows(
        collect_records(joins.join_dimension(rows, teams_df, "team", how)),
        collect_records(rows.join(teams_df, "team", how)),
    )


@pytest.mark.parametrize("n_rows", [601, 10**9], ids=["sifted", "shuffled"])
def test_drop_existing_rows_is_null_safe(rows, n_rows):
    new_df = joins.drop_existing_rows(
        rows, n_rows, rows.where("id >= 100"), ["team", "id"]
    )
    assert sorted(row.id for row in new_df.collect()) == list(range(100))


def assert_quantiles_are_exact(spark, groups: list[list[float | None]]) -> None:
    probabilities = {"least": 0, "low": 0.01, "middle": 0.5, "high": 0.99, "most": 1}
    records = [
        (group_id or None, value)
        for group_id, values in enumerate(groups)
        for value in values
    ]
    actual_df = quantiles.quantiles(
        create_local_df(spark, records, "team int, value double"),
        ["team"],
        **probabilities,
    )
    non_null_groups = [
        [value for value in values if value is not None] for values in groups
    ]
    expected = {
        group_id
        or None: pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))],
            rel=1e-9,
            abs=1e-9,
        )
        for group_id, values in enumerate(non_null_groups)
        if values
    }
    assert {row.team: list(row[1:]) for row in actual_df.collect()} == expected


_VALUES = st.one_of(
    st.none(), st.sampled_from([0.0, -0.0, 1.0, 5e-324]), st.floats(-1e6, 1e6)
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(_VALUES, max_size=40), min_size=6, max_size=12))
def test_quantiles_match_numpy(spark, groups):
    assert_quantiles_are_exact(spark, groups)


def test_quantiles_are_exact_when_skewed_band_is_ranked_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_ROWS_RANKED_IN_ONE_TASK", 10)
    dense_values = 1000 + np.random.default_rng(2).random(500) / 100
    assert_quantiles_are_exact(
        spark, [dense_values.tolist(), (-dense_values[:77]).tolist(), [3.0]]
    )


def test_running_medians_match_pandas_including_skewed_bands(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"key": rng.zipf(1.5, 500) % 40, "period": rng.integers(0, 4, 500)}
    )
    pdf["whole"], pdf["crowded"] = rng.integers(-3, 9, 500), 1e6 + rng.random(500) * (
        pdf["key"] < 3
    )
    measures = {"of_whole": "whole", "of_crowded": "crowded"}
    actual = quantiles.running_medians(
        spark.createDataFrame(pdf), "key", measures, "period", 4
    ).collect()
    assert sorted(row.key for row in actual) == sorted(set(pdf["key"]))
    for row in actual:
        expanding_windows = [
            pdf[(pdf["key"] == row.key) & (pdf["period"] <= last_period)]
            for last_period in range(4)
        ]
        for name, column in measures.items():
            expected = [window[column].median() for window in expanding_windows]
            np.testing.assert_allclose(
                np.array(row[name], dtype=float), expected, rtol=1e-14
            )


def test_block_statistics_are_correct_with_deep_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_FAN_IN", 2)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 7)
    points, _ = make_blobs([50, 61])
    count, total = make_point_blocks(spark, points).summarise(
        lambda block: [block.num_rows, arrow_to_matrix(block["point"]).sum(axis=0)]
    )
    assert count == 111 and np.allclose(total, points.sum(axis=0))


def test_aggregate_blocks_by_key_does_not_split_keys_across_blocks(spark):
    df = spark.range(70_000).selectExpr("id div 7 AS key")
    assert (
        blocks.aggregate_blocks_by_key(
            df, 70_000, "key", lambda block: len(block["key"].unique())
        )
        == 10_000
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000)
    sample, repartitioned_sample = (
        draw_sample(df, "id", "0.1", 500, seed=3)
        for df in (ids_df, ids_df.repartition(5))
    )
    assert sample.equals(repartitioned_sample) and 420 < sample.num_rows < 580
    with pytest.raises(ValueError, match="more than"):
        draw_sample(ids_df, "id", "1", 500, seed=3)


def test_connected_components_of_long_path_and_large_star(spark, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 1)
    path = np.random.default_rng(1).permutation(np.arange(-300, 300)).tolist()
    leaves = range(1000, 2000)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in leaves),
        (7000, 7000),
        (8001, 8000),
        (8000, 8001),
    ]
    actual_df = components.connected_components(
        create_local_df(spark, edges, "a bigint, b bigint").repartition(3)
    )
    expected = {
        **dict.fromkeys(range(-299, 300), -300),
        **dict.fromkeys([*leaves[1:], 5000], 1000),
        8001: 8000,
    }
    assert dict(actual_df.collect()) == expected


@pytest.mark.parametrize("sieve_rows", [1, joins.SIEVE_ROWS])
def test_large_batch_is_bloom_filtered_before_anti_join(spark, monkeypatch, sieve_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins, "SIEVE_ROWS", sieve_rows)
    lines_df = spark.range(3000).selectExpr("id", "nullif(id div 4, 300) AS invoice")
    incoming_df = lines_df.where("id >= 1000")
    existing_df = lines_df.where("id < 1502")
    actual_df = joins.drop_existing_rows(
        incoming_df, 2000, existing_df, lines_df.columns, ["invoice"]
    )
    assert actual_df.columns == lines_df.columns and sorted(
        row.id for row in actual_df.collect()
    ) == list(range(1502, 3000))
    n_candidates, n_new = (
        df.count()
        for df in joins.split_by_bloom_filter(incoming_df, existing_df, ["invoice"])
    )
    assert n_candidates + n_new == 2000 and (
        n_candidates > 504 if sieve_rows == 1 else n_candidates == 504
    )


@pytest.mark.parametrize("rows_per_band", [5, 1000])
def test_rank_statistics_are_exact_in_single_value_small_and_oversized_bands(
    spark, monkeypatch, rows_per_band
):
    monkeypatch.setattr(ranking, "MAX_ROWS_PER_BAND", rows_per_band)
    values = np.array(
        [
            *[0, 3, -2] * 9,
            *(7 + np.arange(30) % 4 * 1e-9),
            -5,
            -5 - 1e-9,
            np.inf,
            -np.inf,
            5e-324,
        ]
    )
    df = spark.createDataFrame(
        [(i, 1, float(x)) for i, x in enumerate(values)],
        "id int, team int, value double",
    )
    rank_exprs = {name: f"even_{name}" for name in ("below", "tied", "total")}
    actual_df = ranking.with_rank_statistics(
        df, ["team"], "id", {"even": "id % 2 = 0"}, **rank_exprs
    )
    expected = [
        ((values[::2] < x).sum(), (values[::2] == x).sum(), len(values[::2]))
        for x in values
    ]
    assert actual_df.orderBy("id").select(*rank_exprs).collect() == expected
