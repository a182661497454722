"""Test scratch tables, size limits and settings."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tillprint.runtime import files, scratch
from tillprint.runtime.bounded import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    collect_bounded,
    materialize_lookup_table,
)
from tillprint.runtime.parallel import run_concurrently
from tillprint.settings import Schedule, Settings
from tillprint.sources.store import MAX_PLAIN_DOCUMENTS


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(scratch.get_checkpoint_dir(spark)).path)
    assert get_first_input_file(scratch.materialize(spark.range(3))).is_relative_to(
        checkpoint_dir
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_path = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope():
        (df,) = run_concurrently(spark, lambda: scratch.materialize(spark.range(3)))
        inner_path = get_first_input_file(df)
        assert inner_path.exists()
    assert outer_path.exists() and not inner_path.exists()


def test_scratch_cleanup_keeps_only_tables_referenced_by_result(spark):
    paths = []

    @scratch.cleans_up_scratch
    def build_result():
        intermediate_df = scratch.materialize(spark.range(5))
        filtered_df = scratch.materialize(intermediate_df.filter("id > 0"))
        limit_df = scratch.materialize(intermediate_df.filter("id = 3"))
        paths.extend(
            map(get_first_input_file, (intermediate_df, filtered_df, limit_df))
        )
        return filtered_df.filter(filtered_df["id"] < limit_df.scalar())

    with scratch.scratch_scope():
        assert build_result().count() == 2 and [path.exists() for path in paths] == [
            False,
            True,
            True,
        ]
    assert not any(path.exists() for path in paths)


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))


def test_large_tables_are_neither_collected_nor_broadcast(spark, monkeypatch, capsys):
    df = spark.range(11)
    with pytest.raises(ValueError, match="at most 10 rows of keywords"):
        collect_bounded(df, "keywords", limit=10)
    spark.range(3).join(broadcast_if_small(df, MAX_BROADCAST_ROWS + 1), "id").explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    monkeypatch.setattr("tillprint.runtime.bounded.MAX_COLLECTED_ROWS", 10)
    assert materialize_lookup_table(df) is df


def test_settings_are_overridden_from_toml():
    settings = Settings.from_toml(
        "seed = 1\n[schedule]\nvalid_cutoff = 2011-07-01\n[segments.names]\n0 = 'Small'"
    )
    assert (settings.seed, settings.segments.names, settings.segments.k) == (
        1,
        {"0": "Small"},
        5,
    )
    assert settings.schedule.splits[dt.date(2011, 7, 1)] == "valid"
    with pytest.raises(ValueError, match="horizon"):
        Settings.from_toml("[schedule]\nhorizon = 3")


@pytest.mark.parametrize(
    ("cutoff", "days"),
    [("2011-09-01", 90), ("2011-06-01", 0), ("2010-08-01", 59), ("2010-10-01", 61)],
)
def test_peak_share_is_fraction_of_window_days_in_peak_season(cutoff, days):
    assert Schedule().peak_share(dt.date.fromisoformat(cutoff)) == days / 90


def test_scratch_and_output_tables_use_zstd_compression(spark, store):
    df = spark.range(30).selectExpr("id", "DATE '2011-01-10' AS day")
    scratch_dfs = [scratch.materialize(df), scratch.materialize_bucketed(df, "id", 2)]
    for written_df in (
        *scratch_dfs,
        store.write("plain", df),
        store.write("monthly", df, "day"),
    ):
        assert (
            pq.read_metadata(get_first_input_file(written_df))
            .row_group(0)
            .column(0)
            .compression
            == "ZSTD"
        )


def test_large_json_export_is_gzipped_and_overwrites_uncompressed_export(spark, store):
    df = spark.range(MAX_PLAIN_DOCUMENTS + 1).selectExpr("id", "string(NULL) AS note")
    store.export_json("documents", df.limit(2))
    store.export_json("documents", df)
    part_files = sorted(Path(store.path("documents")).glob("part-*"))
    documents = [
        json.loads(line)
        for path in part_files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    assert documents == [row.asDict() for row in df.collect()]
    assert (
        spark.read.schema(df.schema)
        .json(store.path("documents"))
        .orderBy("id")
        .collect()
        == df.collect()
    )
