from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import inputs
from tillprint.features.queries import load_catalog
from tillprint.session import build_session
from tillprint.sources.store import OutputStore


@pytest.fixture(scope="session")
def spark():
    """Local session with AQE partition coalescing disabled, so even tiny inputs span several partitions and tasks."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # As on a cluster, Python workers cannot import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Use a zone far from UTC with daylight saving time; neither may affect wall-clock timestamps.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def folder(small_folder, tmp_path_factory) -> str:
    """Copy of the small dataset with edge-case lines and one heavily duplicated line added to the raw table."""
    return inputs.create_edge_case_inputs(
        small_folder, tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def catalog(spark, small_folder):
    return load_catalog(spark, small_folder)


@pytest.fixture
def store(spark, tmp_path) -> OutputStore:
    return OutputStore(spark, str(tmp_path / "store"))
