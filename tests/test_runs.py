"""End-to-end tests of CLI pipeline runs and their outputs."""

from __future__ import annotations

import json
import math
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.inputs import make_raw_line
from tillprint.cli import main
from tillprint.profiles import rationale
from tillprint.profiles.assembly import PERCENTILE_COLUMNS
from tillprint.sources.store import OutputStore

SMALL_MODEL_TOML = (
    "[propensity]\nmax_leaves = [7]\nmin_leaf_rows = [20]\nmax_trees = 4\n"
)


@pytest.fixture(scope="module")
def scored(spark, folder, tmp_path_factory) -> OutputStore:
    """Run the ``score`` and ``export`` commands and return the output store."""
    store = OutputStore(spark, str(tmp_path_factory.mktemp("scored")))
    for command in ("score", "export"):
        assert main([command, "--inputs", folder, "--store", store.root]) == 0
    return store


def format_expected_value(value: float | None, format_type: str) -> str:
    if value is None:
        return "n/a"
    decimal_value = Decimal(f"{value:.9f}")
    formats = {
        "gbp": "£{:z,.0f}" if abs(decimal_value) >= 100 else "£{:z,.2f}",
        "pct": "{:z.0%}",
        "days": "{:z,.0f} days",
        "int": "{:z,.0f}",
        "ratio": "{:z.2f}",
        "float": "{:z,.1f}",
    }
    return formats[format_type].format(decimal_value)


def test_profile_command_prints_requested_customer(scored, folder, capsys):
    def run_profile(*args: str) -> str:
        assert main(["profile", *args, "--inputs", folder, "--store", scored.root]) == 0
        return capsys.readouterr().out

    card = run_profile("014.0")
    assert card.startswith("Customer 14 as of") and "usual pause: 2 days" in card
    for expected_text in (
        "Why: ",
        "Based on 6 purchase invoice(s)",
        "log-odds)",
        rationale.ACTION_CAVEAT,
        rationale.FLAG_NOTE,
    ):
        assert expected_text in card
    assert json.loads(run_profile("12", "--json"))["rhythm_note"] == "no_rhythm"
    n_active = scored.read("current_snapshot").count()
    assert (
        f"No active customer has this id. Profiles cover the {n_active} customers"
        in run_profile("11")
    )


def test_failed_run_reports_step_to_resume_from(spark, tmp_path, capsys):
    assert (
        main(["score", "--inputs", str(tmp_path), "--store", str(tmp_path / "store")])
        == 1
    )
    assert "resume from build_warehouse" in capsys.readouterr().err
