"""Propensity model and scoring queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillprint.features import frames
from tillprint.features.queries import (
    materialize_labelled_rows,
    load_history,
    load_history_and_catalog,
)
from tillprint.propensity import monitoring
from tillprint.propensity.trees import TreeEnsemble
from tillprint.runtime.parallel import run_concurrently
from tillprint.runtime.scratch import cleans_up_scratch, materialize
from tillprint.settings import DEFAULT_SETTINGS
from tillprint.sources.store import OutputStore
from tillprint.sources.tables import read_table


def load_trees(spark: SparkSession, folder: str) -> TreeEnsemble:
    return TreeEnsemble.load(read_table(spark, folder, "saved_trees"))


@cleans_up_scratch
def monthly_score_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Score active customers at each month start with the saved tree ensemble and return monthly performance metrics."""
    history, trees = run_concurrently(
        spark, lambda: load_history(spark, folder), lambda: load_trees(spark, folder)
    )
    return monitoring.monitor_scores(OutputStore.temporary(spark), history, trees)
