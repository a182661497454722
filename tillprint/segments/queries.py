"""Queries that compute segments and their diagnostics from a folder of input tables."""

from __future__ import annotations

from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from tillprint.features import frames
from tillprint.features.history import History
from tillprint.features.queries import (
    load_catalog,
    load_history,
    load_history_and_catalog,
)
from tillprint.features.scaling import VectorScaler
from tillprint.operators.blocks import BlockDataset
from tillprint.runtime.bounded import create_local_df
from tillprint.runtime.parallel import run_concurrently
from tillprint.runtime.scratch import cleans_up_scratch, materialize
from tillprint.segments import density
from tillprint.segments.model import Segmentation
from tillprint.settings import DEFAULT_SETTINGS, SegmentSettings
from tillprint.sources.store import OutputStore
from tillprint.sources.tables import read_table

_DESCRIBED_FEATURES = ()


def load_segmentation(spark: SparkSession, folder: str) -> Segmentation:
    tables = (
        read_table(spark, folder, name) for name in ("saved_scaling", "saved_centres")
    )
    return Segmentation.from_tables(*tables, load_catalog(spark, folder))


def _load_inputs(spark: SparkSession, folder: str) -> tuple[History, Segmentation]:
    history, segmentation = run_concurrently(
        spark,
        lambda: load_history(spark, folder),
        lambda: load_segmentation(spark, folder),
    )
    return history, segmentation


def _assign_segments(
    history: History, segmentation: Segmentation, *extra_features: str
) -> DataFrame:
    return segmentation.assign(
        frames.compute_current_features(
            history, [*segmentation.scaling.names, *extra_features]
        )
    )


def _build_segment_blocks(
    spark: SparkSession, folder: str
) -> tuple[BlockDataset, Segmentation]:
    history, segmentation = _load_inputs(spark, folder)
    assigned_df = _assign_segments(history, segmentation).selectExpr(
        "customer_id", "segment_id", "point"
    )
    return BlockDataset(assigned_df, "customer_id"), segmentation


@cleans_up_scratch
def segment_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the share of each saved segment's customers in low-density regions of feature space."""
    blocks, _ = _build_segment_blocks(spark, folder)
    return density.estimate_low_density_shares(blocks)
