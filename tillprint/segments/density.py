"""Estimate the share of customers in low-density regions of feature space.

Each segment is randomly sampled, with the sample size set by the error tolerance. The neighbours of
each sampled point are counted exactly over all customers, so the runtime is linear in the data size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillprint.functions.expressions import case_when
from tillprint.operators.blocks import BlockDataset, arrow_to_matrix
from tillprint.operators.sampling import draw_sample, required_sample_size
from tillprint.runtime.bounded import collect_bounded, create_local_df
from tillprint.segments.clusterers import PointBlock
from tillprint.segments.quality import in_portions
from tillprint.settings import DEFAULT_SETTINGS, Settings


def estimate_low_density_shares(
    blocks: BlockDataset,
    settings: Settings = DEFAULT_SETTINGS,
    radius: float = 1.5,
    min_neighbours: int = 50,
) -> DataFrame:
    """Estimate each segment's share of customers with fewer than ``min_neighbours`` neighbours within ``radius``.

    The ``sparse_share_error`` setting controls the error tolerance.
    """
    sample_size = required_sample_size(settings.segments.sparse_share_error)
    spark = blocks.rows.sparkSession
    schema = "segment_id int, n_customers bigint, sparse_share double"
    segment_sizes = dict(
        collect_bounded(blocks.rows.groupBy("segment_id").count(), "segments")
    )
    if not segment_sizes:
        return create_local_df(spark, [], schema)
    sampling_rate = case_when(
        (f"segment_id = {segment_id}", f"{sample_size} / {n}")
        for segment_id, n in segment_sizes.items()
    )
    sample = draw_sample(
        blocks.rows,
        "customer_id",
        sampling_rate,
        sample_size * len(segment_sizes),
        settings.seed,
    )
    chunks = in_portions(arrow_to_matrix(sample["point"]))

    def count_neighbours(block: pa.RecordBatch) -> np.ndarray:
        points = PointBlock(block["point"])
        neighbour_masks = (
            points.squared_distances(chunk) <= radius**2 for chunk in chunks
        )
        return np.concatenate(
            [np.count_nonzero(mask, axis=1) for mask in neighbour_masks]
        )

    is_sparse = blocks.summarise(count_neighbours) < min_neighbours
    segment_ids = sample["segment_id"].to_numpy()
    rows = (
        (segment_id, n, float(is_sparse[segment_ids == segment_id].mean()))
        for segment_id, n in segment_sizes.items()
    )
    return create_local_df(spark, rows, schema)
