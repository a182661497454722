"""Exact ROC-AUC for many score vectors over the same rows.

As for a single curve, rows are counted per distinct score and the counts accumulated in slices of the
score range. Here each task shuffles its counts for a slice once, as arrays, at about eight bytes per score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillprint.features.labels import LABEL
from tillprint.functions.expressions import named_exprs, ratio
from tillprint.operators.blocks import coalesce_batches, arrow_to_matrix
from tillprint.runtime.parallel import register_pickle_by_value

ROWS_PER_SLICE = 250_000
_ROWS_PER_BATCH = 100_000
_SLICE_KEY = ("group_no", "score_no", "slice_no")
_SLICE_SCHEMA = ", ".join(f"{name} bigint" for name in _SLICE_KEY)


def compute_score_edges(reference_df: DataFrame) -> list[float]:
    """Compute slice boundaries from a representative ``score`` column. They affect only partitioning, not results."""
    n_slices = math.ceil(reference_df.count() / ROWS_PER_SLICE)
    quantiles = [i / n_slices for i in range(1, n_slices)]
    return (
        sorted(set(reference_df.approxQuantile("score", quantiles, 0.1 / n_slices)))
        if quantiles
        else []
    )


def _count_scores_by_slice(
    batch: pa.RecordBatch, edges: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    groups, labels = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("group_no", LABEL)
    )
    score_matrix = arrow_to_matrix(batch["scores"])
    slice_nos = np.arange(len(edges) + 1)
    for group_no, label in product(np.unique(groups), (0, 1)):
        for score_no, scores in enumerate(
            score_matrix[(groups == group_no) & (labels == label)].T
        ):
            scores, counts = np.unique(scores, return_counts=True)
            offsets = pa.array(
                [0, *np.searchsorted(scores, edges), len(scores)], pa.int32()
            )
            key_arrays = (
                np.full(len(slice_nos), key)
                for key in (group_no, score_no, slice_nos, label)
            )
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values) for values in (scores, counts)
            )
            yield pa.record_batch(
                [*key_arrays, *list_arrays],
                [*_SLICE_KEY, "outcome", "scores", "counts"],
            )


def _count_concordant_pairs(parts: pa.Table) -> pa.Table:
    """Count a slice's positives, negatives and concordant pairs (positive scores higher), with ties as half."""
    scores, counts = (parts[name].combine_chunks() for name in ("scores", "counts"))
    labels = np.repeat(parts["outcome"].to_numpy(), scores.value_lengths().to_numpy())
    dense_ranks = np.unique(scores.flatten().to_numpy(), return_inverse=True)[1]
    negatives, positives = (
        np.bincount(dense_ranks, counts.flatten().to_numpy() * (labels == label))
        for label in (0, 1)
    )
    totals = {
        "buyers": positives.sum(),
        "others": negatives.sum(),
        "wins": positives @ (negatives.cumsum() - negatives / 2),
    }
    return pa.table(
        {name: parts[name][:1] for name in _SLICE_KEY}
        | {name: [float(n)] for name, n in totals.items()}
    )


def compute_roc_aucs(
    scored_df: DataFrame, group_col: str, edges: Sequence[float]
) -> DataFrame:
    """Compute ``roc_auc`` per value of the integer ``group_col`` and index ``score_no`` of the ``scores`` array."""

    def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            part
            for batch in coalesce_batches(batches, _ROWS_PER_BATCH)
            for part in _count_scores_by_slice(batch, edges)
        )

    negatives_below = "sum(others) OVER (PARTITION BY group_no, score_no ORDER BY slice_no) - others AS others_below"
    return (
        scored_df.selectExpr(f"bigint({group_col}) AS group_no", LABEL, "scores")
        .mapInArrow(
            count_scores,
            f"{_SLICE_SCHEMA}, outcome bigint, scores array<double>, counts array<bigint>",
        )
        .groupBy(*_SLICE_KEY)
        .applyInArrow(
            _count_concordant_pairs,
            f"{_SLICE_SCHEMA}, buyers double, others double, wins double",
        )
        .selectExpr("*", negatives_below)
        .groupBy(*named_exprs(**{group_col: "group_no"}), "score_no")
        .agg(
            *named_exprs(
                roc_auc=ratio(
                    "sum(wins + buyers * others_below)", "sum(buyers) * sum(others)"
                )
            )
        )
    )


register_pickle_by_value(__name__)
