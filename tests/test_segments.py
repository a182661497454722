"""Test clustering and its diagnostics on synthetic points against brute-force implementations."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.inputs import make_blobs, pairwise_distances, make_point_blocks
from tillprint.operators.blocks import add
from tillprint.runtime.scratch import materialize
from tillprint.segments import density
from tillprint.settings import DEFAULT_SETTINGS, SegmentSettings


def make_segment_settings(**options):
    return replace(DEFAULT_SETTINGS, segments=SegmentSettings(**options))


def column(df, name: str) -> np.ndarray:
    return np.array(
        [row[0] for row in df.orderBy("customer_id").select(name).collect()]
    )


def is_same_clustering(labels_a: np.ndarray, labels_b: np.ndarray) -> bool:
    return len(set(zip(labels_a, labels_b))) == len(set(labels_a)) == len(set(labels_b))


def reference_kmeans(points: np.ndarray, k: int, rng) -> np.ndarray:
    """Return the lowest-inertia centroids from 20 randomly initialised runs of Lloyd's algorithm."""
    candidates = []
    for _ in range(20):
        centroids, labels = points[rng.choice(len(points), k, replace=False)], None
        while not np.array_equal(
            labels, labels := pairwise_distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        candidates.append(centroids)
    return min(
        candidates,
        key=lambda centroids: (
            pairwise_distances(points, centroids).min(axis=1) ** 2
        ).sum(),
    )


def test_low_density_shares_count_neighbours_across_segments(spark):
    points, _ = make_blobs([1500, 30], spread=1)
    segments = np.minimum(np.arange(len(points)) % 50, 1).astype(np.int32)
    is_low_density = (pairwise_distances(points, points) <= 1.5).sum(axis=1) < 50
    expected = np.array(
        [
            (
                segment_id,
                (segments == segment_id).sum(),
                is_low_density[segments == segment_id].mean(),
            )
            for segment_id in (0, 1)
        ]
    )
    blocks = make_point_blocks(spark, points, segment_id=segments)
    assert np.allclose(
        sorted(density.estimate_low_density_shares(blocks).collect()), expected
    )
    estimated_df = density.estimate_low_density_shares(
        blocks, make_segment_settings(sparse_share_error=0.063)
    )
    assert np.allclose(sorted(estimated_df.collect()), expected, atol=0.03)


def reference_hdbscan(points: np.ndarray, min_cluster_size: int) -> set[frozenset]:
    """Run brute-force HDBSCAN: merge pairs by mutual reachability distance and select the most stable clusters."""
    distances = np.maximum(pairwise_distances(points, points).round(6), 1e-6)
    core_distances = np.sort(distances)[:, min_cluster_size - 1]
    reachability = np.maximum(
        distances, np.maximum.outer(core_distances, core_distances)
    )
    labels, join_distances = np.arange(len(points)), core_distances.copy()
    selected: dict[frozenset, float] = {}
    for threshold in np.unique(reachability):
        merged_labels = labels.copy()
        for i, j in np.argwhere(
            (reachability == threshold) & (labels[:, None] != labels)
        ):
            merged_labels[merged_labels == merged_labels[j]] = merged_labels[i]
        for parent in set(merged_labels[merged_labels != labels]):
            children = [
                labels == label for label in set(labels[merged_labels == parent])
            ]
            clusters = [child for child in children if child.sum() >= min_cluster_size]
            for child in clusters if len(clusters) > 1 else ():
                members, stability = (
                    frozenset(np.flatnonzero(child)),
                    (1 / join_distances[child] - 1 / threshold).sum(),
                )
                if stability >= sum(
                    score for cluster, score in selected.items() if cluster <= members
                ):
                    selected = {
                        cluster: score
                        for cluster, score in selected.items()
                        if not cluster <= members
                    } | {members: stability}
            join_distances[
                (merged_labels == parent)
                & (~clusters[0] if len(clusters) == 1 else True)
            ] = threshold
        labels = merged_labels
        if len(set(labels)) == 1:
            return set(selected)
