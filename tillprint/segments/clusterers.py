"""Per-block NumPy computations for k-means and Gaussian mixture models.

Both models reduce a block of points to a cost and a small array of moments (sufficient statistics).
:mod:`fitting` sums these across blocks on the cluster, and the totals determine the updated model.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillprint.operators.blocks import arrow_to_matrix
from tillprint.runtime.parallel import register_pickle_by_value

VARIANCE_FLOOR = 1e-6


class PointBlock:
    """A block of points with their linear and quadratic terms, so that scoring is a matrix product."""

    def __init__(self, vectors: pa.Array | np.ndarray):
        self.rows = (
            vectors if isinstance(vectors, np.ndarray) else arrow_to_matrix(vectors)
        )
        self.squared_norms = (self.rows**2).sum(axis=1)
        self.linear = np.ascontiguousarray(
            np.vstack([np.ones(len(self.rows)), self.rows.T])
        )

    @cached_property
    def quadratic(self) -> np.ndarray:
        """The pairwise products of the linear terms, with shape ``(n_terms, n_points)``."""
        return np.vstack([term * self.linear[i:] for i, term in enumerate(self.linear)])

    def remoteness(self, centres: np.ndarray) -> np.ndarray:
        """Return squared distances minus each point's squared norm, which does not affect the nearest centre."""
        flat_centres = centres.reshape(-1, centres.shape[-1])
        coefficients = np.concatenate(
            [(flat_centres**2).sum(axis=1, keepdims=True), -2 * flat_centres], axis=1
        )
        return (coefficients @ self.linear).reshape(*centres.shape[:-1], len(self.rows))

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return squared Euclidean distances with shape ``(n_centres, n_points)``."""
        distances = self.remoteness(centres)
        distances += self.squared_norms
        return np.maximum(distances, 0, out=distances)


def one_hot(labels: np.ndarray, k: int) -> np.ndarray:
    return (labels == np.arange(k)[:, None]).astype(float)


def _softmax_and_logsumexp(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp over components, given log scores with one row per component."""
    max_scores = scores.max(axis=-2, keepdims=True)
    # Clip the exponents to avoid subnormal floats, which are very slow.
    probs = scores - max_scores
    np.exp(np.maximum(probs, -300, out=probs), out=probs)
    total = probs.sum(axis=-2, keepdims=True)
    probs /= total
    return probs, (max_scores + np.log(total))[..., 0, :]


@dataclass(frozen=True, eq=False)
class KMeans:
    centres: np.ndarray

    def labels(self, points: PointBlock) -> np.ndarray:
        """Return the index of each point's nearest centre. Ties go to the lowest index."""
        return points.squared_distances(self.centres).argmin(axis=0)

    @property
    def parameters(self) -> np.ndarray:
        return self.centres

    @staticmethod
    def statistics(
        parameters: np.ndarray, points: PointBlock, weights: np.ndarray
    ) -> list:
        """Return the weighted sum of squared distances and per-cluster counts and sums for each stacked model."""
        n_models, k, _ = parameters.shape
        partial_distances = points.remoteness(parameters)
        min_partial_distances = partial_distances.min(axis=1)
        is_member = partial_distances == min_partial_distances[:, None]
        if np.count_nonzero(is_member) > min_partial_distances.size:
            is_member &= is_member.cumsum(axis=1) == 1
        moments = (
            is_member.reshape(n_models * k, -1).astype(float)
            @ (points.linear * weights).T
        )
        costs = (
            np.maximum(min_partial_distances + points.squared_norms, 0)
            @ weights.ravel()
        )
        return [costs, moments.reshape(n_models, k, -1)]

    def updated(self, moments: np.ndarray) -> KMeans:
        """Return a model with each centre moved to the mean of its points. Empty clusters keep their centre."""
        counts, sums = moments[:, :1], moments[:, 1:]
        return KMeans(
            np.divide(sums, counts, out=self.centres.copy(), where=counts > 0)
        )

    def excess_cost(self, moments: np.ndarray) -> float:
        """Return the reduction in the sum of squared distances from moving each centre to the mean of its points."""
        return float(
            moments[:, 0]
            @ ((self.updated(moments).centres - self.centres) ** 2).sum(axis=1)
        )

    def reordered(self, order: np.ndarray) -> KMeans:
        return KMeans(self.centres[order])


@dataclass(frozen=True, eq=False)
class GaussianMixture:
    shares: np.ndarray
    centres: np.ndarray
    covariances: np.ndarray

    @cached_property
    def parameters(self) -> np.ndarray:
        """The coefficients of the quadratic terms in each component's weighted log-density."""
        k, n_features = self.centres.shape
        centring = np.concatenate(
            [-self.centres[:, :, None], np.tile(np.eye(n_features), (k, 1, 1))], 2
        )
        quadratic_forms = (
            -centring.transpose(0, 2, 1)
            @ np.linalg.solve(self.covariances, centring)
            / 2
        )
        quadratic_forms[:, 0, 0] += (
            np.log(self.shares) - np.linalg.slogdet(2 * np.pi * self.covariances)[1] / 2
        )
        row_idx, col_idx = np.triu_indices(n_features + 1)
        return quadratic_forms[:, row_idx, col_idx] * np.where(row_idx == col_idx, 1, 2)

    def labels(self, points: PointBlock) -> np.ndarray:
        return (self.parameters @ points.quadratic).argmax(axis=0)

    def posterior(self, points: PointBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the membership probabilities, with shape ``(k, n_points)``, and each point's log-density."""
        return _softmax_and_logsumexp(self.parameters @ points.quadratic)

    @staticmethod
    def statistics(
        parameters: np.ndarray, points: PointBlock, weights: np.ndarray
    ) -> list:
        """Return the weighted negative log-likelihood and moments up to second order for each stacked model."""
        n_models, k, n_terms = parameters.shape
        scores = (parameters.reshape(-1, n_terms) @ points.quadratic).reshape(
            n_models, k, len(points.rows)
        )
        memberships, log_densities = _softmax_and_logsumexp(scores)
        memberships *= weights
        moments = memberships.reshape(n_models * k, -1) @ points.quadratic.T
        return [
            -(log_densities * weights).sum(axis=1),
            moments.reshape(parameters.shape),
        ]

    @classmethod
    def updated(cls, moments: np.ndarray) -> GaussianMixture:
        """Return the maximum-likelihood mixture for the given moments (the M-step)."""
        n_linear_terms = int(np.sqrt(2 * moments.shape[1]))
        row_idx, col_idx = np.triu_indices(n_linear_terms)
        counts = moments[:, 0] + 1e-12
        means = np.zeros((len(moments), n_linear_terms, n_linear_terms))
        means[:, row_idx, col_idx] = means[:, col_idx, row_idx] = (
            moments / counts[:, None]
        )
        centres = means[:, 0, 1:]
        covariances = means[:, 1:, 1:] - centres[:, :, None] * centres[:, None, :]
        return cls(
            counts / counts.sum(),
            centres,
            covariances + VARIANCE_FLOOR * np.eye(n_linear_terms - 1),
        )

    def reordered(self, order: np.ndarray) -> GaussianMixture:
        return GaussianMixture(
            self.shares[order], self.centres[order], self.covariances[order]
        )

    def bic(self, log_likelihood: float, n_points: int) -> float:
        n_parameters = self.parameters.size - 1
        return float(-2 * log_likelihood + n_parameters * np.log(n_points))


Clusterer = KMeans | GaussianMixture

register_pickle_by_value(__name__)
