"""Linear SVM training on a bounded sample of sparse rows, with probability calibration."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillprint.runtime.parallel import register_pickle_by_value

_MAX_EPOCHS = 2000


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``n`` is the slice ``bounds[n]:bounds[n + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. There must be one term per stored value."""
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        row_sums = np.zeros(len(self.bounds) - 1)
        row_sums[nonempty_rows] = np.add.reduceat(
            terms, self.bounds[nonempty_rows], dtype=float
        )
        return row_sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.sums(self.values * weights[self.columns])

    def scaled(self, factors: np.ndarray, normalize: bool) -> SparseRows:
        """Multiply each column by its factor, then optionally L2-normalize each row."""
        values = self.values * factors[self.columns]
        if normalize:
            values /= np.repeat(
                np.maximum(np.sqrt(self.sums(values**2)), 1e-12), np.diff(self.bounds)
            )
        return SparseRows(self.bounds, self.columns, values)

    def one_by_one(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each row's columns and values, downcast to 32 bits to halve memory use."""
        columns = self.columns.astype(np.int32)
        values = self.values.astype(np.float32)
        return [
            (columns[start:stop], values[start:stop])
            for start, stop in pairwise(self.bounds)
        ]


def fit_linear_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: Sequence[float],
    cost: float,
    n_features: int,
    seed: int,
    tolerance: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``(|weights|^2 + bias^2 / bias_scale) / 2 + cost * sum(hinge loss)``.

    Uses dual coordinate descent (Hsieh et al., 2008): each step solves for one row's dual variable
    within ``[0, cost]`` and updates the weights along that row. Rows whose dual variable stays at a
    bound are skipped until the active set converges (shrinking), and training stops when a full
    pass finds no violation above ``tolerance``. ``bias_scale`` is the mean L2 norm of the rows,
    and at least 1. If the bias were regularised more strongly, common features would act as a proxy
    for it and texts without them would be misclassified.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    alphas = [0.0] * len(rows)
    squared_norms = [float(values @ values) for _, values in rows]
    bias_scale = max(float(np.sqrt(squared_norms).sum()) / max(len(rows), 1), 1)
    rng = np.random.default_rng(seed)
    active = range(len(rows))
    for _ in range(_MAX_EPOCHS):
        updated_rows, max_violation = [], 0.0
        for row in rng.permutation(active).tolist():
            columns, values = rows[row]
            gradient = signs[row] * (float(weights.take(columns) @ values) + bias) - 1
            new_alpha = min(
                max(alphas[row] - gradient / (squared_norms[row] + bias_scale), 0.0),
                cost,
            )
            if step := (new_alpha - alphas[row]) * signs[row]:
                alphas[row], max_violation = new_alpha, max(
                    max_violation, abs(gradient)
                )
                weights[columns] += step * values
                bias += step * bias_scale
                updated_rows.append(row)
        if max_violation <= tolerance and len(active) == len(rows):
            return weights, bias
        active = updated_rows if max_violation > tolerance else range(len(rows))
    warnings.warn(
        f"The hinge-loss fit has not converged after {_MAX_EPOCHS} passes",
        RuntimeWarning,
        stacklevel=2,
    )
    return weights, bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept that map margins to log-odds (Platt, 1999). Both classes must be present.

    If there is too little data to fit a positive slope, fall back to a slope of 1 and shift the
    margins so that their mean equals the prior log-odds.
    """
    n_positive = sample_weights[labels == 1].sum()
    n_negative = sample_weights[labels == 0].sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return sample_weights @ (
            np.logaddexp(0, inputs @ params) - targets * (inputs @ params)
        )

    prior_log_odds = np.log(n_positive / n_negative)
    params = np.array([0.0, prior_log_odds])
    while True:
        probabilities = sigmoid(inputs @ params)
        hessian = (
            inputs.T * sample_weights * probabilities * (1 - probabilities)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (sample_weights * (targets - probabilities))
        )
        best_params = min(
            (params + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(best_params) > loss(params) - 1e-9:
            return (
                tuple(params)
                if params[0] > 0
                else (1.0, prior_log_odds - np.average(margins, weights=sample_weights))
            )
        params = best_params


register_pickle_by_value(__name__)
