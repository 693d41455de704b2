"""Sparse logistic regression with a logit pairing penalty, fitted on a bounded-size sample."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-3
_MAX_STEP = 1.0
# Mostly negative pseudo-observations act as a prior on the bias, keeping it finite and negative even without data.
_PRIOR_EXAMPLES, _PRIOR_RATE = 1.0, 0.1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_ones(cls, column_indices: pa.ChunkedArray, n_columns: int) -> "SparseRows":
        """Build a multi-hot matrix with one row per list of column indices."""
        lengths = pc.list_value_length(column_indices).to_numpy()
        flat_indices = pc.list_flatten(column_indices).to_numpy()
        return cls(
            np.repeat(np.arange(len(lengths)), lengths),
            flat_indices,
            np.ones(len(flat_indices)),
            (len(lengths), n_columns),
        )

    def __sub__(self, other: "SparseRows") -> "SparseRows":
        array_pairs = zip(
            (self.rows, self.columns, self.values),
            (other.rows, other.columns, -other.values),
            strict=True,
        )
        return SparseRows(*map(np.concatenate, array_pairs), self.shape)

    def with_columns(self, column_mask: np.ndarray) -> "SparseRows":
        """Select the columns where ``column_mask`` is true."""
        entry_mask = column_mask[self.columns]
        new_indices = np.cumsum(column_mask) - 1
        shape = (self.shape[0], int(column_mask.sum()))
        return SparseRows(
            self.rows[entry_mask],
            new_indices[self.columns[entry_mask]],
            self.values[entry_mask],
            shape,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``A @ vector``."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Compute the transposed matrix-vector product ``A.T @ vector``."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def fit_paired_logistic(
    features: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    pair_weights: np.ndarray,
    lasso: np.ndarray,
    ridge: float,
    sample_weights: np.ndarray | None = None,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights w and a bias by accelerated proximal gradient descent, minimizing

    sample_weights @ log_loss(features, labels) + pair_weights @ (pair_diffs @ w)^2 + lasso @ w + ridge * |w|^2 / 2.

    ``sample_weights`` defaults to 1 for every example.
    """
    sample_weights = np.ones(len(labels)) if sample_weights is None else sample_weights
    # Feature screening: a feature's negative log loss gradient is bounded by its weighted label sum. If that sum does
    # not exceed the lasso penalty and no pair involves the feature, its optimal weight is exactly zero, so skip it.
    active_mask = features.transposed_times(sample_weights * labels) > lasso
    active_mask[pair_diffs.columns] = True
    features, pair_diffs, lasso = (
        features.with_columns(active_mask),
        pair_diffs.with_columns(active_mask),
        lasso[active_mask],
    )

    def compute_smooth_loss_and_gradient(
        params: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = features.times(weights) + bias
        logit_diffs = pair_diffs.times(weights)
        residuals = sample_weights * (sigmoid(logits) - labels)
        loss = np.sum(sample_weights * (np.logaddexp(0, logits) - labels * logits))
        loss += pair_weights @ logit_diffs**2 + ridge * weights @ weights / 2
        loss += _PRIOR_EXAMPLES * (np.logaddexp(0, bias) - _PRIOR_RATE * bias)
        gradient = (
            features.transposed_times(residuals)
            + pair_diffs.transposed_times(2 * pair_weights * logit_diffs)
            + ridge * weights
        )
        return loss, np.append(
            gradient, residuals.sum() + _PRIOR_EXAMPLES * (sigmoid(bias) - _PRIOR_RATE)
        )

    # Diagonal preconditioning: scale each step by inverse curvature so rare features converge as fast as common ones.
    pair_curvature = np.bincount(
        pair_diffs.columns, 2 * pair_weights[pair_diffs.rows], len(lasso)
    )
    curvature = np.append(
        features.transposed_times(sample_weights) / 4 + pair_curvature + ridge,
        sample_weights.sum() / 4 + 1,
    )
    lower_bounds = np.append(np.zeros(len(lasso)), -np.inf)
    l1_penalty = np.append(lasso, 0)
    params = lookahead = np.zeros(len(curvature))
    step_size, momentum_steps = 1.0, 0
    for _ in range(_MAX_ITERATIONS):
        loss, gradient = compute_smooth_loss_and_gradient(lookahead)
        while True:
            update = (
                np.maximum(
                    lookahead - step_size * (gradient + l1_penalty) / curvature,
                    lower_bounds,
                )
                - lookahead
            )
            if (
                compute_smooth_loss_and_gradient(lookahead + update)[0]
                <= loss
                + gradient @ update
                + curvature @ update**2 / (2 * step_size)
                + 1e-9
            ):
                break
            step_size /= 2
        previous_params, params = params, lookahead + update
        if np.abs(update * np.sqrt(curvature)).max() < _TOLERANCE * step_size:
            weights = np.zeros(len(active_mask))
            weights[active_mask] = params[:-1]
            return weights, float(params[-1])
        momentum_steps = (
            momentum_steps + 1
            if (curvature * update) @ (params - previous_params) > 0
            else 0
        )
        lookahead = params + momentum_steps / (momentum_steps + 3) * (
            params - previous_params
        )
        step_size = step_size * 1.1
    raise RuntimeError(
        f"The classifier has not settled after {_MAX_ITERATIONS} steps; raise its ridge or lasso."
    )
