"""Logistic regression for the small, sparse training sets of the toxicity classifier chain."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

NEWTON_STEPS = 40
CONJUGATE_STEPS = 40
PRECISION = 1e-3
# The intercept is regularised towards this value, so predictions default to a low probability.
PRIOR_LOGIT = -3.0


class SparseRows(NamedTuple):
    """Sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Return a matrix containing only the entries selected by ``mask``."""
        return SparseRows(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    sparse: SparseRows,
    dense: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse and dense feature weights that minimise L2-regularised log loss on ``train_mask`` rows.

    The first dense feature must be the constant 1 (the intercept). Uses Newton's method with a backtracking
    line search that halves each step until the loss no longer increases.
    """
    n_sparse = sparse.shape[1]
    transposed = sparse.transposed()
    prior = np.zeros(n_sparse + dense.shape[1])
    prior[n_sparse] = PRIOR_LOGIT

    def forward(weights: np.ndarray) -> np.ndarray:
        return sparse.times(weights[:n_sparse]) + dense @ weights[n_sparse:]

    def backward(row_values: np.ndarray) -> np.ndarray:
        return np.concatenate([transposed.times(row_values), row_values @ dense])

    def loss(weights: np.ndarray) -> float:
        logits = forward(weights)
        row_losses = np.logaddexp(0, logits) - labels * logits
        return (
            train_mask @ row_losses + l2_penalty / 2 * np.square(weights - prior).sum()
        )

    weights = prior
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(forward(weights))
        gradient = backward(train_mask * (probs - labels)) + l2_penalty * (
            weights - prior
        )
        curvature = train_mask * probs * (1 - probs)
        if np.abs(gradient).max() < PRECISION:
            break
        step = _conjugate_gradient(
            lambda v: backward(curvature * forward(v)) + l2_penalty * v, gradient
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights[:n_sparse], weights[n_sparse:]


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system by conjugate gradients, stopping once the relative residual is below 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(CONJUGATE_STEPS):
        product = matvec(direction)
        residual_sq = residual @ residual
        step_size = residual_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 0.01 * (rhs @ rhs):
            break
        direction = residual + (residual @ residual) / residual_sq * direction
    return solution
