"""Ridge logistic regression on a bounded, sparse training sample."""

from typing import NamedTuple

import numpy as np

RIDGE = 0.05
MAX_NEWTON_STEPS = 50

# Convergence threshold: stop once a step reduces the loss by less than this fraction.
TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """Sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a new matrix with ``values`` appended as the last column."""
        n_rows, n_cols = self.shape
        new_entries = (np.arange(n_rows), np.full(n_rows, n_cols), values)
        return SparseRows(
            *map(np.concatenate, zip(self, new_entries)), (n_rows, n_cols + 1)
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ vector``."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``X.T @ vector``."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def predict(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return the predicted probability for each row. The last weight is the intercept."""
    return np.exp(-np.logaddexp(0, -features.times(weights) - weights[-1]))


def fit_logistic(
    features: SparseRows,
    target: np.ndarray,
    counts: np.ndarray,
    reg_param: float = RIDGE,
) -> np.ndarray:
    """Fit the model weights with damped Newton-CG, using ``counts`` as sample weights."""
    design = features.with_column(np.ones(features.shape[0]))

    def loss(weights: np.ndarray) -> float:
        margins = design.times(weights)
        return (
            np.logaddexp(0, margins) - target * margins
        ) @ counts + reg_param / 2 * weights @ weights

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = predict(features, weights)
        gradient = (
            design.transposed_times((probs - target) * counts) + reg_param * weights
        )
        if not gradient.any():
            break
        step = _newton_step(design, probs * (1 - probs) * counts, reg_param, gradient)
        prev_loss = loss(weights)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights -= step
        if step @ gradient < TOLERANCE * prev_loss:
            break
    return weights


def _newton_step(
    design: SparseRows, curvature: np.ndarray, reg_param: float, gradient: np.ndarray
) -> np.ndarray:
    hessian_diag = (
        design._replace(values=np.square(design.values)).transposed_times(curvature)
        + reg_param
    )
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient / hessian_diag
    initial_error = error = residual @ direction
    for _ in range(len(gradient)):
        hessian_product = (
            design.transposed_times(curvature * design.times(direction))
            + reg_param * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        prev_error = error
        error = residual @ (residual / hessian_diag)
        if error < 1e-3 * initial_error:
            break
        direction = residual / hessian_diag + error / prev_error * direction
    return step
