"""In-memory logistic regression on sparse features and probabilistic labels."""

from collections import deque
from typing import NamedTuple

import numpy as np

from boxframe.llm.label_model import sigmoid

_LBFGS_HISTORY_SIZE = 10


class CsrMatrix(NamedTuple):
    """Compressed sparse row matrix. Rows must be non-empty.

    Row ``i`` is stored in the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``.
    """

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * weights[self.columns], self.bounds[:-1])

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            self.values * np.repeat(row_weights, np.diff(self.bounds)),
            n_columns,
        )


def fit_logistic(
    features: CsrMatrix,
    targets: np.ndarray,
    prior_weights: np.ndarray,
    max_steps: int = 40,
) -> np.ndarray:
    """Fit weights with L-BFGS, minimising cross-entropy plus half the squared L2 distance from ``prior_weights``.

    Spark's estimator only accepts hard labels, and it standardises features, which would overweight rare words.
    """

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.times(weights)
        delta = weights - prior_weights
        loss = np.sum(np.logaddexp(0, margins) - targets * margins) + delta @ delta / 2
        return (
            loss,
            features.column_sums(sigmoid(margins) - targets, len(weights)) + delta,
        )

    weights, history = prior_weights, deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(weights)
    for _ in range(max_steps):
        if np.abs(gradient).max() < 1e-2:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
