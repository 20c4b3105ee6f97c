"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

Each text has one latent score, and ``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from searchtide.llm.kernels.arrays import sigmoid

MAX_ITERATIONS = 60
LBFGS_HISTORY_SIZE = 8


class CsrMatrix(NamedTuple):
    """A compressed sparse row (CSR) matrix. Every row must be non-empty."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.columns] * self.values, self.offsets[:-1])

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(row_weights, np.diff(self.offsets)) * self.values
        )


def fit_cumulative_link(
    feature_matrix: CsrMatrix, labels: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and ascending thresholds that maximise the penalised likelihood.

    ``labels`` encodes two or more grades as integers from 0. The thresholds are parameterised as
    the first threshold and the logarithms of the gaps, which keeps them ordered.
    """
    n_thresholds = labels.max()

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[n_thresholds:], np.cumsum(
            [parameters[0], *np.exp(parameters[1:n_thresholds])]
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(parameters)
        edges = np.array([-np.inf, *thresholds, np.inf])
        scores = feature_matrix.times(weights)
        lower = edges[labels] - scores
        upper = edges[labels + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        gap_correction = 1 / gap_factor - 1
        grad_lower = sigmoid(lower) + gap_correction
        grad_upper = -sigmoid(-upper) - gap_correction
        grad_thresholds = (
            np.bincount(labels, grad_upper)[:-1] + np.bincount(labels, grad_lower)[1:]
        )
        grad_log_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *np.diff(thresholds),
        ]
        grad_weights = ridge * weights - feature_matrix.transposed_times(
            grad_lower + grad_upper
        )
        return losses.sum() + ridge / 2 * weights @ weights, np.concatenate(
            [grad_log_gaps, grad_weights]
        )

    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    prior_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_parameters = np.concatenate(
        [
            prior_logits[:1],
            np.log(np.diff(prior_logits)),
            np.zeros(feature_matrix.columns.max() + 1),
        ]
    )
    return unpack(_minimise_lbfgs(objective, initial_parameters))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], parameters: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(parameters)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while -(gradient @ step) > 1e-6 * loss:
            with np.errstate(all="ignore"):
                new_loss, new_gradient = objective(parameters + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        parameters = parameters + step
        loss = new_loss
        gradient = new_gradient
    return parameters


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
