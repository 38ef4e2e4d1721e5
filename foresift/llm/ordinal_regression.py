"""Cumulative-link regression (McCullagh, 1980): P(grade > k) = sigmoid(score - threshold k), on sparse 0/1 features."""

from collections import deque
from collections.abc import Callable

import numpy as np

from foresift.llm.arrays import sums

LBFGS_HISTORY_SIZE = 12
MAX_STEPS = 5000
RELATIVE_TOLERANCE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS, starting from ``point``, and return the solution.

    ``objective`` must return its value and gradient. Raises ``ArithmeticError`` if the solver does not converge.
    """
    value, gradient = objective(point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        while not (trial := objective(point + direction))[0] <= value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if value - trial[0] <= RELATIVE_TOLERANCE * max(value, 1):
            return point + direction
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    raise ArithmeticError(f"The fit has not converged after {MAX_STEPS} steps.")


def fit_cumulative_link(
    features: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    prior_scales: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the feature weights and ascending thresholds.

    ``grades`` must be numbered from 0, and every grade must occur. Example i has the features
    ``features[offsets[i]:offsets[i + 1]]``. Each weight has a normal prior with its own scale. The gaps between
    thresholds are fitted in log space, which keeps the thresholds ordered.
    """
    n_features = len(prior_scales)
    lengths = np.diff(offsets)

    def unpack_params(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.concatenate(
            [point[n_features : n_features + 1], np.exp(point[n_features + 1 :])]
        )
        return point[:n_features] * prior_scales, np.cumsum(gaps)

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(point)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = sums(weights[features], offsets)
        lower = edges[grades] - scores
        upper = edges[grades + 1] - scores
        loss = (
            np.logaddexp(0, lower)
            + np.logaddexp(0, -upper)
            - np.log(-np.expm1(lower - upper))
        )
        gap_term = 1 / np.expm1(upper - lower)
        grad_lower = sigmoid(lower) + gap_term
        grad_upper = -sigmoid(-upper) - gap_term
        grad_weights = np.bincount(
            features, np.repeat(-grad_lower - grad_upper, lengths), n_features
        )
        grad_edges = np.bincount(grades, grad_lower, len(edges)) + np.bincount(
            grades + 1, grad_upper, len(edges)
        )
        grad_gaps = np.cumsum(grad_edges[-2:0:-1])[::-1]
        grad_gaps[1:] *= np.diff(thresholds)
        std_weights = point[:n_features]
        return loss.sum() + std_weights @ std_weights / 2, np.concatenate(
            [grad_weights * prior_scales + std_weights, grad_gaps]
        )

    cum_probs = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    marginal_logits = np.log(cum_probs / (1 - cum_probs))
    initial_point = np.concatenate(
        [np.zeros(n_features), marginal_logits[:1], np.log(np.diff(marginal_logits))]
    )
    # A trial step may overflow, in which case the line search backtracks.
    with np.errstate(all="ignore"):
        return unpack_params(minimise(objective, initial_point))
