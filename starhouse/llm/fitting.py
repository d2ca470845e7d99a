"""Utilities for fitting small linear models on bounded samples."""

from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def run_gradient_descent(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    learning_rate: float,
    steps: int,
) -> np.ndarray:
    """Minimise a convex loss with Nesterov accelerated gradient descent.

    ``learning_rate`` must be at most ``1 / L``, where ``L`` is the maximum curvature of the loss.
    """
    weights = lookahead = initial_weights
    for step in range(steps):
        new_weights = lookahead - learning_rate * gradient(lookahead)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
