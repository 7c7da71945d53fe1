"""Gradient descent for the small classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(values / 2)) / 2


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay to zero and parameter lower bound ``lowest``."""
    params = start.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params = np.maximum(params - rate * (1 - step / steps) * direction, lowest)
    return params
