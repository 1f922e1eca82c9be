"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with learning rate decay, clipping the parameters to the lower bound `lowest`."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        step_size = rate * min(1, 2 * (1 - step / (steps + 1)))
        params = np.maximum(params - step_size * direction, lowest)
    return params
