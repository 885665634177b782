"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np

# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SMOOTHING = 0.9, 0.99


def minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run deterministic full-batch Adam with linear learning rate decay, clipping weights at `lower_bound`."""
    weights = initial_weights.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = _SMOOTHING * second_moment + (1 - _SMOOTHING) * gradient**2
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SMOOTHING**step)) + 1e-9)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - step / (steps + 1)) * direction, lower_bound
        )
    return weights
