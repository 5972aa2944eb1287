"""Utilities for fitting a small linear classifier from bounded-size summary statistics."""

from collections.abc import Callable

import numpy as np

# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    num_weights: int,
    l1: float = 0.0,
    steps: int = 600,
    learning_rate: float = 0.1,
) -> np.ndarray:
    """Run full-batch Adam from zero weights with linear learning rate decay.

    The last weight is the bias. ``l1`` regularises the other weights with a proximal step (soft
    thresholding), which sets uninformative ones to exactly zero.
    """
    weights, first_moment, second_moment = np.zeros((3, num_weights))
    penalty = np.append(np.full(num_weights - 1, l1), 0)
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment = _MEAN_DECAY * first_moment + (1 - _MEAN_DECAY) * grad
        second_moment = _SQUARE_DECAY * second_moment + (1 - _SQUARE_DECAY) * grad**2
        grad_rms = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8
        step_size = learning_rate * (1 - step / (steps + 1)) / grad_rms
        updated = weights - step_size * first_moment / (1 - _MEAN_DECAY**step)
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * penalty, 0
        )
    return weights
