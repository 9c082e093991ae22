"""L-BFGS optimizer for the smooth convex losses of the linear models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    step, alphas = gradient.copy(), []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ step / (weight_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    weight_delta, grad_delta = history[-1]
    step *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for (weight_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += weight_delta * (alpha - grad_delta @ step / (weight_delta @ grad_delta))
    return step


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_weights: int,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS from zero until the gradient norm falls to ``tolerance`` times its initial value.

    ``objective`` maps ``num_weights`` weights to the loss and gradient. It must be strictly convex.
    """
    weights = np.zeros(num_weights)
    loss, gradient = objective(weights)
    target_norm = tolerance * np.linalg.norm(gradient)
    history = deque(maxlen=_HISTORY_SIZE)
    while np.linalg.norm(gradient) > target_norm:
        step = _quasi_newton_step(gradient, history)
        new_loss, new_gradient = objective(weights - step)
        while new_loss >= loss - _SUFFICIENT_DECREASE * (step @ gradient):
            if np.linalg.norm(step) < _MIN_STEP_SIZE:
                return weights
            step /= 2
            new_loss, new_gradient = objective(weights - step)
        history.append((-step, new_gradient - gradient))
        weights = weights - step
        loss = new_loss
        gradient = new_gradient
    return weights
