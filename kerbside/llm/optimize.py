"""Limited-memory BFGS (L-BFGS) for the text models' small, smooth loss functions."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 8


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow for large positive or negative inputs."""
    return np.exp(-np.logaddexp(0.0, -values))


def minimize(
    objective: Objective,
    params: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize `objective` from `params` until the relative improvement is at most `tolerance`.

    `objective` returns the loss and its gradient.
    """
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return params
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= tolerance * abs(loss):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
