"""Numerical optimization for minimizing a model's training loss."""

from collections import deque
from collections.abc import Callable

import numpy as np


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_steps: int = 150,
) -> np.ndarray:
    """Minimize a strictly convex loss from `x` using L-BFGS with backtracking line search."""
    (loss, gradient), history = loss_fn(x), deque(maxlen=12)
    for _ in range(max_steps):
        if np.abs(gradient).max() < 1e-2:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := loss_fn(x + direction))[0] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x
