"""L-BFGS minimisation of a smooth loss, for models fitted on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    steps: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with backtracking line search. The objective returns (loss, gradient)."""
    params, history = initial_params, deque(maxlen=8)
    loss, gradient = objective(params)
    for _ in range(steps):
        step = -_inverse_hessian_times(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        if (curvature := step @ (new_gradient - gradient)) > 1e-12:
            history.append((step, new_gradient - gradient, curvature))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return params


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ result / curvature)
        result -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    result *= curvature / (gradient_delta @ gradient_delta)
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_delta @ result / curvature) * step
    return result
