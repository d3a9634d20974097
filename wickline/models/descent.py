"""L-BFGS with a strong Wolfe line search (Nocedal and Wright, algorithms 7.4, 3.5 and 3.6), using MLlib's settings.

The optimizer only selects the next weights to evaluate. The caller computes the loss and gradient as a Spark job.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

HISTORY_SIZE = 10
MAX_LINE_SEARCH_STEPS = 10
WOLFE_C1 = 1e-4
WOLFE_C2 = 0.9
TOLERANCE = 1e-6
PATIENCE = 20

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class LineSearchTrial(NamedTuple):
    """The loss and gradient at a step `length` along the search direction. `slope` is the directional derivative."""

    length: float
    loss: float
    gradient: np.ndarray
    slope: float


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over (step, gradient delta) pairs, ordered newest first."""
    direction, alphas = -gradient, []
    for step, grad_delta in history:
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[0]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in reversed(history):
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _cubic_interpolate(*endpoints: LineSearchTrial) -> float:
    """Return the minimizer of the cubic through two trials, clipped to the middle 80% of the interval."""
    left, right = sorted(endpoints, key=lambda trial: trial.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1**2 - left.slope * right.slope)
    return right.length - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )


def _line_search(
    evaluate_step: Callable[[float], LineSearchTrial],
    start: LineSearchTrial,
    step_length: float,
) -> LineSearchTrial | None:
    """Find a step satisfying the strong Wolfe conditions by bracketing, then zooming. Return None on failure."""
    best = start
    bracket_end = None
    trials_left = MAX_LINE_SEARCH_STEPS
    while trials_left:
        trial = evaluate_step(
            _cubic_interpolate(best, bracket_end) if bracket_end else step_length
        )
        was_unbracketed = bracket_end is None
        if (
            not trial.loss <= start.loss + WOLFE_C1 * trial.length * start.slope
            or trial.loss >= best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= WOLFE_C2 * abs(start.slope):
            return trial
        elif (
            trial.slope * (1 if was_unbracketed else bracket_end.length - best.length)
            >= 0
        ):
            best, bracket_end = trial, best
        else:
            best, step_length = trial, 1.5 * step_length
        trials_left = (
            MAX_LINE_SEARCH_STEPS
            if was_unbracketed and bracket_end
            else trials_left - 1
        )
    return None


def minimize(objective: Objective, weights: np.ndarray, max_steps: int) -> np.ndarray:
    """Minimize `objective` and return the weights after `max_steps` steps, or earlier if the loss stops improving."""

    def evaluate_step(step_length: float) -> LineSearchTrial:
        new_loss, new_gradient = objective(weights + step_length * direction)
        return LineSearchTrial(
            step_length, new_loss, new_gradient, new_gradient @ direction
        )

    loss, gradient = objective(weights)
    history = deque(maxlen=HISTORY_SIZE)
    losses = [loss]
    while len(losses) <= max_steps and np.linalg.norm(gradient) > max(
        TOLERANCE * loss, 1e-8
    ):
        direction = _lbfgs_direction(gradient, history)
        start = LineSearchTrial(0.0, loss, gradient, gradient @ direction)
        step_length = 1.0 if len(losses) > 1 else 1 / np.linalg.norm(direction)
        if start.slope < 0 and (
            accepted := _line_search(evaluate_step, start, step_length)
        ):
            new_weights = weights + accepted.length * direction
            history.appendleft((new_weights - weights, accepted.gradient - gradient))
            weights, loss, gradient = new_weights, accepted.loss, accepted.gradient
            losses.append(loss)
        elif history:
            history.clear()
        else:
            break
        if len(losses) > PATIENCE and losses[-PATIENCE] - loss <= TOLERANCE * losses[0]:
            break
    return weights
