"""Newton's method for ``penalty(w) + cost * loss(w)``, written as a generator so that many fits share each pass.

Each fit yields the weights at which to evaluate the loss and receives the sums over all rows. The caller can batch
the requests of hundreds of fits and evaluate them all in a single scan.
"""

from collections.abc import Generator
from typing import NamedTuple

import numpy as np

# A non-smooth loss is smoothed, less at each stage, until its duality gap is at most this fraction of the objective.
RELATIVE_GAP = 1e-3
_FIRST_SMOOTHING = 0.25
_SMOOTHING_FACTOR = 0.2
_LEAST_SMOOTHING = 1e-8
_MAX_STAGE_PASSES = 200


class LossSums(NamedTuple):
    """The loss and its derivatives at one weight vector, summed over all rows.

    Attributes:
        value: The smoothed loss, whose derivatives are ``gradient`` and ``hessian``.
        exact: The loss without smoothing.
        gap: The duality gap between ``exact`` and the linear lower bound with the same gradient.
    """

    value: float
    exact: float
    gap: float
    gradient: np.ndarray
    hessian: np.ndarray


class NotConvergedError(RuntimeError):
    """Raised when a fit fails to converge."""


class Solution(NamedTuple):
    """The optimal weights and their unsmoothed objective value."""

    weights: np.ndarray
    objective: float


def minimise(
    size: int, penalty: str, cost: float
) -> Generator[tuple[np.ndarray, float], LossSums, Solution]:
    """Minimise the objective starting from zero weights, yielding ``(weights, smoothing)`` evaluation requests.

    Raises:
        NotConvergedError: If the fit does not converge. Suboptimal weights are never returned.
    """
    start = np.zeros(size)
    smoothing = _FIRST_SMOOTHING
    prev_weights = None
    while True:
        weights, sums = yield from _descend(start, smoothing, penalty, cost)
        objective = float(_penalty(weights, penalty) + cost * sums.exact)
        if cost * sums.gap <= RELATIVE_GAP * objective:
            return Solution(weights, objective)
        if smoothing < _LEAST_SMOOTHING:
            raise NotConvergedError(
                f"A linear fit may still be {cost * sums.gap / objective:.2%} above its optimum."
            )
        # The minimiser is almost linear in the smoothing, so extrapolate to warm-start the next stage.
        start = (
            weights
            if prev_weights is None
            else weights + _SMOOTHING_FACTOR * (weights - prev_weights)
        )
        smoothing = smoothing * _SMOOTHING_FACTOR
        prev_weights = weights


def _descend(
    weights: np.ndarray, smoothing: float, penalty: str, cost: float
) -> Generator:
    """Run damped Newton steps at a fixed smoothing level and return the minimiser and its loss sums."""
    sums = yield weights, smoothing
    direction, step_size = None, 1.0
    for _ in range(_MAX_STAGE_PASSES):
        objective = _penalty(weights, penalty) + cost * sums.value
        if direction is None:
            direction, decrement = _newton_direction(
                weights, cost * sums.gradient, cost * sums.hessian, penalty
            )
        if (
            step_size * decrement <= 1e-9 * objective
            or decrement <= 1e-3 * cost * sums.gap
        ):
            return weights, sums
        trial = weights + step_size * direction
        trial_sums = yield trial, smoothing
        decrease_ratio = (
            objective - _penalty(trial, penalty) - cost * trial_sums.value
        ) / (step_size * decrement)
        if decrease_ratio > 1e-4:
            weights = trial
            sums = trial_sums
            direction = None
            step_size = 1.0
        else:
            step_size *= max(0.1, 0.5 / (1 - decrease_ratio))
    raise NotConvergedError(
        f"A linear fit did not converge in {_MAX_STAGE_PASSES} passes. Rescale its features."
    )


def _penalty(weights: np.ndarray, penalty: str) -> float:
    return np.abs(weights).sum() if penalty == "l1" else weights @ weights / 2


def _newton_direction(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalty: str
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the local quadratic model, and its predicted first-order decrease."""
    identity = np.eye(len(weights))
    if penalty == "l2":
        step = -np.linalg.solve(
            hessian + (1 + 1e-14 * hessian.trace()) * identity, gradient + weights
        )
        return step, -(gradient + weights) @ step
    hessian = hessian + 1e-10 * (1 + hessian.trace()) * identity
    step = _solve_lasso(hessian, gradient - hessian @ weights, weights) - weights
    return step, np.abs(weights).sum() - np.abs(weights + step).sum() - gradient @ step


def _solve_lasso(
    hessian: np.ndarray, linear: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise ``x'Hx/2 + linear'x + |x|`` using feature-sign search (Lee, Battle, Raina and Ng, 2006)."""
    x, signs = start, np.sign(start)
    for _ in range(10 * len(start)):
        active_set = np.flatnonzero(signs)
        candidate = np.zeros(len(start))
        candidate[active_set] = np.linalg.solve(
            hessian[active_set][:, active_set], -(linear + signs)[active_set]
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if len(sign_flips):
            step_sizes = x[sign_flips] / (x - candidate)[sign_flips]
            x = x + step_sizes.min() * (candidate - x)
            x[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        x = candidate
        inactive_gradient = np.where(signs, 0, hessian @ candidate + linear)
        steepest_idx = np.abs(inactive_gradient).argmax()
        if abs(inactive_gradient[steepest_idx]) <= 1 + 1e-7:
            break
        signs[steepest_idx] = -np.sign(inactive_gradient[steepest_idx])
    return x
