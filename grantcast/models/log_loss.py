"""Minimise the mean log-loss plus an elastic-net penalty by proximal Newton steps.

Each step takes one pass over the data, and a fit takes about six regardless of the penalty (Lee,
Sun and Saunders 2014). Coefficient 0 is the intercept, which is never penalised.
"""

from __future__ import annotations

import numpy as np

from grantcast.operators.iteration import Solver

_MAX_PASSES = 200


def loss_terms(
    log_odds: np.ndarray, target: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return total cross-entropy and its per-row first and second derivatives w.r.t. log-odds."""
    magnitude = np.abs(log_odds)
    max_prob = 1 / (1 + np.exp(-magnitude))
    loss = magnitude.sum() / 2 - np.log(max_prob).sum() + (0.5 - target) @ log_odds
    return (
        loss,
        np.copysign(max_prob - 0.5, log_odds) + (0.5 - target),
        max_prob * (1 - max_prob),
    )


def log_loss_sums(block: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the row count, loss, gradient and Hessian of a (target, 1, features) block."""
    target, design = block[:, 0], block[:, 1:]
    loss, residual, weight = loss_terms(design @ coefficients, target)
    return np.concatenate(
        [[len(block), loss], residual @ design, *(design.T * weight) @ design]
    )


def minimise_log_loss(
    start: np.ndarray, lasso: float = 0.0, ridge: float = 0.0, tolerance: float = 1e-7
) -> Solver:
    """Solve for the coefficients and return them with their objective.

    Stops once a step improves the loss summed over all rows by less than ``tolerance``. This keeps
    the coefficients finite when the classes are linearly separable.
    """
    penalised = np.arange(len(start)) > 0
    lasso = lasso * penalised
    ridge = ridge * penalised
    point = start
    step = np.zeros_like(start)
    best_objective = np.inf
    for _ in range(_MAX_PASSES):
        sums = yield point
        num_rows, means = sums[0], sums[1:] / sums[0]
        objective = means[0] + lasso @ np.abs(point) + ridge @ point**2 / 2
        if not objective <= best_objective + 1e-12:
            step = step / 2
            point = point - step
            continue
        best_objective = objective
        gradient = means[1 : 1 + len(point)] + ridge * point
        hessian = means[1 + len(point) :].reshape(len(point), -1) + np.diag(ridge)
        step = _proximal_step(point, gradient, hessian, lasso)
        gain = lasso @ (np.abs(point) - np.abs(point + step)) - gradient @ step
        if abs(gain) < 1e-24:
            return point, objective
        point = point + step
        if gain < max(tolerance / num_rows, 1e-15):
            return point, objective - gain / 2
    raise ArithmeticError(f"the logistic fit did not converge in {_MAX_PASSES} passes")


def _proximal_step(
    point: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, lasso: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic model plus the L1 penalty using feature-sign search."""
    current = point.copy()
    sign = np.sign(point)
    min_violation = np.inf
    for _ in range(20 * len(point)):
        active = (sign != 0) | (lasso == 0)
        model_grad = gradient + hessian @ (current - point) + lasso * sign
        target = current.copy()
        target[active] -= _least_norm_solve(
            hessian[np.ix_(active, active)], model_grad[active]
        )
        crossing = np.flatnonzero((lasso > 0) & (target * sign < 0))
        if len(crossing):
            step_sizes = current[crossing] / (current[crossing] - target[crossing])
            first_crossing = crossing[np.argmin(step_sizes)]
            current += step_sizes.min() * (target - current)
            current[first_crossing] = sign[first_crossing] = 0
            continue
        current = target
        model_grad = gradient + hessian @ (current - point)
        kkt_violation = np.where(active, 0, np.abs(model_grad) - lasso)
        min_violation = min(min_violation, kkt_violation.max())
        if min_violation <= 1e-15:
            break
        sign[kkt_violation.argmax()] = -np.sign(model_grad[kkt_violation.argmax()])
    # Rounding error can make collinear features cycle indefinitely, which is not a failure.
    if min_violation > 1e-9:
        raise ArithmeticError(
            "the search for the signs of the coefficients did not converge"
        )
    return current - point


def _least_norm_solve(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution: collinear features share weight, constant ones get zero."""
    norms = np.sqrt(np.diag(hessian))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    return (
        scale
        * np.linalg.lstsq(
            hessian * np.outer(scale, scale), gradient * scale, rcond=1e-12
        )[0]
    )
