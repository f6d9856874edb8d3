"""Minimise ``|w|^2 / 2 + cost * sum(max(0, 1 - y * margin))`` exactly, in few passes over the data.

Blocks hold ``y * (1, features)``, so a row's *residual* is ``1 - row @ coefficients``. Newton's
method runs on a hinge loss smoothed over a band of residuals that narrows between passes
(Chapelle 2007). Once the rows near the hinge point fit in a bounded working set, the problem is
solved for them with all other rows fixed on their side. The next pass verifies that none crossed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from grantcast.operators.iteration import Solver

WORKING_SET_ROWS = 1024

_MIN_BAND_WIDTH = 1e-9
_MAX_PASSES = 300


class HingeQuery(NamedTuple):
    """Trial points to evaluate, with an optional working set request.

    The working set holds the rows whose absolute residual at ``focus`` is below ``reach``.
    """

    trials: np.ndarray
    band: float
    focus: np.ndarray | None = None
    reach: float = 0.0


def hinge_sums(
    block: np.ndarray, query: HingeQuery
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return losses and derivative terms per trial point, and the working set if small enough."""
    sums, band = [], query.band
    for residual in 1 - query.trials @ block.T:
        in_band = np.flatnonzero(np.abs(residual) < band)
        active = block[in_band]
        active_residual = residual[in_band]
        slope = (residual >= band).astype(float)
        active_losses = np.maximum(active_residual, 0), (
            active_residual + band
        ) ** 2 / (4 * band)
        losses = slope @ residual + np.sum(active_losses, axis=1)
        slope[in_band] = 0.5
        sums.append(
            np.concatenate(
                [losses, slope @ block, active_residual @ active, *active.T @ active]
            )
        )
    if query.focus is None:
        return np.array(sums), None
    residual = 1 - block @ query.focus
    is_violator = residual >= query.reach
    active = block[np.abs(residual) < query.reach]
    weighted_rows = np.column_stack([np.ones(len(active)), active])
    return np.array(sums), _working_set(
        np.append(is_violator.sum(), is_violator @ block), weighted_rows
    )


def add_hinge_sums(first: tuple, second: tuple) -> tuple[np.ndarray, np.ndarray | None]:
    """Merge two ``hinge_sums`` results, dropping the working set if it exceeds its size limit."""
    sums = first[0] + second[0]
    left = first[1]
    right = second[1]
    if left is None or right is None:
        return sums, None
    return sums, _working_set(left[0] + right[0], np.concatenate([left[1:], right[1:]]))


def _working_set(
    violator_totals: np.ndarray, weighted_rows: np.ndarray
) -> np.ndarray | None:
    """Deduplicate the active rows into a working set, or return None if there are too many.

    Row 0 holds the count and sum of the margin violators outside the working set. Each remaining
    row is a distinct active row prefixed with its count.
    """
    rows = np.ascontiguousarray(weighted_rows[:, 1:])
    row_bytes = rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel()
    _, unique_idx, inverse = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    if len(unique_idx) > WORKING_SET_ROWS:
        return None
    return np.vstack(
        [
            violator_totals,
            np.column_stack(
                [np.bincount(inverse, weighted_rows[:, 0]), rows[unique_idx]]
            ),
        ]
    )


class _Trial:
    """A trial point with its aggregated loss terms. Objectives are divided by the cost."""

    def __init__(self, point: np.ndarray, sums: np.ndarray, ridge: np.ndarray):
        self.point, self.ridge = point, ridge
        self.objective, self.smooth_objective = sums[:2] + ridge @ point**2 / 2
        terms = sums[2:].reshape(-1, len(point))
        self.pull = terms[0]
        self.drift = terms[1]
        self.gram = terms[2:]

    def varied_rows(self) -> float:
        """Estimate the number of distinct rows in the band; duplicates of one row do not count."""
        return float(np.linalg.eigvalsh(self.gram)[(len(self.point) - 1) // 2])

    def newton_step(self, band: float) -> tuple[np.ndarray, float]:
        """Return the Newton step and predicted gain for ``band``, if no row changes loss region."""
        gradient = self.ridge * self.point - self.pull - self.drift / (2 * band)
        hessian = np.diag(self.ridge) + self.gram / (2 * band)
        hessian[0, 0] = hessian[0, 0] or self.ridge[-1]
        step = -_solve(hessian, gradient)
        return step, -gradient @ step


def minimise_hinge_loss(width: int, cost: float) -> Solver:
    """Solve for the intercept and ``width`` weights, and return them with their objective."""
    ridge = np.array([0.0] + [1 / cost] * width)
    # The last two points are intercept-only, which is the exact optimum when the signal is weak.
    query = HingeQuery(np.outer([0, 1, -1], np.eye(width + 1)[0]) + 0.0, band=2.0)
    lower_bound = 0.0
    best = None
    previous = []
    step_sizes = np.ones(1)
    for _ in range(_MAX_PASSES):
        sums, working_set = yield query
        trials = [
            _Trial(point, totals, ridge) for point, totals in zip(query.trials, sums)
        ]
        for trial in trials:
            if best is None or trial.objective < best.objective * (1 - 1e-14):
                best = trial
        if best.objective <= lower_bound * (1 + 1e-12):
            break

        current = min(previous + trials, key=lambda trial: trial.smooth_objective)
        band = query.band
        step, gain = current.newton_step(band)
        converged = gain < 1e-13 * current.objective or step_sizes[0] < 1e-15
        if converged and band == _MIN_BAND_WIDTH:
            break
        effective_rows = current.varied_rows()
        shrink_factor = (
            16
            if converged
            else 4 if gain < band * max(effective_rows - width, 0.01) / 2 else 1
        )
        if shrink_factor > 1 and band > _MIN_BAND_WIDTH:
            band = max(band / shrink_factor, _MIN_BAND_WIDTH)
            max_step = 1.0
            previous = []
            step, _ = current.newton_step(band)
        else:
            max_step = step_sizes[-1] / 2 if current in previous else 1.0
            previous = [current]

        # The Hessian is unreliable with few rows in the band, so also try very short steps.
        safe_step = (
            band / (2 * np.linalg.norm(step) + band)
            if effective_rows < 5 * len(ridge)
            else 1.0
        )
        step_sizes = np.geomspace(max_step, min(max_step / 5, safe_step), 4)
        points = current.point + step_sizes[:, None] * step
        if working_set is not None:
            proposal, bound = _solve_working_set(working_set, query.focus, ridge)
            lower_bound = max(bound, lower_bound)
            query = HingeQuery(
                np.vstack([points, proposal]), band, best.point, query.reach
            )
        elif effective_rows / shrink_factor <= 2 * WORKING_SET_ROWS:
            query = HingeQuery(
                points, band, points[0] if safe_step == 1 else best.point, band
            )
        else:
            query = HingeQuery(points, band)
    else:
        raise ArithmeticError(
            f"the fit at cost {cost} did not converge in {_MAX_PASSES} passes"
        )
    return best.point, cost * best.objective


def _solve_working_set(
    working_set: np.ndarray, start: np.ndarray, ridge: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run an interior-point method on the active rows plus the centroid of the other violators.

    This objective never exceeds the full objective, so its minimum is returned as a lower bound.
    """
    weight = working_set[:, 0]
    rows = working_set[:, 1:].copy()
    rows[0] /= max(weight[0], 1)
    weight, rows = weight[weight > 0], rows[weight > 0]
    point = start
    step_size = 1.0
    residual = 1 - rows @ start
    slacks = np.maximum([-residual, residual], 0) + 1 / weight
    duals = np.array([weight, weight]) / 2
    for _ in range(100 if len(rows) else 0):
        objective = ridge @ point**2 / 2 + weight @ np.maximum(1 - rows @ point, 0)
        duality_gap = np.sum(slacks * duals)
        if duality_gap <= 1e-13 * objective:
            return point, objective - duality_gap
        centring = (
            max(0.05, 1 - step_size) ** 2 * duality_gap / slacks.size / duals - slacks
        )
        ratio = slacks / duals
        scale = 1 / ratio.sum(axis=0)
        target = centring[0] - centring[1]
        primal_step = _solve(
            np.diag(ridge) + (rows.T * scale) @ rows,
            (duals[0] + scale * target) @ rows - ridge * point,
        )
        dual_step = np.outer([1, -1], scale * (target - rows @ primal_step))
        slack_step = centring - ratio * dual_step
        step_size = 0.95 / max(
            0.95, np.max(-dual_step / duals), np.max(-slack_step / slacks)
        )
        point = point + step_size * primal_step
        duals = duals + step_size * dual_step
        slacks = slacks + step_size * slack_step
    return start, 0.0


def _solve(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(matrix, vector)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(matrix, vector)[0]
