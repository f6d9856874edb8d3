"""Random-intercept logistic model used for target encoding.

The log-odds of a grant at level ``j`` are ``mu + b_j``, where ``b_j`` is normal with standard
deviation ``sigma``. Per-level row and grant counts are sufficient statistics, so the inputs are
blocks with the columns (rows, grants, number of levels with these counts). ``mu`` and ``sigma``
maximise the Laplace approximation of the likelihood (Bates et al. 2015).
"""

from __future__ import annotations

import numpy as np

from grantcast.operators.iteration import Solver

MIN_SIGMA = 0.001
MAX_SIGMA = 5.0

_SIGMA_GRID = (0, MIN_SIGMA, 0.03, 0.1, *np.geomspace(0.3, MAX_SIGMA, 12))
_MAX_STEPS = 100


def level_log_odds(rows, granted, mu, variance) -> np.ndarray:
    """Return ``mu + b`` at each level's mode, where ``granted - rows * p = b / variance``."""
    # Newton's method cannot overshoot when it starts at the sigmoid's inflection point.
    log_odds = np.zeros(np.broadcast(rows, granted, mu, variance).shape)
    for _ in range(_MAX_STEPS):
        odds_against = np.exp(-log_odds)
        # Computing q as 1 - p would cause catastrophic cancellation for huge, all-granted levels.
        p = 1 / (1 + odds_against)
        q = odds_against / (1 + odds_against)
        residual = mu - log_odds + variance * (granted * q - (rows - granted) * p)
        step = residual / (1 + variance * rows * p * q)
        unconverged = np.abs(step) > 1e-13
        if not unconverged.any():
            break
        log_odds += step * unconverged
    _require_convergence(step)
    return np.where(variance == 0, mu, log_odds)


def likelihood_sums(
    block: np.ndarray, query: tuple[np.ndarray, np.ndarray] | None
) -> np.ndarray:
    """Return the log-likelihood, its gradient and its curvature in mu at each queried (mu, variance).

    If ``query`` is None, return the total row and grant counts instead.
    """
    rows, granted, num_levels = block.T
    if query is None:
        return np.array([rows @ num_levels, granted @ num_levels])
    mu, variance = (values[:, None] for values in query)
    log_odds = level_log_odds(rows, granted, mu, variance)
    p = 1 / (1 + np.exp(-log_odds))
    weight = rows * p * (1 - p)
    shrinkage = 1 / (1 + variance * weight)
    # Both terms equal granted - rows * p at the mode; this weighting cancels the error in the mode.
    residual = shrinkage * (granted - rows * p + weight * (log_odds - mu))
    skew = variance * weight * (1 - 2 * p) * shrinkage**2
    binomial_loglik = rows * np.log(p) - (rows - granted) * log_odds
    curvature_correction = (
        variance * weight * (1 - 6 * p * (1 - p)) * shrinkage**3 / 2 - skew**2
    )
    terms = (
        binomial_loglik - variance * residual**2 / 2 + np.log(shrinkage) / 2,
        residual - skew / 2,
        (residual**2 - weight * shrinkage - skew * residual) / 2,
        np.maximum(weight * shrinkage + curvature_correction, weight * shrinkage / 4),
    )
    return np.concatenate([term @ num_levels for term in terms])


def maximise_likelihood() -> Solver:
    """Solve for ``[mu, sigma]``. Both are 0 unless the data contains both classes.

    The likelihood is often bimodal when many levels have few rows, so the solver scans the full
    range of sigma, locates every local maximum and returns the best one.
    """
    rows, granted = yield None
    if granted in (0, rows):
        return np.zeros(2)
    pooled_mu = np.log(granted / (rows - granted))
    variance = np.square(_SIGMA_GRID)
    mu, loglik, grad = yield from _profile_likelihood(
        np.full(len(variance), pooled_mu), variance
    )
    # A maximum below MIN_SIGMA is treated as sigma = 0.
    candidates = [(loglik[0], pooled_mu, 0.0), (loglik[-1], mu[-1], MAX_SIGMA)]
    for low in 1 + np.flatnonzero((grad[1:-1] > 0) & (grad[2:] <= 0)):
        bracket = slice(low, low + 2)
        candidates.append(
            (
                yield from _maximize_likelihood(
                    mu[bracket], variance[bracket], grad[bracket]
                )
            )
        )
    return np.array(max(candidates, key=lambda candidate: candidate[0])[1:])


def _maximize_likelihood(
    mu: np.ndarray, variance: np.ndarray, grad: np.ndarray
) -> Solver:
    """Find the optimal (log-likelihood, mu, sigma) between variances that bracket a gradient root."""
    bracket_fractions = np.array([1, 0.3, 0.05, 0.002, 1e-5])
    while True:
        estimate = np.interp(0, -grad, variance)
        grid = np.unique(
            [estimate + (bound - estimate) * bracket_fractions for bound in variance]
        )
        mu, loglik, grad = yield from _profile_likelihood(
            np.interp(grid, variance, mu), grid
        )
        low = int(np.clip(np.sum(grad > 0) - 1, 0, len(grid) - 2))
        mu, variance, grad = (values[low : low + 2] for values in (mu, grid, grad))
        if variance[1] - variance[0] <= 1e-6 * variance[0]:
            best_variance = np.interp(0, -grad, variance)
            return (
                loglik[low],
                np.interp(best_variance, variance, mu),
                np.sqrt(best_variance),
            )


def _profile_likelihood(mu: np.ndarray, variance: np.ndarray) -> Solver:
    """Optimise mu for each variance and return it with the log-likelihood and variance gradient."""
    for _ in range(_MAX_STEPS):
        loglik, mu_grad, variance_grad, curvature = (yield mu, variance).reshape(4, -1)
        step = np.clip(mu_grad / curvature, -2, 2)
        mu = mu + step
        if np.abs(step).max() < 1e-8:
            break
    _require_convergence(step)
    return mu, loglik, variance_grad


def _require_convergence(last_step: np.ndarray) -> None:
    """Raise ``ArithmeticError`` if the final Newton step is not within the convergence tolerance."""
    if not np.all(np.abs(last_step) < 1e-6):
        raise ArithmeticError(
            f"the encoding model did not converge in {_MAX_STEPS} steps"
        )
