"""Logistic regression on numeric features (optional elastic net) or indicators (unregularised)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, exp, lit

from grantcast.functions.state import constant_subquery
from grantcast.models.base import Classifier, RowwiseGrid, TrainingSet, stable_sigmoid
from grantcast.models.linear import LinearGrid, design_matrix
from grantcast.models.log_loss import log_loss_sums, loss_terms, minimise_log_loss
from grantcast.operators.classes import ClassCounts
from grantcast.operators.indicators import NO_INDICATOR
from grantcast.operators.iteration import Solver

# Solutions with at most this penalty are within one or two Newton steps of each other.
WEAK_PENALTY = 2e-5
# Row count at which the compute cost of a pass outweighs its startup overhead.
SHARED_START_ROWS = 100_000


@dataclass(frozen=True)
class Logistic(Classifier):
    """Minimises ``mean log-loss + penalty * (mixture * |b|_1 + (1 - mixture) * |b|^2 / 2)``.

    Features are standardised first, and the intercept is not penalised.
    """

    penalty: float = 0.0
    mixture: float = 0.0

    @classmethod
    def fit_grid(
        cls, training: TrainingSet, candidates: Sequence[Logistic]
    ) -> LinearGrid:
        scalers = training.scalers

        def build_design(
            split: int, outcomes: np.ndarray, features: np.ndarray
        ) -> np.ndarray:
            return design_matrix(scalers[split], features, outcomes)

        weakly_penalised = [
            candidate for candidate in candidates if candidate.penalty <= WEAK_PENALTY
        ]
        warm_start_candidates = weakly_penalised if len(weakly_penalised) > 2 else []
        solvers = {
            (split, config_id): candidate._solver(
                counts,
                training.width(split),
                shared_start=candidate in warm_start_candidates
                and sum(counts) >= SHARED_START_ROWS,
            )
            for split, counts in training.counts.items()
            for config_id, candidate in enumerate(candidates)
        }
        return LinearGrid.of(
            scalers, training.solve(build_design, log_loss_sums, solvers), logistic=True
        )

    def _solver(self, counts: ClassCounts, width: int, shared_start: bool) -> Solver:
        """Create a solver. With ``shared_start``, candidates share their warm-start iterations."""
        initial = _intercept_only(counts, width)
        if shared_start:
            coarse_tol = 1e-4 * sum(counts)
            initial, _ = yield from minimise_log_loss(
                initial, ridge=WEAK_PENALTY, tolerance=coarse_tol
            )
        lasso = self.penalty * self.mixture
        ridge = self.penalty * (1 - self.mixture)
        return (yield from minimise_log_loss(initial, lasso, ridge))


@dataclass(frozen=True)
class IndicatorLogistic(Classifier):
    """Maximum-likelihood logistic regression on one-hot indicators stored as slot indices.

    Each row stores one index per predictor rather than one value per level, at any cardinality.
    """

    @classmethod
    def fit_grid(
        cls, training: TrainingSet, candidates: Sequence[Classifier]
    ) -> IndicatorFit:
        def build_design(
            split: int, outcomes: np.ndarray, slots: np.ndarray
        ) -> np.ndarray:
            return np.array([outcomes, *slots.T]).T

        # Coefficients of single-class levels diverge (separation), so stop at a tolerance of 1e-4.
        solvers = {
            (split, None): minimise_log_loss(
                _intercept_only(counts, int(training.overall(split).high.max())),
                tolerance=1e-4,
            )
            for split, counts in training.counts.items()
        }
        solutions = training.solve(build_design, _indicator_sums, solvers)
        coefficients = {
            split: coefs.tolist() for (split, _), (coefs, _) in solutions.items()
        }
        return IndicatorFit(coefficients, training.width(training.splits[0]))


@dataclass(frozen=True)
class IndicatorFit(RowwiseGrid):
    """Per-split coefficients: the intercept, then one per slot. Each row has ``width`` slots."""

    coefficients: dict[int, list[float]]
    width: int

    def score_points(self, split: int, points: np.ndarray) -> np.ndarray:
        log_odds = _indicator_log_odds(
            points.T.astype(np.int64), self.coefficients[split]
        )
        return stable_sigmoid(log_odds)[:, None]

    def formula(self, spark: SparkSession) -> Column | None:
        if len(self.coefficients) > 1:
            return None
        ((intercept, *weights),) = self.coefficients.values()
        weight_lookup = constant_subquery(spark, [0.0, *weights], "array<double>")
        terms = (
            weight_lookup[col("features")[i].cast("int")] for i in range(self.width)
        )
        return 1 / (1 + exp(-sum(terms, start=lit(intercept))))


def _indicator_log_odds(slots: np.ndarray, coefficients: Sequence[float]) -> np.ndarray:
    weights = np.array(coefficients)
    weights[NO_INDICATOR] = 0
    return sum(weights[slots], start=coefficients[0])


def _intercept_only(counts: ClassCounts, width: int) -> np.ndarray:
    return np.append(np.log(counts.granted / counts.denied), np.zeros(width))


def _indicator_sums(block: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Compute ``log_loss_sums`` for a (target, slots) block from slot co-occurrences."""
    size = len(coefficients)
    slots = block[:, 1:].T.astype(np.int64)
    loss, residual, weight = loss_terms(
        _indicator_log_odds(slots, coefficients), block[:, 0]
    )
    gradient = sum(np.bincount(column, residual, size) for column in slots)
    diagonal = sum(np.bincount(column, weight, size) for column in slots)
    cross_terms = np.zeros(size * size)
    for first, second in combinations(slots, 2):
        np.add.at(cross_terms, first * size + second, weight)
    hessian = (
        cross_terms.reshape(size, size)
        + cross_terms.reshape(size, size).T
        + np.diag(diagonal)
    )
    # Reuse the NO_INDICATOR slot for the intercept, which is active in every row.
    gradient[0], diagonal[0] = residual.sum(), weight.sum()
    hessian[0] = hessian[:, 0] = diagonal
    return np.concatenate([[len(block), loss], gradient, hessian.ravel()])
