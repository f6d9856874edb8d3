"""Naive Bayes using kernel densities for numeric features and counts for categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, lit

from grantcast.conventions import FULL_SPLIT
from grantcast.models.base import Classifier, RowwiseGrid, TrainingSet, stable_sigmoid
from grantcast.operators.classes import require_min_class_rows, compute_split_counts
from grantcast.operators.densities import Curves
from grantcast.operators.pooling import Pool, fit_pools_by_split

# Replaces zero densities so that a single feature cannot rule out a class.
DENSITY_FLOOR = 0.001


@dataclass(frozen=True)
class KernelBayes(Classifier):
    """Kernel naive Bayes with rule-of-thumb bandwidths scaled by ``smoothness``.

    ``laplace`` only smooths category counts, so it is excluded from equality comparisons.
    """

    smoothness: float = 1.0
    laplace: float = field(default=0.0, compare=False)

    @classmethod
    def fit_grid(
        cls, training: TrainingSet, candidates: Sequence[KernelBayes]
    ) -> DensityRatios:
        require_min_class_rows(training.counts, 2)
        smoothness = [candidate.smoothness for candidate in candidates]
        has_variance = {
            split: training.overall(split).deviation > 0 for split in training.splits
        }
        curves = training.densities(smoothness)
        return DensityRatios(
            len(candidates),
            {
                split: float(np.log(n.granted / n.denied))
                for split, n in training.counts.items()
            },
            [curve for curve in curves if has_variance[curve.split][curve.feature]],
        )


@dataclass(frozen=True)
class DensityRatios(RowwiseGrid):
    """Prior log-odds by split, and class-conditional densities of all non-constant features."""

    candidates: int
    prior_log_odds: dict[int, float]
    curves: list[Curves]

    def score_points(self, split: int, points: np.ndarray) -> np.ndarray:
        """Score points, skipping null, NaN and infinite feature values."""
        log_odds = np.full((self.candidates, len(points)), self.prior_log_odds[split])
        unique_by_feature = [
            np.unique(column, return_inverse=True) for column in points.T
        ]
        for curves in self.curves:
            if curves.split == split:
                values, inverse_idx = unique_by_feature[curves.feature]
                pairs = zip(curves.bandwidths, curves.densities)
                density = np.array(
                    [np.interp(values, curves.grid(h), curve) for h, curve in pairs]
                )
                density[density == 0] = DENSITY_FLOOR
                density[:, ~np.isfinite(values)] = 1
                log_odds += ((2 * curves.outcome - 1) * np.log(density))[:, inverse_idx]
        return stable_sigmoid(log_odds.T)


@dataclass(frozen=True)
class NominalBayes:
    """Laplace-smoothed categorical naive Bayes, fully determined by the pooled category counts."""

    pools: dict[str, Pool]
    prior_log_odds: float
    laplace: float

    @classmethod
    def fit(
        cls, df: DataFrame, predictors: Sequence[str], threshold: float, laplace: float
    ) -> NominalBayes:
        if laplace <= 0:
            raise ValueError(
                "laplace must be above 0, or one level could rule a class out"
            )
        split_counts = compute_split_counts(df, predictors)
        require_min_class_rows(split_counts.classes)
        num_denied, num_granted = split_counts.classes[FULL_SPLIT]
        pools = fit_pools_by_split(df, split_counts, threshold)[FULL_SPLIT]
        return cls(pools, float(np.log(num_granted / num_denied)), laplace)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the predictors with ``pred_1``. Values that map to no level are skipped."""
        log_ratios = (
            pool.assign(self._log_ratios(pool), 0.0).expression(df.sparkSession, name)
            for name, pool in self.pools.items()
        )
        log_odds = sum(log_ratios, start=lit(self.prior_log_odds))
        return df.withColumn("pred_1", 1 / (1 + exp(-log_odds))).drop(*self.pools)

    def _log_ratios(self, pool: Pool) -> list[float]:
        granted = np.array(pool.granted) + self.laplace
        denied = np.subtract(pool.rows, pool.granted) + self.laplace
        return (
            np.log(granted / granted.sum()) - np.log(denied / denied.sum())
        ).tolist()
