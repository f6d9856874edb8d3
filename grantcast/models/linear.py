"""Linear models on standardised features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from grantcast.functions.arrow import row_dot_products
from grantcast.functions.numeric import sigmoid
from grantcast.models.base import RowwiseGrid, stable_sigmoid
from grantcast.operators.scaling import Scaler


@dataclass(frozen=True)
class LinearFit:
    """Fitted coefficients on standardised features (intercept first) and their objective value."""

    coefficients: list[float]
    objective: float


@dataclass(frozen=True)
class LinearGrid(RowwiseGrid):
    """Linear fits by split and candidate. Scores are margins, or their sigmoid if ``logistic``."""

    scalers: dict[int, Scaler]
    fits: dict[int, list[LinearFit]]
    logistic: bool

    @classmethod
    def of(
        cls, scalers: dict[int, Scaler], solutions: dict, logistic: bool
    ) -> LinearGrid:
        """Build a grid from solver results keyed by (split, candidate)."""
        fits = {split: [] for split in scalers}
        for (split, _), (coefficients, objective) in sorted(solutions.items()):
            fits[split].append(LinearFit(coefficients.tolist(), float(objective)))
        return cls(scalers, fits, logistic)

    def score_points(self, split: int, points: np.ndarray) -> np.ndarray:
        coefficients = np.array([fit.coefficients for fit in self.fits[split]])
        scaled = self.scalers[split].scale(points)
        margins = coefficients[:, 0] + row_dot_products(scaled, coefficients[:, 1:])
        return stable_sigmoid(margins) if self.logistic else margins

    def formula(self, spark: SparkSession) -> Column | None:
        if sum(map(len, self.fits.values())) > 1:
            return None
        ((split, (fit,)),) = self.fits.items()
        (intercept, *weights), scaler = fit.coefficients, self.scalers[split]
        terms = [
            f"(features[{i}] - {scaler.mean[i]!r}D) * {weight / stddev!r}D"
            for i, (weight, stddev) in enumerate(zip(weights, scaler.deviation))
            if stddev
        ]
        margin = " + ".join([f"{intercept!r}D", *terms])
        return sigmoid(margin) if self.logistic else expr(margin)


def design_matrix(
    scaler: Scaler, points: np.ndarray, *leading_columns: np.ndarray
) -> np.ndarray:
    """Stack any leading columns, an intercept column and the standardised features in a task."""
    return np.array([*leading_columns, np.ones(len(points)), *scaler.scale(points).T]).T
