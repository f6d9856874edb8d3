"""Standardise features using statistics computed on the training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grantcast.operators.features import Moments


@dataclass(frozen=True)
class Scaler:
    """Per-feature training mean and sample standard deviation. Constant features scale to 0."""

    mean: list[float]
    deviation: list[float]

    @classmethod
    def of(cls, moments: Moments) -> Scaler:
        return cls(moments.mean.tolist(), moments.deviation.tolist())

    def scale(self, features: np.ndarray) -> np.ndarray:
        """Return the z-scores of a matrix of finite features. Runs on executors."""
        return (features - self.mean) / [std or np.inf for std in self.deviation] + 0.0

    def scale_columns(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the given columns with their z-scores, preserving nulls."""
        scaled_cols = {}
        for name, mean, std in zip(columns, self.mean, self.deviation):
            z_score_sql = (
                f"({name} - {mean!r}D) / {std!r}D" if std else f"{name} - {name}"
            )
            scaled_cols[name] = expr(z_score_sql)
        return df.withColumns(scaled_cols)
