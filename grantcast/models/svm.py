"""Soft-margin linear support vector machine (SVM) with calibrated probabilities."""

from __future__ import annotations

import operator
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from grantcast.conventions import DEFAULT_SEED, FULL_SPLIT
from grantcast.functions.arrow import to_matrix
from grantcast.functions.numeric import sigmoid
from grantcast.models.base import Classifier, Design, FittedGrid, TrainingSet
from grantcast.models.calibration import fit_sigmoids
from grantcast.models.hinge_loss import add_hinge_sums, hinge_sums, minimise_hinge_loss
from grantcast.models.linear import LinearGrid, design_matrix
from grantcast.operators.folds import (
    expand_to_training_splits,
    assign_validation_split,
    assign_random_folds,
)
from grantcast.operators.iteration import Add, Solver, Statistic, run_solvers

CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class LinearSvm(Classifier):
    """Minimises ``|w|^2 / 2 + cost * sum of hinge losses`` on standardised features.

    Grid candidates are evaluated on raw margins, since calibration preserves their order.
    """

    cost: float = 1.0
    seed: int = DEFAULT_SEED

    grid_scores_are_probabilities: ClassVar[bool] = False

    @classmethod
    def fit_grid(
        cls, training: TrainingSet, candidates: Sequence[LinearSvm]
    ) -> LinearGrid:
        scalers = training.scalers

        def build_design(
            split: int, outcomes: np.ndarray, features: np.ndarray
        ) -> np.ndarray:
            return design_matrix(scalers[split], features) * (2 * outcomes - 1)[:, None]

        solvers = {
            (split, config_id): minimise_hinge_loss(
                training.width(split), candidate.cost
            )
            for split in training.splits
            for config_id, candidate in enumerate(candidates)
        }
        solutions = training.solve(build_design, hinge_sums, solvers, add_hinge_sums)
        return LinearGrid.of(scalers, solutions, logistic=False)

    def fit(self, training: TrainingSet) -> CalibratedMachine:
        """Fit the SVM on one split and calibrate it on out-of-fold margins (Platt scaling).

        The three calibration models are trained in the same data passes as the full model.
        """
        ((split, moments),) = training.moments.items()
        df = training.rows.drop("split")
        key = training.key
        row_count = training.sizes[split]
        folds_df = assign_random_folds(
            df, CALIBRATION_FOLDS, seed=self.seed, key=key, size=row_count
        )
        # All four models standardise with the moments of the full training set.
        moments_by_split = dict.fromkeys(range(CALIBRATION_FOLDS + 1), moments)
        expanded_df = expand_to_training_splits(folds_df, list(moments_by_split))
        models = self.fit_grid(
            _CalibrationFolds(expanded_df, moments_by_split, folds_df), [self]
        )
        margins_df = models.score(assign_validation_split(folds_df)).selectExpr(
            "outcome", "posexplode(scores) AS (candidate, margin)"
        )
        (sigmoid_fit,) = fit_sigmoids(margins_df, ["candidate"]).collect()
        full_model = LinearGrid(
            training.scalers, {split: models.fits[FULL_SPLIT]}, logistic=False
        )
        return CalibratedMachine(full_model, sigmoid_fit.intercept, sigmoid_fit.slope)


@dataclass(frozen=True)
class _CalibrationFolds(TrainingSet):
    """Splits with identical features and scaling, which share one copy of the ``folded`` rows."""

    folded: DataFrame

    def solve(
        self,
        design: Design,
        statistic: Statistic,
        solvers: Mapping[tuple[int, Hashable], Solver],
        add: Add = operator.add,
    ) -> dict:
        def to_block(split: int, batch: pa.RecordBatch) -> np.ndarray:
            matrix = design(
                split, batch["outcome"].to_numpy(), to_matrix(batch["features"])
            )
            return np.column_stack([batch["fold"], matrix])

        def exclude_fold(split: int, block: np.ndarray) -> np.ndarray:
            return block.T[1:].compress(block[:, 0] != split, axis=1).T

        df = self.folded.select("fold", "outcome", "features")
        return run_solvers(
            df, self.sizes[FULL_SPLIT], to_block, statistic, solvers, add, exclude_fold
        )


@dataclass(frozen=True)
class CalibratedMachine(FittedGrid):
    """Scores rows as ``sigmoid(intercept + slope * margin)`` and also outputs the ``margin``."""

    machine: LinearGrid
    intercept: float
    slope: float

    def score(self, df: DataFrame) -> DataFrame:
        margins_df = self.machine.score(df).withColumn("margin", expr("scores[0]"))
        probability = sigmoid(f"{self.intercept!r}D + {self.slope!r}D * margin")
        return margins_df.withColumn("scores", array(probability))
