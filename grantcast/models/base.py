"""Base classes and the training data container shared by all classifiers."""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from grantcast.conventions import FULL_SPLIT
from grantcast.functions.arrow import map_features, to_matrix
from grantcast.operators.classes import ClassCounts, require_min_class_rows
from grantcast.operators.densities import Curves, estimate_densities
from grantcast.operators.features import Moments, compute_class_moments
from grantcast.operators.iteration import Add, Solver, SplitRows, Statistic, run_solvers
from grantcast.operators.scaling import Scaler
from grantcast.operators.unbaked import FeatureRows

# Builds the design matrix for a statistic from a split id and a batch of outcomes and features.
Design = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def build_design_rows(df: DataFrame, num_rows: int, design: Design) -> SplitRows:
    """Wrap labelled feature rows as solver input."""

    def to_block(split: int, batch: pa.RecordBatch) -> np.ndarray:
        return design(split, batch["outcome"].to_numpy(), to_matrix(batch["features"]))

    return SplitRows(df.select("split", "outcome", "features"), num_rows, to_block)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature rows and their moments for one or more splits, each with both classes."""

    rows: DataFrame
    moments: dict[int, dict[int, Moments]]

    @classmethod
    def of(cls, df: DataFrame, splits: Sequence[int] = (FULL_SPLIT,)) -> TrainingSet:
        """Build a training set from ``split``, ``row_id``, ``outcome`` and finite ``features``."""
        class_moments = compute_class_moments(df)
        training = cls(df, {split: class_moments.get(split, {}) for split in splits})
        require_min_class_rows(training.counts)
        return training

    @property
    def splits(self) -> list[int]:
        return list(self.moments)

    @property
    def key(self) -> list[str]:
        """The unique key columns within a split. Sorting by them puts synthetic rows last."""
        return [
            column for column in ("synthetic", "row_id") if column in self.rows.columns
        ]

    @property
    def counts(self) -> dict[int, ClassCounts]:
        return {
            split: ClassCounts.of(moments) for split, moments in self.moments.items()
        }

    @property
    def sizes(self) -> dict[int, int]:
        return {split: sum(class_counts) for split, class_counts in self.counts.items()}

    @property
    def scalers(self) -> dict[int, Scaler]:
        return {split: Scaler.of(self.overall(split)) for split in self.moments}

    def overall(self, split: int) -> Moments:
        """Return a split's moments combined across both classes."""
        return Moments.combine(self.moments[split].values())

    def width(self, split: int) -> int:
        return len(self.overall(split).mean)

    def only(self, splits: Sequence[int]) -> TrainingSet:
        filtered_df = self.rows.filter(f"split IN ({', '.join(map(str, splits))})")
        return TrainingSet(
            filtered_df, {split: self.moments[split] for split in splits}
        )

    def rows_for_tasks(self) -> FeatureRows:
        """Return ``rows`` in a form suited to a single pass by Python tasks."""
        return self.rows

    def solve(
        self,
        design: Design,
        statistic: Statistic,
        solvers: Mapping[tuple[int, Hashable], Solver],
        add: Add = operator.add,
    ) -> dict[tuple[int, Hashable], Any]:
        """Run solvers, keyed by split and an arbitrary tag, together until all have finished."""
        design_rows = build_design_rows(self.rows, sum(self.sizes.values()), design)
        return run_solvers(*design_rows, statistic, solvers, add)

    def densities(self, smoothness: Sequence[float]) -> list[Curves]:
        """Estimate kernel densities for every feature, class and split."""
        return estimate_densities(self.rows, self.moments, smoothness)


class FittedGrid(ABC):
    """Candidates from one model family, each fitted on every split of a training set."""

    # True if the models can also score ``LazyFeatureRows``.
    takes_unbaked: ClassVar[bool] = False
    # True if scores have low cardinality, so that many rows are tied.
    has_few_scores: ClassVar[bool] = False

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``scores``, an array holding one score per candidate.

        Each row is scored by the models fitted on its ``split``. The remaining columns are
        preserved and must together form a unique key.
        """

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``pred_1``, the score of the only candidate."""
        return as_prediction(self.score(df))


def as_prediction(scored_df: DataFrame) -> DataFrame:
    """Replace ``scores`` with ``pred_1``, the score of the only candidate."""
    return scored_df.withColumn("pred_1", expr("scores[0]")).drop("scores")


class RowwiseGrid(FittedGrid):
    """Models small enough to fit in every task's memory, so scoring needs no shuffle."""

    @abstractmethod
    def score_points(self, split: int, points: np.ndarray) -> np.ndarray:
        """Return scores with one row per point and one column per candidate. Runs in a task."""

    def formula(self, spark: SparkSession) -> Column | None:
        """Return a native Spark score expression for a single, simple model, otherwise None."""
        return None

    def score(self, df: DataFrame) -> DataFrame:
        score_expr = self.formula(df.sparkSession)
        scores = (
            map_features(self.score_points) if score_expr is None else array(score_expr)
        )
        return df.withColumn("scores", scores).drop("features")


def stable_sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the sigmoid without overflow."""
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


class Classifier(ABC):
    """A model family with fixed hyperparameters. A tuning grid is a list of these."""

    # False if the family's grid scores only rank rows and are not probabilities.
    grid_scores_are_probabilities: ClassVar[bool] = True

    @classmethod
    @abstractmethod
    def fit_grid(
        cls, training: TrainingSet, candidates: Sequence[Classifier]
    ) -> FittedGrid:
        """Fit all candidates on all splits, sharing computation where possible."""

    def fit(self, training: TrainingSet) -> FittedGrid:
        """Fit only this candidate. Its scores are probabilities of outcome 1."""
        return self.fit_grid(training, [self])
