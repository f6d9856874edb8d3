"""Cross-validate a hyperparameter grid and select the best candidate by ROC AUC."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean, stdev

from pyspark.sql import DataFrame, Row, SparkSession

from grantcast.functions.state import create_small_df
from grantcast.models.base import Classifier, FittedGrid, RowwiseGrid
from grantcast.operators.metrics import (
    TIE_TOLERANCE,
    compute_candidate_aucs,
    compute_candidate_aucs_from_counts,
)
from grantcast.plans.grid import Grid
from grantcast.plans.recipe import PreparedRecipe
from grantcast.session import SMALL_BATCH_SETTING, held_setting

# Probabilities equal to this many decimals rank as ties, so numerical noise cannot affect the AUC.
PROBABILITY_DECIMALS = 9


@dataclass(frozen=True)
class TuningReport:
    """Cross-validation metrics as plain values, with one row per candidate and non-empty fold."""

    parameter_columns: list[str]
    rows: list[list]

    def table(self, spark: SparkSession) -> DataFrame:
        metrics = "train_rows bigint, n bigint, roc_auc double, mean_auc double, std_err double"
        columns = [
            "config int",
            "fold int",
            *self.parameter_columns,
            metrics,
            "best boolean",
        ]
        return create_small_df(spark, self.rows, ", ".join(columns))


@dataclass(frozen=True)
class TuningResults:
    """Per-fold AUCs for each candidate. The AUC is None for a single-class fold."""

    grid: Grid
    fold_rows: dict[int, int]
    aucs: dict[Classifier, dict[int, float | None]]

    def mean_auc(self, candidate: Classifier) -> float | None:
        valid_aucs = [auc for auc in self.aucs[candidate].values() if auc is not None]
        return fmean(valid_aucs) if valid_aucs else None

    def standard_error(self, candidate: Classifier) -> float | None:
        valid_aucs = [auc for auc in self.aucs[candidate].values() if auc is not None]
        return (
            stdev(valid_aucs) / math.sqrt(len(valid_aucs))
            if len(valid_aucs) > 1
            else None
        )

    @property
    def best(self) -> Classifier:
        """The candidate with the highest mean AUC, with ties broken by grid order."""
        means = {
            candidate: self.mean_auc(candidate) or 0.0
            for candidate in self.grid.candidates
        }
        return next(c for c in means if max(means.values()) - means[c] <= TIE_TOLERANCE)

    def report(self, train_sizes: Mapping[int, int]) -> TuningReport:
        """Build the tuning report, given the number of training rows for each fold."""
        rows, best = [], self.best
        for (config, *params), candidate in zip(self.grid.rows(), self.grid.candidates):
            mean = self.mean_auc(candidate)
            summary = (
                mean,
                self.standard_error(candidate),
                candidate is best and mean is not None,
            )
            for fold, auc in self.aucs[candidate].items():
                sizes = train_sizes[fold], self.fold_rows[fold]
                rows.append([config, fold, *params, *sizes, auc, *summary])
        return TuningReport(self.grid.parameter_columns, rows)


def score_out_of_fold(
    prepared: PreparedRecipe, candidates: Sequence[Classifier]
) -> DataFrame:
    """Return each row with the out-of-fold ``scores`` of all candidates."""
    return prepared.score_held_out(_fit_folds(prepared, candidates))


def cross_validate(prepared: PreparedRecipe, grid: Grid) -> TuningResults:
    """Fit and evaluate every candidate on every fold. Duplicate candidates are fitted once."""
    candidates = list(dict.fromkeys(grid.candidates))
    fold_sizes = prepared.resamples.census.fold_rows
    decimals = (
        PROBABILITY_DECIMALS if candidates[0].grid_scores_are_probabilities else None
    )
    aucs = {candidate: {} for candidate in candidates}
    for fold, index, auc in sorted(
        _evaluate_folds(prepared, _fit_folds(prepared, candidates), decimals)
    ):
        aucs[candidates[index]][fold] = auc
    return TuningResults(grid, fold_sizes, aucs)


def _fit_folds(
    prepared: PreparedRecipe, candidates: Sequence[Classifier]
) -> FittedGrid:
    training = prepared.training.only(prepared.resamples.census.folds)
    return candidates[0].fit_grid(training, candidates)


def _evaluate_folds(
    prepared: PreparedRecipe, models: FittedGrid, decimals: int | None
) -> list[Row]:
    """Compute the AUC for each fold and candidate."""
    resamples, scorer = prepared.resamples, None
    if isinstance(models, RowwiseGrid):
        rows = prepared.recipe.own_split_rows(prepared.training.coded)
        scorer = models.score_points
    else:
        rows = prepared.score_held_out(models)
    with held_setting(resamples.rows.sparkSession, *SMALL_BATCH_SETTING):
        if models.has_few_scores:
            return compute_candidate_aucs_from_counts(rows, decimals).collect()
        max_fold_size = max(resamples.census.fold_rows.values())
        return compute_candidate_aucs(
            rows, max_fold_size, decimals, scorer=scorer
        ).collect()
