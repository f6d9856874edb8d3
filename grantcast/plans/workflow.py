"""Workflows that combine a recipe and a model for tuning, fitting and prediction."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grantcast.conventions import FULL_SPLIT
from grantcast.functions.outcomes import predict_class, is_labelled
from grantcast.functions.state import quoted
from grantcast.models.base import FittedGrid, as_prediction
from grantcast.operators.folds import assign_full_split
from grantcast.plans.concurrency import Result, side_by_side
from grantcast.plans.grid import Grid
from grantcast.plans.recipe import FittedRecipe, PreparedRecipe, Recipe
from grantcast.plans.resamples import Resamples
from grantcast.plans.tuning import TuningReport, cross_validate

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workflow:
    """A recipe and a grid. Multiple candidates are cross-validated on ``folds`` random folds."""

    recipe: Recipe
    grid: Grid
    folds: int = 5

    @property
    def is_tuned(self) -> bool:
        return len(self.grid.candidates) > 1

    @property
    def preparation(self) -> tuple[Recipe, int]:
        """Grouping key: workflows with the same key can share the result of ``prepare``."""
        return self.recipe, self.folds if self.is_tuned else 0

    def fit(self, df: DataFrame) -> FittedWorkflow:
        """Tune if needed, then refit the best candidate on all labelled rows.

        Rows must have a unique ``row_id`` and an ``outcome``; all other columns are predictors.
        """
        return self.fit_prepared(self.prepare(df))

    def prepare(self, df: DataFrame) -> PreparedRecipe:
        """Fit the recipe for every fold and for the final model in shared passes over the data."""
        df = df.filter(is_labelled())
        if not self.is_tuned:
            return self.recipe.prepare(Resamples.whole(df))
        return self.recipe.prepare(Resamples.random(df, self.folds, self.recipe.seed))

    def fit_prepared(self, prepared: PreparedRecipe) -> FittedWorkflow:
        """Like ``fit``, but start from the output of ``prepare``."""
        best = self.grid.candidates[0]
        mean_auc = None
        report = None
        if self.is_tuned:
            results = cross_validate(prepared, self.grid)
            best = results.best
            mean_auc = results.mean_auc(results.best)
            report = results.report(prepared.training.sizes)
            log.info("%s wins with a mean ROC AUC of %s", best, mean_auc)
        model = best.fit(prepared.training.only([FULL_SPLIT]))
        recipe = prepared.recipe.only(FULL_SPLIT)
        return FittedWorkflow(recipe, model, self.grid.settings(best), mean_auc, report)


@dataclass(frozen=True)
class FittedWorkflow:
    """A fitted recipe and model, plus the best ``settings``, their AUC and the report if tuned."""

    recipe: FittedRecipe
    model: FittedGrid
    settings: dict[str, float]
    mean_auc: float | None
    tuning: TuningReport | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the predictors with ``pred_1``, the probability of a grant.

        Every row is scored, including those with null or unseen codes. The other columns are
        passed through and together must uniquely identify a row.
        """
        passthrough_cols = map(quoted, df.drop(*self.recipe.predictors).columns)
        scored_df = self.recipe.score(assign_full_split(df), self.model)
        return as_prediction(scored_df).select(*passthrough_cols, "pred_1")

    def classify(self, df: DataFrame) -> DataFrame:
        """Run ``predict`` and add ``pred_0`` and the predicted label ``pred_class``."""
        extra_cols = {
            "pred_0": expr("1 - pred_1"),
            "pred_class": predict_class("pred_1"),
        }
        return self.predict(df).withColumns(extra_cols)


def fit_all(
    workflows: Mapping[str, Workflow],
    df: DataFrame,
    callback: Callable[[str, FittedWorkflow], Result],
) -> dict[str, Result]:
    """Fit workflows concurrently, run ``callback`` as each finishes and return its results by name.

    Each distinct recipe is prepared once and reused by all workflows that share it.
    """
    groups = defaultdict(list)
    for name, workflow in workflows.items():
        groups[workflow.preparation].append(name)

    def fit_group(names: list[str]) -> list[tuple[str, Result]]:
        prepared = workflows[names[0]].prepare(df)
        return [
            (name, callback(name, workflows[name].fit_prepared(prepared)))
            for name in names
        ]

    sorted_groups = sorted(groups.values(), key=len, reverse=True)
    return dict(
        chain.from_iterable(side_by_side(df.sparkSession, fit_group, sorted_groups))
    )
