"""Feature recipes: preprocessing steps that transform category codes into model inputs."""

from __future__ import annotations

import operator
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from grantcast.conventions import DEFAULT_SEED, FINE_POOLING_THRESHOLD, FULL_SPLIT
from grantcast.functions.arrow import map_batches_by_split, from_matrix, replace_column
from grantcast.functions.state import quoted, create_small_df
from grantcast.models.base import (
    Design,
    FittedGrid,
    RowwiseGrid,
    TrainingSet,
    build_design_rows,
)
from grantcast.operators.classes import ClassCounts, require_min_class_rows
from grantcast.operators.components import Components, component_names, fit_components
from grantcast.operators.densities import Curves, estimate_densities_from_counts
from grantcast.operators.encoding import (
    Encoding,
    build_encoding_lookups,
    fit_encodings_by_split,
)
from grantcast.operators.features import Moments, compute_class_moments
from grantcast.operators.indicators import build_indicator_lookups
from grantcast.operators.iteration import Add, Solver, Statistic, run_solvers
from grantcast.operators.parcels import Batches, PackedBatches
from grantcast.operators.pooling import LevelLookup, Pool, fit_pools_by_split
from grantcast.operators.scaling import Scaler
from grantcast.operators.smote import append_synthetic, generate_synthetic_rows
from grantcast.operators.unbaked import FeatureRows, LazyFeatureRows, resolve_features
from grantcast.plans.resamples import Resamples
from grantcast.session import SMALL_BATCH_SETTING, held_setting
from grantcast.storage import checkpoint


@dataclass(frozen=True)
class Recipe:
    """Preprocessing steps in a fixed order, each fitted on the output of the previous step.

    1. Pool rare codes whose share of their predictor's rows is below ``pooling``.
    2. Encode the levels as dummy variables if ``indicators``, otherwise as smoothed log-odds.
    3. If ``normalize``, centre and scale the encodings.
    4. If ``variance_share`` is set, apply PCA and retain that fraction of the variance.
    5. If ``balance``, oversample the minority class with SMOTE (training rows only).
    """

    pooling: float = FINE_POOLING_THRESHOLD
    indicators: bool = False
    normalize: bool = False
    variance_share: float | None = None
    balance: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.indicators and (self.normalize or self.balance):
            raise ValueError("indicators cannot be normalised or balanced")
        if self.variance_share is not None and not self.normalize:
            raise ValueError("principal components need normalised features")

    def fit(self, resamples: Resamples) -> FittedRecipe:
        """Fit the steps for each split, using only that split's training rows."""
        split_counts = resamples.census
        splits = resamples.census.splits
        pools = fit_pools_by_split(resamples.rows, split_counts, self.pooling)
        if self.indicators:
            return FittedRecipe(pools)
        fitted = FittedRecipe(
            pools, fit_encodings_by_split(resamples.rows.sparkSession, pools)
        )
        if self.normalize:
            scalers = {
                split: _scaler_from_counts(
                    pools[split], fitted.encodings[split], sum(counts)
                )
                for split, counts in split_counts.classes.items()
            }
            fitted = replace(fitted, scalers=scalers)
        if self.variance_share is not None:
            centred = fitted.training_rows(resamples.packed)
            n_features = len(split_counts.predictors)
            components = fit_components(
                centred, n_features, self.variance_share, splits
            )
            fitted = replace(fitted, components=components)
        return fitted

    def prepare(self, resamples: Resamples) -> PreparedRecipe:
        """Fit the recipe and build each split's training set for use with any classifier.

        Features are materialised only for synthetic rows; the rest are recomputed on each pass.
        PCA and oversampling need extra passes, so the codes are packed first for those steps.
        """
        with held_setting(resamples.rows.sparkSession, *SMALL_BATCH_SETTING):
            return self._prepare(resamples)

    def _prepare(self, resamples: Resamples) -> PreparedRecipe:
        class_counts = resamples.census.classes
        require_min_class_rows(class_counts)
        fitted = self.fit(resamples)
        coded = (
            resamples.packed if self.balance or fitted.components else resamples.coded()
        )
        train_df = resolve_features(fitted.training_rows(coded))
        synthetic_df = None
        if fitted.components:
            moments = compute_class_moments(fitted.training_rows(coded))
        else:
            moments = fitted.moments_of_counts(class_counts)
        if self.balance:
            synthetic_df = generate_synthetic_rows(
                train_df, class_counts, self.seed
            ).select(*train_df.columns, "synthetic")
            synthetic_df = checkpoint(synthetic_df)
            train_df = append_synthetic(train_df, synthetic_df)
            for split, by_outcome in compute_class_moments(synthetic_df).items():
                for outcome, synthetic_moments in by_outcome.items():
                    moments[split][outcome] = Moments.combine(
                        [moments[split][outcome], synthetic_moments]
                    )
        training = CodedTraining(
            train_df, moments, resamples, coded, fitted, synthetic_df
        )
        return PreparedRecipe(resamples, fitted, training)


@dataclass(frozen=True)
class FittedRecipe:
    """Fitted parameters of each step, keyed by split. Unused steps have an empty dict."""

    pools: dict[int, dict[str, Pool]]
    encodings: dict[int, dict[str, Encoding]] = field(default_factory=dict)
    scalers: dict[int, Scaler] = field(default_factory=dict)
    components: dict[int, Components] = field(default_factory=dict)

    @property
    def predictors(self) -> list[str]:
        return list(next(iter(self.pools.values())))

    @property
    def _bakes_in_python(self) -> bool:
        return len(self.pools) > 1 or bool(self.components)

    def bake(self, df: DataFrame) -> DataFrame:
        """Replace the predictors with ``features``, using the fit for each row's ``split``.

        This is a row-wise projection with no shuffle or join. Single-split lookups run in the
        JVM, while multiple splits and matrix products run in Python via Arrow.
        """
        if self._bakes_in_python:
            features = map_batches_by_split(
                self._features, *map(quoted, self.predictors)
            )
        else:
            (lookups,) = self._level_values.values()
            spark = df.sparkSession
            features = array(
                *(lookups[name].expression(spark, name) for name in lookups)
            )
        return df.withColumn("features", features).drop(*self.predictors)

    def score(self, df: DataFrame, models: FittedGrid) -> DataFrame:
        """Transform and score the rows, avoiding a separate Python worker for the transform."""
        scores_in_python = (
            isinstance(models, RowwiseGrid) and models.formula(df.sparkSession) is None
        )
        if self._bakes_in_python and scores_in_python:
            return self.bake_and_score(df, models)
        if self._bakes_in_python and models.takes_unbaked:
            coded = df.withColumn("features", struct(*map(quoted, self.predictors)))
            return models.score(self.own_split_rows(coded.drop(*self.predictors)))
        return models.score(self.bake(df))

    def bake_and_score(self, df: DataFrame, models: RowwiseGrid) -> DataFrame:
        """Replace the predictors with ``scores``, transforming and scoring in the same worker."""

        def score_batch(split: int, *codes: pa.Array) -> np.ndarray:
            return models.score_points(split, self._features(split, *codes))

        scores_col = map_batches_by_split(score_batch, *map(quoted, self.predictors))
        return df.withColumn("scores", scores_col).drop(*self.predictors)

    def bake_training(self, resamples: Resamples) -> DataFrame:
        """Compute ``features`` for each row, once per split that trains on it."""
        return resolve_features(self.training_rows(resamples.coded()))

    def training_rows(self, coded: DataFrame | PackedBatches) -> LazyFeatureRows:
        """Like ``bake_training``, but take coded rows and defer the work to downstream tasks."""
        return self._unbaked(coded, operator.ne)

    def own_split_rows(self, coded: DataFrame | PackedBatches) -> LazyFeatureRows:
        """Like ``bake``, but take coded rows and defer the work to downstream tasks."""
        return self._unbaked(coded, operator.eq)

    def _unbaked(
        self, coded: DataFrame | PackedBatches, predicate: Callable
    ) -> LazyFeatureRows:
        """Lazily transform each row for every split satisfying ``predicate(row_split, split)``."""

        def transform_batches(batches: Batches) -> Batches:
            for batch in batches:
                level_indices = self.level_numbers(*batch["features"].flatten())
                row_splits = batch["split"].to_numpy()
                batch = _nullify_features(batch)
                for split in self.pools:
                    if len(row_indices := np.flatnonzero(predicate(row_splits, split))):
                        features = self.features_of(
                            split,
                            [column.take(row_indices) for column in level_indices],
                        )
                        split_batch = replace_column(
                            batch.take(row_indices), "features", from_matrix(features)
                        )
                        yield replace_column(
                            split_batch,
                            "split",
                            pa.repeat(np.int32(split), len(row_indices)),
                        )

        return LazyFeatureRows(coded, transform_batches)

    def value_counts(
        self, split: int, outcome: int, class_size: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each pre-PCA feature's values and counts for a class of ``class_size`` rows.

        The pools already contain the level counts, so no data scan is needed.
        """
        frequency_tables = []
        for name, pool in self.pools[split].items():
            lookup = self._level_values[split][name]
            counts = pool.granted if outcome else np.subtract(pool.rows, pool.granted)
            counts = np.array([*counts, class_size - sum(counts)])
            pooled = [lookup.rare] if pool.has_other else []
            values = np.array([*lookup.values, *pooled, lookup.missing], float)
            distinct, inverse = np.unique(values[counts > 0], return_inverse=True)
            frequency_tables.append(
                (distinct, np.bincount(inverse, counts[counts > 0]))
            )
        return frequency_tables

    def moments_of_counts(
        self, class_counts: Mapping[int, ClassCounts]
    ) -> dict[int, dict[int, Moments]]:
        """Compute the moments of the pre-PCA features, keyed by split and outcome."""
        return {
            split: {
                outcome: Moments.of_counts(
                    self.value_counts(split, outcome, class_size)
                )
                for outcome, class_size in enumerate(counts)
            }
            for split, counts in class_counts.items()
        }

    def level_numbers(self, *codes: pa.Array) -> list[np.ndarray]:
        """Map each predictor's codes to level indices shared by all splits. Runs on executors."""
        return [
            LevelLookup(vocab, range(len(vocab)), len(vocab), len(vocab) + 1).look_up(
                column
            )
            for vocab, column in zip(self._ever_kept, codes)
        ]

    def features_of(
        self, split: int, level_indices: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Build one split's feature matrix from ``level_indices``. Runs on executors."""
        tables = self._values_by_number[split]
        features = np.array(
            [table.take(indices) for table, indices in zip(tables, level_indices)]
        ).T
        return self.components[split].project(features) if self.components else features

    def _features(self, split: int, *codes: pa.Array) -> np.ndarray:
        return self.features_of(split, self.level_numbers(*codes))

    @cached_property
    def _level_values(self) -> dict[int, dict[str, LevelLookup]]:
        """Code-to-value lookups by split and predictor, with any scaling already applied."""
        if not self.encodings:
            return {
                split: build_indicator_lookups(pools)
                for split, pools in self.pools.items()
            }
        lookups = {
            split: build_encoding_lookups(pools, self.encodings[split])
            for split, pools in self.pools.items()
        }
        for split, scaler in self.scalers.items():
            for name, mean, std in zip(self.predictors, scaler.mean, scaler.deviation):
                codes, values, *fallbacks = lookups[split][name]
                scaled = (
                    Scaler([mean], [std])
                    .scale(np.array([*values, *fallbacks]))
                    .tolist()
                )
                lookups[split][name] = LevelLookup(codes, scaled[:-2], *scaled[-2:])
        return lookups

    @cached_property
    def _ever_kept(self) -> list[list]:
        split_pools = self.pools.values()
        return [
            sorted({code for pools in split_pools for code in pools[name].codes})
            for name in self.predictors
        ]

    @cached_property
    def _values_by_number(self) -> dict[int, list[np.ndarray]]:
        def build_value_table(vocab: list, lookup: LevelLookup) -> np.ndarray:
            value_by_code = dict(zip(lookup.codes, lookup.values))
            values = (value_by_code.get(code, lookup.rare) for code in vocab)
            return np.array([*values, lookup.rare, lookup.missing], float)

        return {
            split: list(map(build_value_table, self._ever_kept, lookups.values()))
            for split, lookups in self._level_values.items()
        }

    def only(self, *splits: int) -> FittedRecipe:
        steps = self.pools, self.encodings, self.scalers, self.components
        return FittedRecipe(
            *({split: step[split] for split in splits if step} for step in steps)
        )

    def describe(self, spark: SparkSession, split: int = FULL_SPLIT) -> DataFrame:
        """Return one split's fitted parameters as ``step``, ``predictor``, ``term``, ``value``."""
        rows = [
            (step, name, term, value)
            for index, name in enumerate(self.predictors)
            for step, terms in self._terms(split, index, name).items()
            for term, value in terms.items()
        ]
        return create_small_df(
            spark, rows, "step string, predictor string, term string, value double"
        )

    def _terms(self, split: int, index: int, name: str) -> dict[str, dict[str, float]]:
        pool = self.pools[split][name]
        steps = {"pool": dict(zip(pool.levels, np.divide(pool.rows, sum(pool.rows))))}
        if encodings := self.encodings.get(split):
            encoding = encodings[name]
            steps["encode"] = dict(
                zip(pool.levels, encoding.values), fallback=encoding.fallback
            )
        if scaler := self.scalers.get(split):
            steps["normalize"] = {
                "mean": scaler.mean[index],
                "sd": scaler.deviation[index],
            }
        if components := self.components.get(split):
            loadings = [component[index] for component in components.loadings]
            steps["pca"] = dict(zip(component_names(len(loadings)), loadings))
        return steps


@dataclass(frozen=True)
class CodedTraining(TrainingSet):
    """A training set stored once as category codes and fold IDs, plus any ``synthetic`` rows.

    ``rows`` is a lazy view that applies each split's recipe on read.
    """

    resamples: Resamples
    coded: DataFrame | PackedBatches
    recipe: FittedRecipe
    synthetic: DataFrame | None

    def only(self, splits: Sequence[int]) -> CodedTraining:
        recipe = self.recipe.only(*splits)
        synthetic_df = self.synthetic
        train_df = resolve_features(recipe.training_rows(self.coded))
        if synthetic_df is not None:
            synthetic_df = synthetic_df.filter(col("split").isin(*splits))
            train_df = append_synthetic(train_df, synthetic_df)
        moments = {split: self.moments[split] for split in splits}
        return CodedTraining(
            train_df, moments, self.resamples, self.coded, recipe, synthetic_df
        )

    def rows_for_tasks(self) -> FeatureRows:
        rows = self.recipe.training_rows(self.resamples.coded())
        if self.synthetic is None:
            return rows
        flagged_rows = rows.transform(lambda df: df.withColumn("synthetic", lit(False)))
        return replace(flagged_rows, ready=self.synthetic)

    def solve(
        self,
        design: Design,
        statistic: Statistic,
        solvers: Mapping[tuple[int, Hashable], Solver],
        add: Add = operator.add,
    ) -> dict:
        recipe, coded = self.recipe, self.coded

        def to_block(_: int, batch: pa.RecordBatch) -> np.ndarray:
            level_indices = recipe.level_numbers(*batch["features"].flatten())
            return np.column_stack(
                [batch["split"], batch["outcome"], *level_indices]
            ).astype(float)

        def build_design_matrix(split: int, block: np.ndarray) -> np.ndarray:
            _, outcomes, *level_indices = block.T.compress(
                block[:, 0] != split, axis=1
            ).astype(np.int64)
            return design(split, outcomes, recipe.features_of(split, level_indices))

        n_rows = sum(sum(self.resamples.census.classes[split]) for split in self.splits)
        synthetic_rows = None
        if self.synthetic is not None:
            synthetic_rows = build_design_rows(
                self.synthetic, sum(self.sizes.values()) - n_rows, design
            )
        return run_solvers(
            coded,
            n_rows,
            to_block,
            statistic,
            solvers,
            add,
            build_design_matrix,
            synthetic_rows,
        )

    def densities(self, smoothness: Sequence[float]) -> list[Curves]:
        if self.synthetic is not None or self.recipe.components:
            with held_setting(self.rows.sparkSession, *SMALL_BATCH_SETTING):
                return super().densities(smoothness)
        return [
            estimate_densities_from_counts(
                (split, outcome, feature), *table, smoothness
            )
            for split, counts in self.counts.items()
            for outcome, class_size in enumerate(counts)
            for feature, table in enumerate(
                self.recipe.value_counts(split, outcome, class_size)
            )
        ]


@dataclass(frozen=True)
class PreparedRecipe:
    """A recipe fitted on resamples, with the resulting training set."""

    resamples: Resamples
    recipe: FittedRecipe
    training: CodedTraining

    def held_out(self) -> DataFrame:
        """Return each fold's validation rows with out-of-fold features and no oversampling."""
        validation_df = self.recipe.bake(self.resamples.assessment())
        return validation_df.select("split", "row_id", "outcome", "features")

    def score_held_out(self, models: FittedGrid) -> DataFrame:
        """Return the ``held_out`` rows with ``scores`` in place of their features."""
        score_fn = (
            self.recipe.bake_and_score
            if isinstance(models, RowwiseGrid)
            else self.recipe.score
        )
        scored_df = score_fn(self.resamples.assessment(), models)
        return scored_df.select("split", "row_id", "outcome", "scores")


def _nullify_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    return replace_column(batch, "features", pa.nulls(len(batch)))


def _scaler_from_counts(
    pools: dict[str, Pool], encodings: dict[str, Encoding], n: int
) -> Scaler:
    """Fit a scaler from level counts, which suffice because each level encodes to one value."""
    means, stds = [], []
    for name, encoding in encodings.items():
        offsets = np.array(encoding.values) - encoding.fallback
        counts = np.array(pools[name].rows)
        mean_offset = counts @ offsets / max(n, 1)
        sum_squares = (
            counts @ (offsets - mean_offset) ** 2 + (n - counts.sum()) * mean_offset**2
        )
        means.append(float(encoding.fallback + mean_offset))
        stds.append(float(np.sqrt(sum_squares / max(n - 1, 1))))
    return Scaler(means, stds)
