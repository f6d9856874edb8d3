"""Tests for executor resource usage during cross-validation."""

import re
from dataclasses import astuple, replace
from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from grantcast.models import logistic
from grantcast.models.base import TrainingSet
from grantcast.models.bayes import KernelBayes
from grantcast.models.knn import NearestNeighbors
from grantcast.models.logistic import Logistic
from grantcast.models.svm import LinearSvm
from grantcast.operators import iteration
from grantcast.operators.components import fit_components
from grantcast.operators.features import compute_class_moments
from grantcast.operators.folds import assign_full_split
from grantcast.operators.metrics import compute_candidate_aucs
from grantcast.operators.unbaked import resolve_features
from grantcast.plans import catalog
from grantcast.plans.grid import Grid
from grantcast.plans.resamples import Resamples
from grantcast.plans.tuning import cross_validate, score_out_of_fold
from grantcast.plans.workflow import Workflow
from tests.support import make_feature_rows, to_pandas


@pytest.fixture(scope="module")
def resamples(spark):
    df = spark.range(600).selectExpr(
        "id AS row_id",
        "int(id % 7 + id % 5 + id % 11 > 6) AS outcome",
        "id % 7 a",
        "id % 5 b",
    )
    return Resamples.dealt(df, 3)


def test_held_out_rows_are_preprocessed_and_scored_in_one_python_worker(
    resamples, capsys
):
    prepared = catalog.PCA_RECIPE.prepare(resamples)
    scored_df = score_out_of_fold(prepared, [Logistic()])
    scored_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    expected_df = Logistic().fit(prepared.training).score(prepared.held_out())
    assert_array_equal(
        *(np.stack(to_pandas(df, "row_id").scores) for df in (scored_df, expected_df))
    )


def test_balanced_fits_do_not_copy_original_rows_per_fold(resamples):
    training = (
        catalog.with_class_balancing(catalog.ENCODED_RECIPE).prepare(resamples).training
    )
    stacked = Logistic().fit(TrainingSet(training.rows, training.moments))
    shared = Logistic().fit(replace(training, rows=training.rows.limit(0)))
    for split in training.splits:
        assert_allclose(
            shared.fits[split][0].coefficients, stacked.fits[split][0].coefficients
        )


@pytest.mark.parametrize("noise", [1, 0], ids=["overlapping", "separable"])
def test_warm_start_for_small_penalties_reaches_same_minima_in_fewer_evaluations(
    spark, random, monkeypatch, noise
):
    query_counts = []
    original_measure = iteration._measure

    def spy_measure(statistic, queries, *args):
        query_counts[-1] += len(queries)
        return original_measure(statistic, queries, *args)

    def fit(shared_start_rows):
        query_counts.append(0)
        monkeypatch.setattr(
            logistic, "SHARED_START_ROWS", shared_start_rows, raising=False
        )
        return Logistic.fit_grid(training, catalog.ELASTIC_NET_GRID.candidates)

    features = random.normal(size=(2000, 3))
    outcomes = features @ [1, -0.5, 0] + noise * random.logistic(size=2000) > 0
    training = TrainingSet.of(make_feature_rows(spark, features, outcomes))
    monkeypatch.setattr(iteration, "_measure", spy_measure)
    grids = fit(2001), fit(2000)
    assert_allclose(
        *([fitted.objective for fitted in grid.fits[0]] for grid in grids), atol=1e-10
    )
    assert_allclose(*(grid.score_points(0, features) for grid in grids), atol=1e-6)
    assert query_counts[1] < 0.7 * query_counts[0]


@pytest.fixture
def workers_per_task(spark, monkeypatch, capsys):
    """Record the maximum number of Python operators per stage for each collect or checkpoint."""
    worker_counts, df_class = [], type(spark.range(0))

    def spy_on(action):
        def wrapper(df):
            df.explain()
            stages = re.split(r"Exchange|Scan", capsys.readouterr().out)
            worker_counts.append(
                max(
                    len(re.findall(r"InArrow|ArrowEvalPython", stage))
                    for stage in stages
                )
            )
            return action(df)

        return wrapper

    for name in ("collect", "checkpoint"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    return worker_counts


def test_tuning_balanced_naive_bayes_uses_one_worker_per_task(
    resamples, workers_per_task
):
    prepared = catalog.with_class_balancing(catalog.PCA_RECIPE).prepare(resamples)
    results = cross_validate(prepared, catalog.SMOOTHNESS_GRID)
    assert max(workers_per_task) == 1
    candidates = catalog.SMOOTHNESS_GRID.candidates
    for fold, index, auc in compute_candidate_aucs(
        score_out_of_fold(prepared, candidates), 200, 9
    ).collect():
        assert results.aucs[candidates[index]][fold] == auc


def test_knn_preprocessing_and_search_share_one_worker_per_task(
    resamples, workers_per_task
):
    prepared = catalog.with_class_balancing(catalog.PCA_RECIPE).prepare(resamples)
    scored_df = score_out_of_fold(prepared, [NearestNeighbors()])
    assert max(workers_per_task) == 1
    training = TrainingSet(prepared.training.rows, prepared.training.moments)
    expected_df = NearestNeighbors().fit(training).score(prepared.held_out())
    assert_array_equal(
        *(np.stack(to_pandas(df, "row_id").scores) for df in (scored_df, expected_df))
    )


def test_tuning_knn_uses_one_worker_per_task(resamples, workers_per_task):
    prepared = catalog.PCA_RECIPE.prepare(resamples)
    candidates = catalog.SHORT_KNN_GRID.candidates
    results = cross_validate(prepared, catalog.SHORT_KNN_GRID)
    assert max(workers_per_task) == 1
    for fold, index, auc in compute_candidate_aucs(
        score_out_of_fold(prepared, candidates), 200, 9
    ).collect():
        assert results.aucs[candidates[index]][fold] == auc


def test_naive_bayes_with_pca_predicts_with_one_worker_per_task(
    resamples, workers_per_task
):
    df = resamples.rows.drop("fold")
    fitted = Workflow(catalog.PCA_RECIPE, Grid.of(KernelBayes())).fit(df)
    predictions = fitted.predict(df).collect()
    assert max(workers_per_task) == 1
    expected_df = fitted.model.predict(fitted.recipe.bake(assign_full_split(df))).drop(
        "split"
    )
    assert sorted(predictions) == sorted(expected_df.collect())


def test_svm_calibration_caches_training_rows_once(spark, random, monkeypatch):
    cached_row_counts = []
    original_as_blocks = iteration._as_blocks

    def spy_as_blocks(df, *args, **kwargs):
        cached_row_counts.append(df.count())
        return original_as_blocks(df, *args, **kwargs)

    monkeypatch.setattr(iteration, "_as_blocks", spy_as_blocks)
    features = random.normal(size=(300, 2))
    outcomes = features[:, 0] + random.normal(size=300) > 0
    assert (
        LinearSvm()
        .fit(TrainingSet.of(make_feature_rows(spark, features, outcomes)))
        .slope
        > 0
    )
    assert cached_row_counts == [300]


def test_statistics_match_for_deferred_and_resolved_features(resamples):
    rows = catalog.STANDARDIZED_RECIPE.fit(resamples).training_rows(resamples.packed)
    components = [
        fit_components(data, 2, 1.0, [1, 2, 3])
        for data in (rows, resolve_features(rows))
    ]
    moments = [compute_class_moments(data) for data in (rows, resolve_features(rows))]
    for split, outcome in product([1, 2, 3], [0, 1]):
        assert_allclose(*(by_split[split].variances for by_split in components))
        assert_allclose(
            *(np.hstack(astuple(by_split[split][outcome])) for by_split in moments)
        )
