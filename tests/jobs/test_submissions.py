"""Compare each submission against a reference model fitted with its selected hyperparameters."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from grantcast.conventions import PREDICTORS
from grantcast.jobs import submissions
from grantcast.plans.catalog import SUBMISSIONS
from tests import brute_force
from tests.jobs.direct_fits import CASES, assert_matches_direct_fit, knn
from tests.support import to_pandas


def run_submission(tables, job, **options):
    result = tables.result(job, "id", **options)
    assert_array_equal(result.id, tables.scoring.id)
    assert result.action.between(0, 1).all()
    predictor_key = tables.scoring[list(PREDICTORS)].astype(str).agg(" ".join, axis=1)
    assert (result.action.groupby(predictor_key).nunique() == 1).all()
    return result


@pytest.mark.parametrize("case", CASES, ids=[case[0] for case in CASES])
def test_submission_matches_reference_fit_with_best_params(tables, tmp_path, case):
    name, stage, model, tolerance = case
    result = run_submission(
        tables, getattr(submissions, name), output_dir=str(tmp_path)
    )
    grid = SUBMISSIONS[name].grid
    best_params = {
        parameter: result[parameter].unique().item() for parameter in grid.parameters
    }
    assert best_params in map(grid.settings, grid.candidates)
    assert_matches_direct_fit(tables, case, best_params, result.action)
    if not best_params:
        return

    def compute_cv_auc(params):
        folds = (tables.features(stage, fold) for fold in range(1, 6))
        return np.mean(
            [
                brute_force.auc(model(*inputs, **params), labels)
                for *inputs, labels in folds
            ]
        )

    tuning = to_pandas(pq.read_table(tmp_path / f"{name}_tuning"))
    assert tuning[tuning.best][list(best_params)].drop_duplicates().to_dict(
        "records"
    ) == [best_params]
    assert_allclose(tuning[tuning.best].mean_auc, tuning.mean_auc.max())
    is_deterministic = tolerance < 1e-4
    if is_deterministic:
        assert (
            compute_cv_auc(best_params)
            >= max(map(compute_cv_auc, map(grid.settings, grid.candidates))) - 0.03
        )


def test_report_submission_tuning(tables, tmp_path):
    job = submissions.report_submission_tuning
    report = tables.result(job, "config", "fold", output_dir=str(tmp_path))
    assert report.job.nunique() == 14
    for name, rows in report.groupby("job"):
        workflow = SUBMISSIONS[name]
        auc_by_config = rows.groupby("config").roc_auc
        settings = rows[["config", "setting_1", "setting_2"]].dropna(axis=1)
        assert_allclose(
            settings, np.repeat(workflow.grid.rows(), workflow.folds, axis=0)
        )
        assert (abs(rows.n - len(tables.training) / workflow.folds) < 1).all()
        n_synthetic = rows.train_rows + rows.n - len(tables.training)
        assert (
            (n_synthetic > 0).all()
            if workflow.recipe.balance
            else (n_synthetic == 0).all()
        )
        assert_allclose(rows.mean_auc, auc_by_config.transform("mean"))
        assert_allclose(rows.std_err, auc_by_config.transform("sem"), atol=1e-12)
        best_config = rows.config[rows.mean_auc >= rows.mean_auc.max() - 1e-9].min()
        assert_array_equal(rows.best, rows.config == best_config)
        assert len(pq.read_table(tmp_path / f"{name}_tuning")) == len(rows)
        assert any((tmp_path / name).glob("part-*.csv"))


def test_submit_logistic(tables):
    result = run_submission(tables, submissions.submit_logistic)
    training = tables.training
    points = brute_force.indicators(training, training, 0.01)
    queries = brute_force.indicators(training, tables.scoring, 0.01)
    outcomes = training.outcome.to_numpy()
    expected, is_identifiable = brute_force.identifiable_logistic(
        points, outcomes, queries
    )
    assert is_identifiable.mean() > 0.2
    assert np.abs(result.action - expected)[is_identifiable].max() < 1e-4


def test_approx_knn_submission(tables):
    result = run_submission(tables, submissions.approx_knn_submission)
    points, outcomes, queries, _ = tables.features("standardized")
    assert np.mean(np.abs(result.action - knn(points, outcomes, queries, 10))) < 0.02
