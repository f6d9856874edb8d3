"""Test the log-loss and hinge-loss solvers and calibration on numerically difficult inputs."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from grantcast.conventions import UnfitDataError
from grantcast.functions.state import create_small_df
from grantcast.models import hinge_loss, log_loss
from grantcast.models.base import TrainingSet
from grantcast.models.calibration import fit_sigmoids
from grantcast.models.hinge_loss import hinge_sums, minimise_hinge_loss
from grantcast.models.log_loss import log_loss_sums, minimise_log_loss
from grantcast.models.logistic import Logistic
from grantcast.models.svm import LinearSvm
from grantcast.operators import random_intercept
from grantcast.operators.iteration import solve_on_block
from tests import brute_force
from tests.support import make_feature_rows, to_pandas


def make_challenging_dataset(kind: str, random, size: int = 3000):
    points = random.normal(size=(size, 4))
    noise = {"separable": 0, "weak": 8}.get(kind, 1) * random.logistic(size=size)
    if kind == "collinear":
        points[:, 1], points[:, 3] = points[:, 0], 0
    if kind == "discrete":
        points = points.round()
    if kind == "hot row":
        points[::3] = points[0]
    if kind == "outlier":
        points[0] = -50
    signal = points[:, 0] + points[:, 2] + noise
    return points, (signal > np.quantile(signal, 0.15)).astype(int)


DATASET_KINDS = [
    "plain",
    "separable",
    "weak",
    "collinear",
    "discrete",
    "hot row",
    "outlier",
]


@pytest.mark.parametrize(
    "lasso, ridge", [(0, 0), (1e-10, 0), (0.003, 0), (0.01, 0.01), (1, 0)]
)
@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_logistic_solution_is_optimal(random, kind, lasso, ridge):
    points, outcomes = make_challenging_dataset(kind, random)
    design = brute_force.with_intercept(points)
    solver = minimise_log_loss(np.zeros(5), lasso, ridge)
    beta, _ = solve_on_block(np.column_stack([outcomes, design]), log_loss_sums, solver)
    gradient = design.T @ (brute_force.sigmoid(design @ beta) - outcomes) / len(design)
    subgradient = gradient[1:] + ridge * beta[1:] + lasso * np.sign(beta[1:])
    assert (
        abs(gradient[0]) < 1e-9
        and (np.abs(subgradient) <= lasso * (beta[1:] == 0) + 1e-9).all()
    )
    if kind == "collinear":
        assert beta[4] == 0


@pytest.mark.parametrize("cost", [2**-10, 0.2, 32])
@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_svm_objective_is_no_worse_than_reference(random, kind, cost):
    points, outcomes = make_challenging_dataset(kind, random)
    signed_design = brute_force.with_intercept(points) * (2 * outcomes - 1)[:, None]
    beta, objective = solve_on_block(
        signed_design, hinge_sums, minimise_hinge_loss(4, cost)
    )
    reference_beta = brute_force.fit_svm(points, outcomes, cost)
    assert objective == pytest.approx(
        brute_force.hinge_objective(points, outcomes, cost, beta)
    )
    assert objective <= brute_force.hinge_objective(
        points, outcomes, cost, reference_beta
    ) * (1 + 1e-9)
    if kind == "weak":
        assert list(beta) == [1, 0, 0, 0, 0]


def test_distributed_svm_matches_single_block_fit(spark, random):
    points, outcomes = make_challenging_dataset("hot row", random, 30_000)
    training = TrainingSet.of(make_feature_rows(spark, points, outcomes))
    (fit,) = LinearSvm.fit_grid(training, [LinearSvm(1.0)]).fits[0]
    (scaled,) = brute_force.standardize(points)
    signed_design = brute_force.with_intercept(scaled) * (2 * outcomes - 1)[:, None]
    beta, _ = solve_on_block(signed_design, hinge_sums, minimise_hinge_loss(4, 1.0))
    assert_allclose(fit.coefficients, beta, atol=1e-6)


def test_binary_feature_predicts_group_rates_unless_shrunk_to_zero(spark):
    df = make_feature_rows(spark, [[0]] * 4 + [[1]] * 4, [1, 1, 1, 0, 1, 0, 0, 0])
    fitted = Logistic.fit_grid(
        TrainingSet.of(df), [Logistic(), Logistic(penalty=1, mixture=1)]
    )
    scores = np.stack(to_pandas(fitted.score(df), "row_id").scores)
    assert_allclose(scores, [[0.75, 0.5]] * 4 + [[0.25, 0.5]] * 4)


@pytest.mark.parametrize("outcomes", [[], [1, 1]])
def test_training_set_requires_both_classes(spark, outcomes):
    with pytest.raises(UnfitDataError, match="both classes"):
        TrainingSet.of(make_feature_rows(spark, np.ones((len(outcomes), 1)), outcomes))


@pytest.mark.parametrize("task_rows", [5, 1000], ids=["across tasks", "in one task"])
def test_calibration_matches_reference(spark, random, task_rows):
    labels = np.arange(60) % 3 > 0
    groups = [
        (labels + random.normal(size=60), labels),
        (np.where(labels, 1e3, -1e3) + random.normal(size=60), labels),
        (np.full(60, 0.1), labels),
        (random.normal(size=60), np.ones(60)),
        (np.array([2.0]), np.zeros(1)),
    ]
    rows = [(i, int(y), m) for i, group in enumerate(groups) for m, y in zip(*group)]
    margins = create_small_df(spark, rows, "run int, outcome int, margin double")
    fitted = sorted(fit_sigmoids(margins, ["run"], task_rows).collect())
    expected = [
        (i, len(m), *brute_force.fit_sigmoid(m, y)) for i, (m, y) in enumerate(groups)
    ]
    assert_allclose(fitted, expected, atol=1e-7)
    assert [row.slope for row in fitted[2:]] == [0, 0, 0]


def test_solvers_raise_at_iteration_limit(random, monkeypatch):
    for module in hinge_loss, log_loss:
        monkeypatch.setattr(module, "_MAX_PASSES", 1)
    monkeypatch.setattr(random_intercept, "_MAX_STEPS", 1)
    points, outcomes = make_challenging_dataset("plain", random, 200)
    design = brute_force.with_intercept(points)
    levels = np.array([[90.0, 80, 1], [70, 10, 1]])
    for block, statistic, solver in (
        (design * (2 * outcomes - 1)[:, None], hinge_sums, minimise_hinge_loss(4, 1.0)),
        (
            np.column_stack([outcomes, design]),
            log_loss_sums,
            minimise_log_loss(np.zeros(5)),
        ),
        (
            levels,
            random_intercept.likelihood_sums,
            random_intercept.maximise_likelihood(),
        ),
    ):
        with pytest.raises(ArithmeticError, match="did not converge"):
            solve_on_block(block, statistic, solver)
