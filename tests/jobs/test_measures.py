"""Compare PCA, k-NN, SMOTE and kernel densities of the measures against reference results."""

import numpy as np
from numpy.testing import assert_allclose, assert_array_equal

from grantcast.conventions import MEASURES
from grantcast.jobs import measures as jobs
from grantcast.operators.components import component_names
from tests import brute_force
from tests.jobs.balance_checks import check_balanced_table, check_synthetic_rows

MEASURE_COLUMNS = list(MEASURES)


def test_pca_fit(tables):
    data = tables.measures
    result = tables.result(jobs.pca_fit)
    loadings, variances = brute_force.components(data.scaled[data.training])
    fitted = result.pivot(index="component", columns="measure", values="loading")[
        MEASURE_COLUMNS
    ]
    assert_allclose(fitted, loadings, atol=1e-8)
    assert_allclose(result.variance, variances[result.component - 1])
    assert_allclose(
        result.cumulative_share, np.cumsum(variances)[result.component - 1] / 9
    )


def test_pca_project(tables):
    data = tables.measures
    scores = tables.result(jobs.pca_project, "row_id")[component_names(9)].to_numpy()
    loadings, _ = brute_force.components(data.scaled[data.training])
    assert_allclose(scores[:, : len(loadings)], data.scaled @ loadings.T, atol=1e-8)
    assert np.isnan(scores[:, len(loadings) :]).all()


def test_knn_join(tables):
    data = tables.measures
    result = tables.result(jobs.knn_join, "query_id", "place")
    queries = data.scaled[data.queries]
    points = data.scaled[data.training]
    indices, distances = brute_force.nearest(queries, points, 10)
    assert_array_equal(result.query_id, np.repeat(data.ids[data.queries], 10))
    assert_array_equal(result.place, np.tile(np.arange(1, 11), len(indices)))
    assert_array_equal(result.neighbor_id, data.ids[data.training][indices.ravel()])
    assert_allclose(result.distance, distances.ravel(), atol=1e-8)


def test_approx_knn_join(tables):
    data = tables.measures
    result = tables.result(jobs.approx_knn_join, "query_id", "place")
    _, distances = brute_force.nearest(
        data.scaled[data.queries], data.scaled[data.training], 10
    )
    assert_array_equal(result.query_id, np.repeat(data.ids[data.queries], 10))
    assert not result.duplicated(["query_id", "neighbor_id"]).any()
    query_idx, neighbor_idx = (
        np.searchsorted(data.ids, result[c]) for c in ("query_id", "neighbor_id")
    )
    assert data.training[neighbor_idx].all()
    true_distance = np.linalg.norm(
        data.scaled[query_idx] - data.scaled[neighbor_idx], axis=1
    )
    assert_allclose(result.distance, true_distance, atol=1e-8)
    assert np.mean(true_distance <= np.repeat(distances[:, -1], 10) + 1e-6) >= 0.9


def test_minority_neighbors(tables):
    data = tables.measures
    result = tables.result(jobs.minority_neighbors, "row_id", "place")
    minority = np.flatnonzero(data.training)[
        data.outcomes == np.bincount(data.outcomes).argmin()
    ]
    points = data.scaled[minority]
    indices, distances = brute_force.nearest(points, points, 5, skip_self=True)
    assert_array_equal(result.row_id, np.repeat(data.ids[minority], 5))
    assert_array_equal(result.neighbor_id, data.ids[minority][indices.ravel()])
    assert_allclose(result.distance, distances.ravel(), atol=1e-8)


def test_smote_balance(tables):
    data = tables.measures
    result = tables.result(jobs.smote_balance, "synthetic", "row_no")
    training_data = data.ids[data.training], data.scaled[data.training], data.outcomes
    check_balanced_table(result, MEASURE_COLUMNS, *training_data)


def test_approx_smote_balance(tables):
    data = tables.measures
    result = tables.result(jobs.approx_smote_balance, "row_no")
    training_data = data.ids[data.training], data.scaled[data.training], data.outcomes
    assert check_synthetic_rows(result, MEASURE_COLUMNS, *training_data) >= 0.9


def test_approx_kernel_densities(tables):
    data = tables.measures
    result = tables.result(jobs.approx_kernel_densities, "point")
    assert len(result) == 9 * 2 * 512
    for (name, outcome), curve in result.groupby(["measure", "outcome"]):
        values = np.sort(
            data.raw[data.training][
                data.outcomes == outcome, MEASURE_COLUMNS.index(name)
            ]
        )
        n, (bandwidth,) = len(values), curve.bandwidth.unique()
        rank_error = (0.001 * n + 1) / (n - 1)
        iqrs = [
            np.ptp(np.quantile(values, [0.25 + eps, 0.75 - eps]))
            for eps in (rank_error, -rank_error)
        ]
        low, high = (
            0.9 * n**-0.2 * min(values.std(ddof=1), iqr / 1.34 or np.inf)
            for iqr in iqrs
        )
        assert low * (1 - 1e-9) <= bandwidth <= high * (1 + 1e-9)
        grid, density = brute_force.density_curve(values, bandwidth)
        assert (curve.n == n).all() and (curve.density >= 0).all()
        assert_allclose(curve.x, grid)
        assert_allclose(curve.density, density, atol=0.002 * density.max())
