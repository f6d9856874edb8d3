"""Invariant checks for SMOTE-balanced tables that hold for any random seed."""

import numpy as np
from numpy.testing import assert_allclose, assert_array_equal

from tests import brute_force


def check_balanced_table(table, features, ids, points, outcomes):
    original = table[~table.synthetic]
    assert_array_equal(original.row_no, ids)
    assert_array_equal(original.outcome, outcomes)
    assert_allclose(original[features], points, atol=1e-5)
    assert original[["source_id", "neighbor_id", "gap"]].isna().all(axis=None)
    assert (
        check_synthetic_rows(table[table.synthetic], features, ids, points, outcomes)
        == 1
    )


def check_synthetic_rows(synthetic, features, ids, points, outcomes) -> float:
    """Validate the rows and return the fraction whose neighbour is in the source's five nearest."""
    minority_class = np.bincount(outcomes).argmin()
    ids, minority = ids[outcomes == minority_class], points[outcomes == minority_class]
    assert_array_equal(synthetic.row_no, np.arange(len(points) - 2 * len(minority)) + 1)
    assert (synthetic.outcome == minority_class).all()
    assert set(synthetic.source_id) | set(synthetic.neighbor_id) <= set(ids)
    assert (synthetic.source_id != synthetic.neighbor_id).all()
    source, neighbor = (
        np.searchsorted(ids, list(synthetic[c])) for c in ("source_id", "neighbor_id")
    )
    assert np.ptp(np.bincount(source, minlength=len(ids))) <= 1
    assert 2 < synthetic.groupby("source_id").neighbor_id.nunique().max() <= 5

    gap = synthetic.gap.to_numpy()
    delta = minority[neighbor] - minority[source]
    assert_allclose(
        synthetic[features], minority[source] + gap[:, None] * delta, atol=1e-5
    )
    assert_allclose(
        np.sort(gap), np.linspace(0, 1, len(gap)), atol=2 / np.sqrt(len(gap))
    )
    knn_radius = brute_force.nearest(minority, minority, 5, skip_self=True)[1][:, -1]
    return np.mean(np.linalg.norm(delta, axis=1) <= knn_radius[source] + 1e-6)
