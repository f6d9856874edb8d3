"""Compare categorical encodings, recipes and sketches against reference implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from grantcast.conventions import PREDICTORS
from grantcast.jobs import categories, profiling
from grantcast.operators.components import component_names
from tests import brute_force
from tests.jobs.balance_checks import check_balanced_table

PREDICTOR_COLUMNS = list(PREDICTORS)


def test_mixed_encoding_fit(tables):
    result = tables.result(categories.mixed_encoding_fit, "level")
    for name, encoder in brute_force.fit_encoders(tables.training, 0.001).items():
        rows = result[result.predictor == name].set_index("level")
        levels, mu, sigma, fallback = encoder
        expected = levels.assign(mu=mu, sigma=sigma, fallback=fallback)
        pd.testing.assert_frame_equal(rows[expected.columns], expected, atol=1e-5)


def test_mixed_encoding_unpooled(tables):
    result = tables.result(categories.mixed_encoding_unpooled).astype({"code": str})
    for name, encoder in brute_force.fit_encoders(tables.training, 0).items():
        rows = (
            result[result.predictor == name]
            .set_index("code")
            .sort_index()
            .rename_axis("level")
        )
        expected = encoder.levels.assign(sigma=encoder.sigma)
        pd.testing.assert_frame_equal(rows[expected.columns], expected, atol=1e-5)


def test_mixed_encoding_apply(tables):
    result = tables.result(categories.mixed_encoding_apply, "id")
    assert_array_equal(result.id, tables.scoring.id)
    assert_allclose(result[PREDICTOR_COLUMNS], tables.features("encoded")[2], atol=1e-5)


def test_out_of_fold_encodings(tables):
    result = tables.result(categories.out_of_fold_encodings, "row_id")
    assert_array_equal(
        result[["row_id", "outcome"]], tables.training[["row_id", "outcome"]]
    )
    assert_array_equal(result.fold, np.arange(len(result)) % 5 + 1)
    for fold, rows in result.groupby("fold"):
        assert_allclose(
            rows[PREDICTOR_COLUMNS], tables.features("encoded", fold)[2], atol=1e-5
        )


def test_recipe_fit_state(tables):
    encoded = tables.features("encoded")[0]
    loadings, _ = brute_force.components(tables.features("standardized")[0])
    expected = {}
    for i, (name, encoder) in enumerate(
        brute_force.fit_encoders(tables.training, 0.001).items()
    ):
        steps = {
            "pool": dict(encoder.levels.n / encoder.levels.n.sum()),
            "encode": dict(encoder.levels.encoding, fallback=encoder.fallback),
            "normalize": {
                "mean": encoded[:, i].mean(),
                "sd": encoded[:, i].std(ddof=1),
            },
            "pca": dict(zip(component_names(9), loadings[:, i])),
        }
        for step, terms in steps.items():
            expected.update(
                {(step, name, term): value for term, value in terms.items()}
            )
    result = tables.result(categories.recipe_fit_state).set_index(
        ["step", "predictor", "term"]
    )
    assert result.value.to_dict() == pytest.approx(expected, abs=1e-5)


def test_recipe_bake_components(tables):
    scores = tables.result(categories.recipe_bake_components, "id")[
        component_names(9)
    ].to_numpy()
    expected = tables.features("components")[2]
    assert_allclose(scores[:, : expected.shape[1]], expected, atol=1e-4)
    assert np.isnan(scores[:, expected.shape[1] :]).all()


def test_balanced_training_table(tables):
    result = tables.result(categories.balanced_training_table, "synthetic", "row_no")
    points, outcomes, *_ = tables.features("encoded", threshold=0.01)
    check_balanced_table(
        result, PREDICTOR_COLUMNS, tables.training.row_id.to_numpy(), points, outcomes
    )


def test_knn_join_encoded(tables):
    result = tables.result(categories.knn_join_encoded, "id", "place")
    points, _, queries, _ = tables.features("standardized")
    indices, distances = brute_force.nearest(queries, points, 10)
    assert_array_equal(result.id, np.repeat(tables.scoring.id, 10))
    assert_allclose(result.distance, distances.ravel(), atol=1e-5)
    # Job and reference encodings differ in the seventh digit, which can reorder near ties.
    assert (
        np.mean(result.neighbor_id == tables.training.row_id.values[indices.ravel()])
        > 0.999
    )


def test_approx_frequent_levels(tables):
    result = tables.result(profiling.approx_frequent_levels)
    for name in PREDICTORS:
        counts = tables.training[name].dropna().astype("int64").value_counts()
        rows = result[result.predictor == name]
        total = counts.sum()
        assert (rows.total == total).all()
        assert set(counts.index[counts >= 0.001 * total]) <= set(rows.code)
        assert set(rows.code) <= set(counts.index[counts >= 0.0005 * total])
        assert_allclose(rows.n_estimate, counts[rows.code], atol=0.0005 * total)


def test_approx_level_cardinality(tables):
    result = tables.result(profiling.approx_level_cardinality).set_index("predictor")
    for name in PREDICTORS:
        train = set(tables.training[name].dropna())
        score = set(tables.scoring[name].dropna())
        assert_allclose(
            result.loc[name], [len(train), len(score), len(train | score)], rtol=0.05
        )
