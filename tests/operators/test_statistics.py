"""Tests for quantiles, densities, principal components, AUCs and distributed sums."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from grantcast.functions.arrow import to_matrix
from grantcast.functions.state import create_small_df
from grantcast.operators import metrics
from grantcast.operators.components import Components
from grantcast.operators.densities import estimate_densities
from grantcast.operators.features import Moments, compute_class_moments
from grantcast.operators.iteration import (
    FAN_IN,
    PARTIAL_SCHEMA,
    emit_partials,
    run_solvers,
    reduce_partials,
)
from grantcast.operators.joins import join_details
from grantcast.operators.quantiles import ValueRange, exact_quantiles
from grantcast.operators.scaling import Scaler
from tests import brute_force
from tests.support import make_feature_rows


def test_quantiles_are_exact_despite_ties_and_outliers(spark, random):
    groups = [
        np.append(random.normal(size=20_000), [-1e300, 1e300, 1e12]),
        random.poisson(0.1, 9000).astype(float),
        np.array([3.0, 4.0]),
        np.array([5.0]),
    ]
    rows = [(group, x) for group, values in enumerate(groups) for x in values]
    ranges = {
        group: ValueRange(len(v), v.min(), v.max()) for group, v in enumerate(groups)
    }
    probabilities = [0, 0.25, 0.5, 0.95, 1]
    actual = exact_quantiles(
        create_small_df(spark, rows, "group int, x double"), ranges, probabilities
    )
    for group, values in enumerate(groups):
        assert_allclose(actual[group], np.quantile(values, probabilities), rtol=1e-11)


def test_densities_match_brute_force_on_edge_case_features(spark, random):
    n = 400
    columns = [
        np.append(random.normal(size=n - 2), [1e5, -300]),
        1.7e9 + random.normal(size=n) * 1e4,
        random.poisson(0.05, n),
        np.full(n, -3.0),
        np.zeros(n),
    ]
    features = np.column_stack(columns)
    outcomes = np.arange(n) > 0
    df = make_feature_rows(spark, features, outcomes)
    curves = estimate_densities(df, compute_class_moments(df), smoothness=[0.5, 1.5])
    assert [(curve.outcome, curve.feature) for curve in curves] == [
        (1, i) for i in range(5)
    ]
    for curve in curves:
        values = features[outcomes, curve.feature]
        assert_allclose(
            curve.bandwidths, brute_force.bandwidth(values) * np.array([0.5, 1.5])
        )
        for bandwidth, density in zip(curve.bandwidths, curve.densities):
            assert_allclose(
                density, brute_force.density_curve(values, bandwidth)[1], rtol=1e-8
            )


def test_large_offset_does_not_change_z_scores(spark, random):
    near_zero = random.integers(2**20, size=(30_000, 1)) / 2**20
    outcomes = np.arange(30_000) % 2
    moments = compute_class_moments(
        make_feature_rows(spark, near_zero + 1e9, outcomes)
    )[0]
    z_scores = Scaler.of(Moments.combine(moments.values())).scale(near_zero + 1e9)
    assert_allclose(z_scores, brute_force.standardize(near_zero)[0], atol=5e-7)


def test_evicted_blocks_are_recomputed_during_fit(spark):
    def solver():
        first_total = yield None
        spark.catalog.clearCache()
        return first_total, (yield None)

    def to_block(split, batch):
        return to_matrix(batch["features"])

    df = make_feature_rows(spark, np.arange(100)[:, None])
    totals = run_solvers(
        df, 100, to_block, lambda block, _: block.sum(), {(0, "a"): solver()}
    )
    assert totals == {(0, "a"): (4950, 4950)}


def test_pca_handles_collinear_and_constant_features():
    fitted = Components.of(np.array([[1.0, 1, 0], [1, 1, 0], [0, 0, 1]]), 0.9)
    assert_allclose(fitted.loadings, [[0.5**0.5, 0.5**0.5, 0], [0, 0, 1]], atol=1e-12)
    assert_allclose([fitted.variances, fitted.cumulative_shares], [[2, 1], [2 / 3, 1]])
    assert Components.of(np.array([[1.0, -1], [-1, 1]]), 0.9).loadings[0][0] > 0
    assert Components.of(np.zeros((3, 3)), 0.9).loadings == []


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("task_rows", [10, 10_000], ids=["in ranges", "in one task"])
def test_candidate_aucs_match_brute_force(spark, random, task_rows):
    outcomes = random.integers(2, size=3000)
    noisy = outcomes + random.normal(size=3000)
    scores = np.column_stack([noisy, np.maximum(noisy, 0), 0.5 + noisy * 1e-12, -noisy])
    df = make_feature_rows(spark, scores, outcomes).withColumnRenamed(
        "features", "scores"
    )
    single_class_df = df.filter("outcome = 1").replace(0, 1, "split")
    actual = sorted(
        metrics.compute_candidate_aucs(
            df.union(single_class_df), 3000, 9, task_rows
        ).collect()
    )
    expected = [brute_force.auc(column.round(9), outcomes) for column in scores.T]
    assert [row.roc_auc for row in actual] == pytest.approx(
        expected + [None] * 4, abs=1e-12
    )


def test_candidate_aucs_do_not_explode_scores_for_large_splits(spark, random, capsys):
    outcomes = random.integers(2, size=6000)
    noisy = outcomes + random.normal(size=6000)
    scores = np.column_stack([noisy, noisy.round(), np.zeros(6000), np.exp(9 * noisy)])
    df = make_feature_rows(spark, scores, outcomes).withColumnRenamed(
        "features", "scores"
    )
    aucs_df = metrics.compute_candidate_aucs(df, 6000, task_rows=2500)
    aucs_df.explain()
    assert "explode" not in capsys.readouterr().out
    expected = [brute_force.auc(column, outcomes) for column in scores.T]
    assert [row.roc_auc for row in sorted(aucs_df.collect())] == pytest.approx(
        expected, abs=1e-12
    )


def test_tree_reduction_sums_partials_across_partitions(spark):
    def sum_ids(batches):
        return emit_partials(
            (i % 2, i) for batch in batches for i in batch["id"].to_pylist()
        )

    partials_df = spark.range(1000, numPartitions=FAN_IN + 1).mapInArrow(
        sum_ids, PARTIAL_SCHEMA
    )
    assert reduce_partials(partials_df, FAN_IN + 1) == {0: 249_500, 1: 250_000}


def test_join_details_above_broadcast_threshold(spark):
    df = spark.range(500).selectExpr("id", "IF(id % 3 = 0, 0, id % 20) AS key")
    details_df = spark.range(15).selectExpr("id AS key", "-id AS detail")
    joined_df = join_details(df, details_df, ["key"], broadcast_rows=5)
    assert sorted(joined_df.collect()) == sorted(df.join(details_df, "key").collect())
