"""Test random forests against a reference implementation and for invariance to partitioning."""

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from grantcast.models import forest_growth, gini
from grantcast.models.base import TrainingSet
from grantcast.models.forest import Forest
from grantcast.operators.binning import Bins
from tests import brute_force
from tests.support import (
    make_feature_rows,
    get_shuffle_file_sizes,
    shuffled_by,
    to_pandas,
)


def make_noisy_dataset(random, size):
    points = np.column_stack(
        [random.normal(size=(size, 2)), random.integers(3, size=size)]
    )
    probability = brute_force.sigmoid(
        2 * points[:, 0] * (points[:, 2] - 1) + points[:, 1] + 1
    )
    return points, (random.random(size) < probability).astype(int)


def weighted_gini_impurity(outcomes, weights, left_mask):
    positives, sizes = (
        np.bincount(left_mask, values) for values in (weights * outcomes, weights)
    )
    return np.sum(positives * (sizes - positives) / sizes)


def grow(spark, points, outcomes, *candidates):
    return Forest.fit_grid(
        TrainingSet.of(make_feature_rows(spark, points, outcomes)), candidates
    )


def predict_scores(spark, forest, queries):
    return np.stack(
        to_pandas(forest.score(make_feature_rows(spark, queries)), "row_id").scores
    )


@pytest.mark.parametrize("scale", [1, 10**10], ids=["few rows", "very many rows"])
def test_best_splits_minimise_gini_impurity(random, scale):
    bins = random.integers(40, size=(900, 5), dtype=np.uint8)
    nodes = np.arange(900) % 30
    weights = random.integers(1, 9, size=900)
    outcomes = random.integers(2, size=900)
    bins[nodes == 7] = 3
    sampled_features = gini.sample_features(
        gini.hash_uint64(np.arange(30, dtype=np.uint64)), 5, 2
    )
    packed_labels = (weights << 1 | outcomes).astype(np.uint8)
    histograms = gini.build_histograms(
        bins.ravel(), 5 * np.arange(900), nodes, packed_labels, sampled_features
    )
    splits = gini.best_splits(
        gini.Histogram(indices, n * scale, k * scale) for indices, n, k in histograms
    )
    assert list(np.flatnonzero(splits.slot < 0)) == [7]
    for node in set(range(30)) - {7}:
        x, y, w = (
            bins[nodes == node][:, sampled_features[:, node]],
            outcomes[node::30],
            weights[node::30],
        )
        left_mask = x[:, splits.slot[node]] <= splits.cut[node]
        totals = [values[node] // scale for values in splits[2:]]
        assert totals == [w.sum(), w @ y, w @ left_mask, w @ (y * left_mask)]
        masks = [column <= value for column in x.T for value in np.unique(column)[:-1]]
        assert (
            weighted_gini_impurity(y, w, left_mask)
            <= min(weighted_gini_impurity(y, w, mask) for mask in masks) + 1e-9
        )


def test_feature_sampling_is_uniform_and_bootstrap_weights_are_uncorrelated(random):
    keys = gini.child_keys(gini.hash_uint64(np.arange(42_000, dtype=np.uint64)))
    sampled_features = np.sort(gini.sample_features(keys, 9, 3).T)
    subsets, counts = np.unique(sampled_features, axis=0, return_counts=True)
    assert len(subsets) == 84 and np.abs(counts - 1000).max() < 130
    weights = gini.bootstrap_weights(
        random.integers(-(2**63), 2**63, 100_000), keys[:20]
    )
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.01)
    assert np.abs(np.corrcoef(weights) - np.eye(20)).max() < 0.015


def test_fit_grid_matches_individual_reference_forests(spark, random):
    (points, outcomes), (queries, _) = make_noisy_dataset(
        random, 3000
    ), make_noisy_dataset(random, 100)
    points[::3] = queries[0]
    candidates = Forest(1, 40), Forest(3, 11)
    scores = predict_scores(spark, grow(spark, points, outcomes, *candidates), queries)
    for actual, candidate in zip(scores.T, candidates):
        expected = brute_force.forest(
            points, outcomes, queries, candidate.mtry, candidate.min_n, 200
        )
        assert np.mean(np.abs(actual - expected)) < 0.03


def test_task_and_wave_sizes_do_not_change_trees_or_scores(spark, random, monkeypatch):
    points, outcomes = make_noisy_dataset(random, 1500)
    points = points.round()
    points[::3] = points[0]

    def fit_and_score(task_rows):
        candidates = (
            Forest(2, min_n, trees=6, task_rows=task_rows) for min_n in (2, 30)
        )
        forest = grow(spark, points, outcomes, *candidates)
        nodes = to_pandas(forest.nodes())
        scores = predict_scores(spark, forest, points)
        assert brute_force.score_stored_forest(nodes, points) == pytest.approx(
            scores[:, 0]
        )
        structure = (
            nodes[["tree", "n", "granted", "feature", "threshold"]]
            .astype(float)
            .fillna(-1)
        )
        return sorted(structure.values.tolist()), scores, len(forest.tops)

    monkeypatch.setattr(forest_growth, "WAVE_SUBTREES", 16)
    (nodes, scores, _), (distributed_nodes, distributed_scores, n_waves) = (
        fit_and_score(10_000),
        fit_and_score(400),
    )
    assert n_waves == 2 and distributed_nodes == nodes
    assert_array_equal(distributed_scores, scores)


def test_forest_is_independent_of_row_order(spark, random):
    points, outcomes = make_noisy_dataset(random, 900)
    df = make_feature_rows(spark, points, outcomes)
    orderings = df, df.orderBy("row_id", ascending=False)
    forests = (
        Forest(2, 5, trees=11).fit(TrainingSet.of(ordered_df))
        for ordered_df in orderings
    )
    assert_array_equal(
        *(predict_scores(spark, forest, points[:50]) for forest in forests)
    )


@pytest.mark.parametrize("size, task_rows", [(65_000, 65_536), (66_000, 65_536)])
def test_root_is_leaf_when_sampled_features_are_constant(spark, size, task_rows):
    df = spark.range(size).selectExpr(
        "0 AS split",
        "id AS row_id",
        f"int((id > {size // 2}) = (pmod(xxhash64(id), 10) > 0)) AS outcome",
        f"array(id / {size}) || array_repeat(1D, 8) AS features",
    )
    forest = Forest(task_rows=task_rows).fit(TrainingSet.of(df))
    queries = np.column_stack([np.linspace(0, 1, 200), np.ones((200, 8))])
    expected = 2 / 3 * 0.5 + np.where(queries[:, :1] > 0.5, 0.9, 0.1) / 3
    assert np.mean(np.abs(predict_scores(spark, forest, queries) - expected)) < 0.02


@pytest.mark.parametrize("size", [4, 400])
def test_constant_features_predict_base_rate(spark, size):
    forest = grow(spark, np.ones((size, 2)), np.arange(size) % 4 > 0, Forest())
    assert predict_scores(spark, forest, [[0, 5]]).item() == pytest.approx(
        0.75, abs=0.2 / size**0.5
    )


def test_batched_training_cleans_up_shuffle_files(spark, random, monkeypatch):
    points, outcomes = make_noisy_dataset(random, 8000)
    training = TrainingSet.of(
        make_feature_rows(spark, points.round(), outcomes).checkpoint()
    )
    forest = Forest(3, trees=6, task_rows=7000)
    cores = spark.sparkContext.defaultParallelism
    unbatched = forest.fit(training)
    files_before = get_shuffle_file_sizes(spark)
    monkeypatch.setattr(forest_growth, "LOAD_ROWS_PER_CORE", 20_000 // cores)
    batched = forest.fit(training)
    nodes = [to_pandas(model.nodes(), "tree", "node") for model in (unbatched, batched)]
    assert len(batched.subtrees) == 3 and nodes[0].equals(nodes[1])
    assert (
        sum(
            size
            for path, size in get_shuffle_file_sizes(spark).items()
            if path not in files_before
        )
        < 100_000
    )


def test_batched_scoring_keeps_only_last_batch_on_disk(spark, random, monkeypatch):
    (points, outcomes), (queries, _) = make_noisy_dataset(
        random, 500
    ), make_noisy_dataset(random, 10_000)
    forest = grow(spark, points.round(), outcomes, Forest(3, trees=24, task_rows=450))
    cores = spark.sparkContext.defaultParallelism
    files_before = get_shuffle_file_sizes(spark)
    monkeypatch.setattr(forest_growth, "LOAD_ROWS_PER_CORE", 70_000 // cores)
    scores = predict_scores(spark, forest, queries)[:, 0]
    remaining_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in files_before
    )
    assert remaining_bytes < 10 * 24 * len(queries)
    assert scores == pytest.approx(
        brute_force.score_stored_forest(to_pandas(forest.nodes()), queries)
    )


def make_split_rows(spark, size, n_splits):
    return spark.range(0, size, 1, 2).selectExpr(
        f"int(id % {n_splits}) AS split",
        "id AS row_id",
        "int(pmod(xxhash64(id), 3) > 0) AS outcome",
        "array(double(pmod(hash(id), 13)), double(pmod(hash(id, 1), 11))) AS features",
    )


def test_batched_scoring_does_not_reshuffle_votes_of_completed_forests(
    spark, monkeypatch
):
    training = TrainingSet.of(make_split_rows(spark, 9000, 3), range(3))
    forest = Forest.fit_grid(training, [Forest(mtry, trees=2) for mtry in (1, 2)])
    queries = make_split_rows(spark, 60_000, 3)
    with shuffled_by(spark) as unbatched_metrics:
        expected = to_pandas(forest.score(queries), "row_id").scores
    monkeypatch.setattr(forest_growth, "LOAD_ROWS_PER_CORE", 1)
    with shuffled_by(spark) as batched_metrics:
        scores = to_pandas(forest.score(queries), "row_id").scores
    assert_array_equal(np.stack(scores), np.stack(expected))
    assert batched_metrics["bytes"] < 2 * unbatched_metrics["bytes"]


def test_batch_unpacks_only_blocks_for_its_splits(spark):
    df = make_split_rows(spark, 100, 1)
    blocks = Bins.fit(df).pack(df, df.row_id)
    # A deliberately malformed block from another split; unpacking it would fail.
    malformed_block = spark.sql("SELECT 1L AS split, 2L AS width, X'00' AS rows")
    bundle = forest_growth.TreeBundle(0, 1, range(1), gini.Nodes.leaves([100], [1]))
    routed_df = forest_growth.route_to_anchors(blocks.union(malformed_block), [bundle])
    assert to_pandas(routed_df).n.sum() == 100
