"""Test the nearest-neighbor join and class balancing on data with ties, outliers and skew."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from grantcast.conventions import UnfitDataError
from grantcast.functions.arrow import from_matrix
from grantcast.functions.state import create_small_df
from grantcast.operators import cell_search, neighbors, smote
from grantcast.operators.cell_search import CellSearch, build_kd_tree
from grantcast.operators.cells import CellMap
from grantcast.operators.classes import ClassCounts
from grantcast.operators.codebook import REPEATED_VALUES_SCHEMA, Codebook
from grantcast.operators.neighbors import APPROXIMATE, Points, join_nearest_neighbors
from grantcast.storage import checkpoint
from tests import brute_force
from tests.jobs.balance_checks import check_balanced_table
from tests.support import make_feature_rows, shuffled_by, to_pandas


def make_edge_case_points(random, count):
    """Generate points: a third identical, a third on a grid to force ties, and a few outliers."""
    points = random.normal(size=(count, 4))
    points[0::3], points[1::3] = 0.5, points[1::3].round()
    points[2::100] *= 1e4
    return random.permutation(points)


def join(spark, queries, points, k, **options):
    query_points = Points(
        make_feature_rows(spark, queries, key="query").drop("outcome"), ["query"]
    )
    pairs = join_nearest_neighbors(
        query_points, Points(make_feature_rows(spark, points), ["row_id"]), k, **options
    )
    return to_pandas(pairs, "query", "place")


@pytest.mark.parametrize("cell_rows", [300, 100_000], ids=["many cells", "one cell"])
def test_join_matches_brute_force(spark, random, cell_rows):
    queries = make_edge_case_points(random, 4000)
    points = make_edge_case_points(random, 9000)
    pairs = join(spark, queries, points, 10, cell_rows=cell_rows)
    indices, distances = brute_force.nearest(queries, points, 10)
    assert_array_equal(pairs.row_id, indices.ravel())
    assert_allclose(pairs.distance, distances.ravel())


def test_large_corpus_is_partitioned_into_regions(spark, random, monkeypatch):
    cell_maps, original_fit = [], CellMap.fit

    def spy_fit(*args):
        cell_maps.append(original_fit(*args))
        return cell_maps[-1]

    monkeypatch.setattr(neighbors, "CellMap", SimpleNamespace(fit=spy_fit))
    queries = make_edge_case_points(random, 600)
    points = make_edge_case_points(random, 4500)
    pairs = join(spark, queries, points, 10, cell_rows=400, region_cells=3)
    assert_array_equal(
        pairs.row_id, brute_force.nearest(queries, points, 10)[0].ravel()
    )
    region_tree, *cell_trees = (
        tree for cell_map in cell_maps for tree in cell_map.trees
    )
    assert region_tree.is_leaf.sum() >= 3
    for tree in cell_trees:
        assert tree.is_leaf.sum() <= 8 and tree.size[tree.is_leaf].max() <= 400


def test_approximate_search_has_high_recall_and_bounded_error(spark, random):
    queries = random.normal(size=(1000, 9))
    points = random.normal(size=(20_000, 9))
    pairs = join(spark, queries, points, 10, shrink=APPROXIMATE, cell_rows=2000)
    distances = pairs.distance.to_numpy().reshape(-1, 10)
    _, exact_distances = brute_force.nearest(queries, points, 10)
    assert np.mean(distances <= exact_distances[:, -1:] + 1e-9) > 0.93
    assert (distances <= exact_distances / APPROXIMATE + 1e-9).all()


@pytest.mark.parametrize("queries, points", [(2, 3), (0, 3), (2, 0)])
def test_fewer_than_k_rows(spark, queries, points):
    assert (
        len(join(spark, np.ones((queries, 2)), np.zeros((points, 2)), 10))
        == queries * points
    )


def test_cell_sizes_are_bounded_when_fit_needs_multiple_passes(spark):
    df = spark.range(200_000).selectExpr(
        "0 split", "array(exp(id / 2e4), id % 7) features", "xxhash64(id) _draw"
    )
    cell_map = CellMap.fit(df, {0: 200_000}, 400)
    sizes = cell_map.visits(df).values()
    assert sum(sizes) == 200_000 and max(sizes) < 2 * 400


def balance(spark, points, outcomes):
    counts = {0: ClassCounts(*np.bincount(outcomes, minlength=2).tolist())}
    balanced = smote.balance_classes(make_feature_rows(spark, points, outcomes), counts)
    return to_pandas(
        balanced.selectExpr(*smote.balanced_column_exprs("xy")), "synthetic", "row_no"
    )


@pytest.mark.parametrize(
    "denied, granted",
    [(6, 60), (300, 20), (7, 9000)],
    ids=["few", "grants rarer", "very uneven"],
)
def test_smote_balances_classes(spark, random, denied, granted):
    outcomes = random.permutation([0] * denied + [1] * granted)
    points = random.normal(size=(len(outcomes), 2)).round()
    balanced = balance(spark, points, outcomes)
    check_balanced_table(balanced, ["x", "y"], np.arange(len(points)), points, outcomes)


def test_smote_adds_no_rows_to_balanced_input(spark, random):
    assert not balance(
        spark, random.normal(size=(12, 2)), np.arange(12) % 2
    ).synthetic.any()


def test_smote_requires_at_least_six_minority_rows(spark, random):
    with pytest.raises(UnfitDataError, match="at least 6"):
        balance(spark, random.normal(size=(25, 2)), np.arange(25) >= 5)


def test_task_does_not_copy_query_per_candidate_cell(random):
    points = random.normal(size=(2000, 30))
    cell_map = CellMap([0], [build_kd_tree(points, 8)])
    rows = pa.table({"features": from_matrix(points), "cell": np.zeros(2000, int)})
    # The cell has fewer than k corpus points, so every query must probe all other cells.
    corpus = rows.slice(0, 1).append_column("row_id", pa.array([0]))
    queries = rows.append_column("_radius", pa.array(np.full(2000, np.inf)))
    queries = queries.append_column("query", pa.array(range(2000)))
    tracemalloc.start()
    result = neighbors._CellSearch(cell_map, 5, 1.0, ["row_id"]).pairs_and_probes(
        corpus, queries
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes + result.nbytes < 80_000_000
    assert len(result["_cells"].combine_chunks().flatten()) == 2000 * (
        cell_map.count - 1
    )


def test_search_shuffles_batches_instead_of_single_rows(spark, random):
    def make_points(count, key):
        df = spark.range(0, count, 1, 2).selectExpr(
            "0 AS split",
            f"id AS {key}",
            f"array(sin(id + {count}), cos(3 * id)) AS features",
        )
        return Points(df, [key], {0: count})

    with shuffled_by(spark) as shuffle_metrics:
        pairs = join_nearest_neighbors(
            make_points(5000, "query"), make_points(9000, "row_id"), 5, cell_rows=3000
        )
        assert len(pairs.toArrow()) == 5 * 5000
    # About 4,096 of these records are the sample used to choose cell boundaries.
    assert 0 < shuffle_metrics["records"] < 5000


@pytest.mark.parametrize("region_cells", [2, 100], ids=["regions", "one map"])
def test_neighbor_lists_match_brute_force_on_scaled_features(
    spark, random, region_cells
):
    queries = make_edge_case_points(random, 90)
    points = make_edge_case_points(random, 900)
    factors = [1, 2, 4, 8]
    neighbor_lists = neighbors.find_neighbor_lists(
        Points(
            make_feature_rows(spark, queries, key="query").drop("outcome"), ["query"]
        ),
        Points(make_feature_rows(spark, points), ["row_id"]),
        3,
        cell_rows=400,
        region_cells=region_cells,
        scale=lambda _, features: features * factors,
    )
    indices, _ = brute_force.nearest(queries * factors, points * factors, 3)
    assert_array_equal(np.stack(to_pandas(neighbor_lists, "query").row_id), indices)


def test_task_memory_is_bounded_when_entire_cell_is_within_radius(random):
    # The points lie on a sphere and the queries on its axis, so each query's distances all tie.
    points = np.zeros((3000, 9))
    queries = np.zeros((600, 9))
    points[:, 1:], queries[:, 0] = random.choice([-1.0, 1.0], (3000, 8)), np.arange(600)
    tracemalloc.start()
    _, indices, _ = CellSearch(points, 10).nearest(queries, np.full(600, np.inf))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert_array_equal(indices, np.tile(np.arange(10), 600))
    assert peak_bytes < 50_000_000


def test_search_prunes_blocks_outside_query_radius(random, monkeypatch):
    query_counts = []
    original_squared_distances = cell_search._Block.squared_distances

    def spy_squared_distances(block, queries):
        query_counts.append(len(queries))
        return original_squared_distances(block, queries)

    monkeypatch.setattr(cell_search._Block, "squared_distances", spy_squared_distances)
    search = CellSearch(random.uniform(size=(2000, 3)), 5)
    matches, _, _ = search.nearest(random.uniform(size=(100, 3)) + 5, np.ones(100))
    assert len(matches) == sum(query_counts) == 0


def test_smote_does_not_shuffle_one_row_per_neighbor(spark, random):
    df = make_feature_rows(
        spark, random.normal(size=(2500, 2)), np.arange(2500) >= 1000
    )
    df = checkpoint(df)
    with shuffled_by(spark) as shuffle_metrics:
        assert (
            len(
                smote.generate_synthetic_rows(
                    df, {0: ClassCounts(1000, 1500)}
                ).toArrow()
            )
            == 500
        )
    assert 0 < shuffle_metrics["records"] < 2 * 1000


def test_codebook_reduces_shuffle_bytes_for_low_cardinality_features(
    spark, random, monkeypatch
):
    def measure_shuffle_bytes():
        with shuffled_by(spark) as shuffle_metrics:
            pairs = join_nearest_neighbors(queries, corpus, 1, cell_rows=200)
            assert_array_equal(to_pandas(pairs, "query").row_id, indices.ravel())
        return shuffle_metrics["bytes"]

    points = np.column_stack(
        [random.choice(random.normal(size=100), 6300) for _ in range(9)]
    )
    points[0, 0] = 0.123
    queries = make_feature_rows(spark, points[:300], key="query").drop("outcome")
    queries = Points(checkpoint(queries), ["query"])
    corpus = Points(checkpoint(make_feature_rows(spark, points[300:])), ["row_id"])
    indices, _ = brute_force.nearest(points[:300], points[300:], 1)
    bytes_with_codebook = measure_shuffle_bytes()
    monkeypatch.setattr(
        neighbors, "Codebook", SimpleNamespace(of=lambda _: None), raising=False
    )
    assert bytes_with_codebook < 0.7 * measure_shuffle_bytes()


def test_codebook_is_lossless_and_returns_none_for_unknown_values(spark, random):
    points = np.append([0.0, -0.0, np.nan], random.normal(size=29_997)).reshape(-1, 3)
    entries = [(0, 0, bits) for bits in points.view(np.int64).ravel().tolist()]
    codebook = Codebook.of(create_small_df(spark, entries, REPEATED_VALUES_SCHEMA))
    assert codebook.decode(codebook.encode(points), 3).tobytes() == points.tobytes()
    points[-1, -1] = 0.123
    assert codebook.encode(points) is None
