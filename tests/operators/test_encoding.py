"""Test rare-level pooling and random-intercept encoding on small inputs with known results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantcast.functions.state import create_small_df
from grantcast.operators.encoding import Encoding, encode_unpooled_codes
from grantcast.operators.indicators import to_indicator_columns
from grantcast.operators.levels import sketch_cardinality, sketch_frequent_codes
from grantcast.operators.pooling import Pool, apply_pools, fit_pools
from grantcast.operators.random_intercept import likelihood_sums
from tests import brute_force
from tests.support import assert_same_rows


def codes(spark, values, data_type="bigint"):
    return create_small_df(
        spark, [(1, value) for value in values], f"outcome int, x {data_type}"
    )


@pytest.mark.parametrize(
    "threshold, expected",
    [
        (0.2, ["10", "2", "other", "other", None]),
        (0.9, ["10", "other", "other", "other", None]),
        (0.05, ["10", "2", "7", None, None]),
    ],
)
def test_pools_rare_levels(spark, threshold, expected):
    pools = fit_pools(codes(spark, [10] * 5 + [2, 2, 7, 8, 9, None]), ["x"], threshold)
    pooled_df = apply_pools(codes(spark, [10, 2, 7, 99, None]), pools)
    assert [row.x for row in pooled_df.collect()] == expected


def test_indicator_columns_for_string_codes(spark):
    df = codes(spark, ["a", "a", "it's `b`\\", "it's `b`\\", "c", None], "string")
    indicators_df = to_indicator_columns(df, fit_pools(df, ["x"], 0.3)).drop("outcome")
    assert indicators_df.columns == ["x_it's `b`\\", "x_other"]
    assert indicators_df.collect() == [
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 0),
        (0, 1),
        (None, None),
    ]


def test_pooling_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        fit_pools(codes(spark, [1]), ["x"], 0.0)


def test_encoding_matches_known_values():
    encoding = Encoding.fit(Pool(list("abcde"), [40, 30, 20, 8, 2], [38, 15, 18, 2, 2]))
    assert (encoding.mu, encoding.sigma) == pytest.approx((1.295, 1.539), abs=1e-3)
    assert encoding.values == pytest.approx(
        [-2.674, -0.069, -2.035, 0.616, -1.908], abs=1e-3
    )
    assert encoding.fallback == pytest.approx(-1.214, abs=1e-3)


def test_levels_with_equal_rates_have_identical_encodings():
    encoding = Encoding.fit(Pool([1, 2, 3], [10, 20, 40], [8, 16, 32]))
    assert encoding.sigma == 0
    assert set(encoding.values) == {encoding.fallback} == {-np.log(4)}


@pytest.mark.parametrize("pool", [Pool([], [], []), Pool([1, 2], [3, 4], [3, 4])])
def test_predictor_without_both_classes_encodes_as_zero(pool):
    assert Encoding.fit(pool) == Encoding(0, 0, [0] * len(pool.rows))


def test_encoding_is_finite_under_perfect_separation():
    encoding = Encoding.fit(Pool([1, 2], [10**11, 10**11], [0, 10**11]))
    assert encoding.sigma == 5
    assert encoding.values[0] == pytest.approx(-encoding.values[1], abs=1e-4)
    assert 20 < encoding.values[0] < 30


LEVEL_CLASS_COUNTS = st.tuples(st.integers(0, 60), st.integers(0, 900)).filter(any)


@settings(deadline=None, max_examples=60, derandomize=True, database=None)
@given(st.lists(LEVEL_CLASS_COUNTS, min_size=1, max_size=12))
def test_fitted_likelihood_is_no_worse_than_grid_search(levels):
    denied, granted = np.array(levels).T
    totals = denied + granted
    fitted = Encoding.fit(Pool(list(range(len(totals))), list(totals), list(granted)))
    mu, sigma = brute_force.fit_random_intercept(
        totals.astype(float), granted.astype(float)
    )
    block = np.column_stack([totals, granted, np.ones(len(totals))])
    params = np.array([fitted.mu, mu]), np.array([fitted.sigma, sigma]) ** 2
    fitted_likelihood, grid_likelihood = likelihood_sums(block, params)[:2]
    assert fitted_likelihood >= grid_likelihood - 1e-9


def test_distributed_unpooled_fit_matches_single_task_fit(spark, random):
    totals = random.integers(1, 30, 300)
    granted = random.binomial(totals, random.beta(4, 2, 300))
    counts = [
        ("ab"[code < 5], code, totals[code], granted[code]) for code in range(300)
    ]
    counts_df = create_small_df(
        spark, counts, "predictor string, code bigint, n bigint, granted bigint"
    )
    single_task, distributed = (
        encode_unpooled_codes(counts_df, limit).toArrow() for limit in (1000, 10)
    )
    assert_same_rows(distributed, single_task, ["code"])


def test_sketches_stay_within_error_bounds_on_long_tailed_data(spark):
    code_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1000 = 1 OR id % 1500 = 2 THEN -2 ELSE id END"
    df = spark.range(600_000).selectExpr(f"{code_expr} AS x", "bigint(NULL) AS y")
    frequent_codes = dict(
        sketch_frequent_codes(df, "xy", 0.001).select("code", "n_estimate").collect()
    )
    assert frequent_codes == pytest.approx({-1: 200_000, -2: 800}, abs=300)
    cardinalities = sorted(sketch_cardinality(df, df.limit(0), "xy").collect())
    assert cardinalities == sorted(
        sketch_cardinality(df.union(df), df.limit(0), "xy").collect()
    )
    assert cardinalities[0][1:] == pytest.approx((399_202, 0, 399_202), rel=0.03)
    assert cardinalities[1] == ("y", 0, 0, 0)
