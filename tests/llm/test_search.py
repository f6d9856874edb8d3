"""Test bit-sliced search against brute-force inner products."""

import math

import numpy as np
import pytest

from grantcast.llm import bitmaps, jobs, jobs_sql
from grantcast.llm.bit_sliced import build_index, quantize, search
from tests.llm.support import table
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_search(rows, k):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hits = []
    for query_id, query in sorted(dict(quantized).items()):
        candidates = (
            (vec_id, vector) for vec_id, vector in quantized if vec_id != query_id
        )
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return hits


def indexed_search(spark, rows, k, block_rows=16):
    vectors = quantize(table(spark, rows, SCHEMA))
    hits = search(build_index(vectors, block_rows), vectors, k, block_rows)
    return sorted(map(tuple, hits.collect()))


def test_top_inner_products_job_matches_sql(tables):
    expected = tables.sql(jobs_sql.TOP_INNER_PRODUCTS)
    assert_same_rows(
        tables.run(jobs.top_inner_products), expected, ["query_id", "rank"]
    )


def test_edge_case_vectors_and_ties_across_blocks(spark, random):
    rows = list(enumerate((random.integers(-2, 3, (90, 3)) / 2).tolist()))
    rows += [
        (90, None),
        (91, [1.0, None]),
        (92, [math.nan]),
        (93, [-math.inf]),
        (None, [1.0]),
    ]
    rows += [(94, []), (95, [0.5]), (-96, [900.0, -7000.25, 3.0, 8.0]), rows[3]]
    assert indexed_search(spark, rows, 5) == brute_force_search(rows, 5)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(1, [-1.0]), (2, [1.0])]])
def test_fewer_than_k_candidates(spark, rows):
    assert indexed_search(spark, rows, 5) == brute_force_search(rows, 5)


@pytest.mark.parametrize("largest", [1, 2, 128, 300, 2**26])
def test_bit_sliced_sums_and_top_k_are_exact(random, largest):
    codes, weights = (
        random.integers(-largest, largest, (n_rows, 7)) for n_rows in (2500, 9)
    )
    sums = bitmaps.weighted_sums(bitmaps.to_bit_slices(codes), weights)
    expected = weights @ codes.T
    all_indices = np.indices(expected.shape).reshape(2, -1)
    assert (bitmaps.values_at(sums, *all_indices) == expected.ravel()).all()
    mask = bitmaps.top_k_mask(sums, bitmaps.pack(np.ones(expected.shape, bool)), 4)
    expected_top_k = np.sort(np.argsort(-expected, axis=1, kind="stable")[:, :4])
    assert (np.nonzero(mask)[1] == expected_top_k.ravel()).all()


def test_scores_exceeding_64_bits_raise_overflow_error():
    large_values = np.array([[2**40]])
    with pytest.raises(OverflowError):
        bitmaps.weighted_sums(bitmaps.to_bit_slices(large_values), large_values)
