"""Tests for row numbering and fold assignment."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from grantcast.functions.numeric import random_bits, random_fraction
from grantcast.operators import partitioning
from grantcast.operators.folds import (
    expand_to_training_splits,
    assign_round_robin_folds,
    assign_random_folds,
)
from grantcast.operators.ranking import (
    number_rows_randomly,
    number_rows,
    number_rows_within,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_are_contiguous_when_group_spans_partitions(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 50, id % 100) AS key", "xxhash64(id) AS at"
    )
    expected_df = df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY key ORDER BY at))"
    )
    numbered_df = number_rows_within(df, ["key"], ["at"], "place")
    assert sorted(numbered_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_rows_are_numbered_in_order(spark, size):
    numbered_df = number_rows(
        spark.range(size).selectExpr("xxhash64(id) AS at"), ["at"], "place"
    )
    assert [row.place for row in sorted(numbered_df.collect())] == list(
        range(1, size + 1)
    )


def test_random_row_numbers_are_independent_of_partition_count(spark):
    df = spark.range(900).selectExpr("int(id % 3) AS split", "id AS row_id")
    sort_key = random_fraction(1, "test", "row_id")
    expected, actual = (
        sorted(number_rows_randomly(df, size, sort_key, "n").collect())
        for size in (900, 10**7)
    )
    assert expected == actual
    assert sorted(row.n for row in expected if row.split == 2) == list(range(1, 301))


def test_random_folds_are_independent_of_partitioning(spark):
    df = spark.range(1003).toDF("row_id")
    folds = sorted(assign_random_folds(df, 5).collect())
    assert folds == sorted(assign_random_folds(df.repartition(3), 5).collect())
    assert sorted(Counter(row.fold for row in folds).values()) == [
        200,
        200,
        201,
        201,
        201,
    ]


@pytest.mark.parametrize("size", [10, 2_499, 2_500, 20_000])
def test_folds_are_evenly_sized_and_splits_exclude_held_out_fold(spark, size):
    folds_df = assign_random_folds(spark.range(size).toDF("row_id"), 5)
    splits_df = expand_to_training_splits(
        folds_df.selectExpr("*", "fold AS home"), range(6)
    )
    counts = {
        row[:2]: row[2] for row in splits_df.groupBy("split", "home").count().collect()
    }
    assert set(counts) == {
        (s, fold) for s in range(6) for fold in range(1, 6) if s != fold
    }
    assert all(abs(count - size / 5) < 1 for count in counts.values())


def max_partition_row_count(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_random_folds_have_bounded_partition_size(spark, monkeypatch):
    df = spark.range(20_000).toDF("row_id")
    expected = sorted(
        assign_round_robin_folds(
            df, 5, [random_bits(3, "fold", "row_id"), "row_id"]
        ).collect()
    )
    monkeypatch.setattr(partitioning, "MOST_SORTED_ROWS", 500, raising=False)
    folds_df = assign_random_folds(df, 5, seed=3)
    assert max_partition_row_count(folds_df) < 750
    assert sorted(folds_df.collect()) == expected


def test_round_robin_folds_have_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MOST_SORTED_ROWS", 500, raising=False)
    folds_df = assign_round_robin_folds(
        spark.range(20_000).toDF("row_id").repartition(3), 5
    )
    assert max_partition_row_count(folds_df) < 1000
    assert all(fold == row_id % 5 + 1 for row_id, fold in folds_df.collect())
