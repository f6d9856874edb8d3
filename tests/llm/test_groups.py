"""Check skewed-key operations and stored row order against directly computed results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from grantcast.functions.state import create_small_df
from grantcast.llm.components import map_nodes_to_components
from grantcast.llm.groups import broadcast_if_small, with_group_totals
from grantcast.llm.stored_order import select_with_position


@pytest.fixture
def shuffled_joins(spark, many_partitions):
    """Disable automatic broadcast joins so small tables are shuffled like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(4_000).selectExpr("id", "id * (id % 2) AS key")


def collect_and_assert_no_skew(df):
    """Return the sorted rows, asserting that each of the eight partitions holds under 20%."""
    rows = df.select("*", spark_partition_id()).collect()
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 5
    return sorted(row[:-1] for row in rows)


@pytest.mark.usefixtures("shuffled_joins")
def test_component_mapping_avoids_skew_on_hot_node(spark, hot_rows):
    components_df = create_small_df(
        spark, [(0, -1), (7, -1)], "node bigint, component bigint"
    )
    expected = [(i, i if i % 2 and i != 7 else -1) for i in range(4_000)]
    assert (
        collect_and_assert_no_skew(
            map_nodes_to_components(hot_rows, ["key"], components_df)
        )
        == expected
    )


@pytest.mark.usefixtures("shuffled_joins")
def test_group_totals_avoid_skew_on_hot_key(hot_rows):
    totals_df = with_group_totals(hot_rows, "key", "id", size=(F.sum, lit(1)))
    expected = [(i, 1 if i % 2 else 2_000) for i in range(4_000)]
    assert collect_and_assert_no_skew(totals_df.select("id", "size")) == expected


@pytest.mark.usefixtures("shuffled_joins")
@pytest.mark.parametrize("limit", [9, 10])
def test_broadcasts_only_within_row_limit(spark, hot_rows, capsys, limit):
    joined_df = hot_rows.join(broadcast_if_small(spark.range(10), limit), "id")
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit == 10)
    assert joined_df.count() == 10


def test_positions_match_write_order(spark, tmp_path):
    # Later files are larger, so Spark reads them first.
    df = spark.range(0, 600, numPartitions=12).filter("id % 50 <= id / 12")
    df.selectExpr("id", "0 AS _metadata", "0 AS position").write.parquet(
        f"{tmp_path}/table"
    )
    actual = select_with_position(
        spark.read.parquet(f"{tmp_path}/table"), "id"
    ).collect()
    assert sorted(actual) == [(row.id, i) for i, row in enumerate(df.collect())]
    assert {row.position for row in select_with_position(df, "id").collect()} == {None}
