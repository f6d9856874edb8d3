"""Connected components by iterative graph contraction, keeping all edges and labels in Spark."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    xxhash64,
)

from grantcast.llm.groups import with_salt
from grantcast.storage import checkpoint, checkpoint_with_size_stats


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the edges (``a``, ``b``).

    A component is identified by one of its nodes. Each iteration relabels every node with the
    minimum of itself and its neighbours, then drops the resulting self-loops. Ordering by id
    contracts a star in one step. Alternate iterations use a random order, which shrinks any graph,
    even a long chain, by a constant fraction (Bögeholz et al. 2020).
    """
    edges = checkpoint_with_size_stats(edges.select("a", "b"))
    components = edges.selectExpr("a AS node", "a AS component")
    for iteration in count():
        if edges.isEmpty():
            return components
        sort_key = (
            xxhash64(lit(iteration), "neighbour") if iteration % 2 else col("neighbour")
        )
        new_labels = checkpoint(
            edges.selectExpr("explode(array(a, b)) AS node", "array(a, b) AS ends")
            .selectExpr("node", "explode(ends) AS neighbour")
            .groupBy("node")
            .agg(min_by("neighbour", sort_key).alias("component"))
        )
        components = (
            checkpoint_with_size_stats(
                map_nodes_to_components(components, ["component"], new_labels)
            )
            if iteration
            else new_labels
        )
        edges = checkpoint_with_size_stats(
            map_nodes_to_components(edges, ["a", "b"], new_labels)
            .filter("a != b")
            .distinct()
        )


def map_nodes_to_components(
    df: DataFrame, columns: Sequence[str], components: DataFrame
) -> DataFrame:
    """Replace node ids in ``columns`` with component ids, leaving unmatched nodes unchanged.

    Node ids can be heavily skewed, so the join is salted. Each node's component is replicated only
    to the salt values where that node occurs. The input is scanned twice.
    """
    salted = with_salt(df, *df.columns)
    node_salts = salted.select(
        explode(array(*columns)).alias("node"), "_salt"
    ).distinct()
    salted_components = node_salts.join(components, "node")
    for column in columns:
        lookup = salted_components.select(
            col("node").alias(column), "_salt", expr("component AS _name")
        )
        joined = salted.join(lookup, [column, "_salt"], "left")
        salted = joined.withColumn(column, coalesce("_name", column)).drop("_name")
    return salted.select(*df.columns)
