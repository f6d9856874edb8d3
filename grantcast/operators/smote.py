"""Balance classes by synthetic minority oversampling (SMOTE, Chawla et al. 2002)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, expr, lit, size

from grantcast.conventions import DEFAULT_SEED
from grantcast.functions.numeric import random_choice, random_fraction
from grantcast.functions.state import with_split_state
from grantcast.operators.classes import ClassCounts, require_min_class_rows
from grantcast.operators.features import feature_column_exprs
from grantcast.operators.neighbors import EXACT, find_neighbor_lists_within
from grantcast.operators.ranking import number_rows_randomly

NEIGHBORS = 5

# Source rows that generate more synthetic rows than this are spread across multiple tasks.
COPIES_PER_TASK = 1000


def filter_minority_rows(
    df: DataFrame, class_counts: Mapping[int, ClassCounts]
) -> DataFrame:
    """Return the minority-class rows of each split."""
    predicates = [
        f"split = {split} AND outcome = {counts.minority}"
        for split, counts in class_counts.items()
    ]
    return df.filter(" OR ".join(predicates))


def balance_classes(
    df: DataFrame, class_counts: Mapping[int, ClassCounts], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append the output of ``generate_synthetic_rows``, flagged by the ``synthetic`` column."""
    return append_synthetic(df, generate_synthetic_rows(df, class_counts, seed))


def append_synthetic(df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    return df.withColumn("synthetic", lit(False)).unionByName(
        synthetic_df, allowMissingColumns=True
    )


def balanced_column_exprs(feature_names: Sequence[str]) -> list[str]:
    """Return SQL expressions that flatten balanced rows, including synthetic row lineage."""
    lineage_cols = ["source_id", "neighbor_id", "gap"]
    return [
        "synthetic",
        "row_id AS row_no",
        "outcome",
        *lineage_cols,
        *feature_column_exprs(feature_names),
    ]


def generate_synthetic_rows(
    df: DataFrame,
    class_counts: Mapping[int, ClassCounts],
    seed: int = DEFAULT_SEED,
    num_neighbors: int = NEIGHBORS,
    shrink: float = EXACT,
) -> DataFrame:
    """Generate the minority rows needed to balance each split, with ``row_id`` starting at 1.

    Each row is interpolated by a random fraction (``gap``) between a minority row (``source_id``)
    and one of its nearest minority neighbours, chosen at random (``neighbor_id``). Source rows are
    shuffled and used round-robin, so their usage counts differ by at most one.
    """
    require_min_class_rows(class_counts, num_neighbors + 1)
    minority_counts = {split: min(counts) for split, counts in class_counts.items()}
    minority_df = filter_minority_rows(df, class_counts).select(
        "split", "row_id", "outcome", "features"
    )
    sort_key = random_fraction(seed, "turn", "split", "row_id")
    numbered_df = number_rows_randomly(
        minority_df, sum(minority_counts.values()), sort_key, "_first"
    )
    sources_df = find_neighbor_lists_within(
        numbered_df, minority_counts, num_neighbors, shrink, with_features=True
    )
    (num_features,) = numbered_df.agg(F.max(size("features"))).first()
    neighbor_index = random_choice(num_neighbors, seed, "neighbor", "split", "row_id")
    neighbor_cols = {
        name: element_at(name, neighbor_index)
        for name in ("neighbor_id", "neighbor_features")
    }
    return (
        _assign_synthetic_ids(
            sources_df.withColumnRenamed("row_id", "source_id"), class_counts
        )
        .filter(neighbor_index <= size("neighbor_id"))
        .withColumns(neighbor_cols)
        .withColumn("gap", random_fraction(seed, "gap", "split", "row_id"))
        .selectExpr(
            "split",
            "true AS synthetic",
            "row_id",
            "outcome",
            "source_id",
            "neighbor_id",
            "gap",
            f"{_interpolation_expr(num_features or 1)} AS features",
        )
    )


def _interpolation_expr(num_features: int) -> str:
    """Build the feature interpolation SQL, unrolled because Spark has no codegen for lambdas."""
    endpoints = (
        (f"get(source_features, {i})", f"get(neighbor_features, {i})")
        for i in range(num_features)
    )
    values = ", ".join(f"{a} + gap * ({b} - {a})" for a, b in endpoints)
    return f"slice(array({values}), 1, size(source_features))"


def _assign_synthetic_ids(
    sources_df: DataFrame, class_counts: Mapping[int, ClassCounts]
) -> DataFrame:
    """Explode the i-th of a split's m source rows into row IDs i, i + m, i + 2m and so on."""
    states = {
        split: (min(counts), max(counts) - min(counts))
        for split, counts in class_counts.items()
    }
    sequence_exprs = {"_step": "_state[0]", "_last": "_state[1]"}
    sources_df = with_split_state(
        sources_df, states, "array<bigint>", sequence_exprs
    ).filter("_first <= _last")
    if any(
        num_synthetic > COPIES_PER_TASK * num_sources
        for num_sources, num_synthetic in states.values()
    ):
        chunk_stride = f"_step * {COPIES_PER_TASK}"
        sources_df = (
            sources_df.withColumn(
                "_first", expr(f"explode(sequence(_first, _last, {chunk_stride}))")
            )
            .withColumn("_last", expr(f"least(_last, _first + {chunk_stride} - 1)"))
            .repartition(
                4 * sources_df.sparkSession.sparkContext.defaultParallelism, "_first"
            )
        )
    return sources_df.withColumn(
        "row_id", expr("explode(sequence(_first, _last, _step))")
    )
