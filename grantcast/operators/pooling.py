"""Pool the rare categories of each predictor into a single ``other`` level.

A category code is kept if it accounts for at least ``threshold`` of the predictor's non-null rows.
If none qualifies, the most frequent code is kept. At most ``1 / threshold`` codes remain regardless
of data size, so fitted pools and any state keyed by their levels can be shipped to every task.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    get,
    pmod,
    try_element_at,
    when,
)

from grantcast.conventions import FULL_SPLIT
from grantcast.functions.state import constant_subquery, quoted, sql_literal
from grantcast.operators.classes import SplitCounts, ClassCounts, compute_split_counts
from grantcast.operators.levels import unpivot_codes

OTHER = "other"

# Caps a pool at 10,001 levels. Higher-cardinality encodings are fitted as tables, without pooling.
MIN_THRESHOLD = 1e-4


class LevelLookup(NamedTuple):
    """Lookup table from a predictor's kept codes to values, with defaults for rare and null codes."""

    codes: list
    values: list
    rare: Any
    missing: Any

    def look_up(self, codes: pa.Array) -> np.ndarray:
        """Map an Arrow array of codes to their values. Runs on executors."""
        indices = pc.index_in(
            codes, pa.array([*self.codes, None], codes.type)
        ).fill_null(-1)
        return np.array([*self.values, self.missing, self.rare])[indices.to_numpy()]

    def expression(self, spark: SparkSession, predictor: str) -> Column:
        """Build the lookup as a native Spark expression of type double.

        Spark map lookups are linear scans, so the codes are hash-bucketed into many small maps.
        """
        code_col = col(quoted(predictor))
        num_buckets = len(self.codes) | 1
        default = when(code_col.isNull(), float(self.missing)).otherwise(
            float(self.rare)
        )
        if not self.codes:
            return default
        is_string = isinstance(self.codes[0], str)
        buckets = [[] for _ in range(num_buckets)]
        for code, value in zip(self.codes, self.values):
            buckets[
                (zlib.crc32(code.encode()) if is_string else code) % num_buckets
            ].append((code, value))
        lookup_table = constant_subquery(
            spark, buckets, f"array<map<{'string' if is_string else 'bigint'}, double>>"
        )
        bucket_id = pmod(crc32(code_col) if is_string else code_col, num_buckets).cast(
            "int"
        )
        return coalesce(try_element_at(get(lookup_table, bucket_id), code_col), default)


@dataclass(frozen=True)
class Pool:
    """Pooled levels of one predictor: kept codes in ascending order, then ``other`` if present.

    ``rows`` and ``granted`` hold the training counts of each level.
    """

    codes: list[int] | list[str]
    rows: list[int]
    granted: list[int]

    @classmethod
    def of(cls, kept_counts: list[tuple[Any, int, int]], totals: ClassCounts) -> Pool:
        """Build a pool from the kept (code, rows, grants) tuples and the non-null class totals."""
        codes, rows, granted = (
            [level[i] for level in sorted(kept_counts)] for i in range(3)
        )
        if sum(rows) == sum(totals):
            return cls(codes, rows, granted)
        if OTHER in codes:
            raise ValueError(f"a frequent code is itself named '{OTHER}'")
        return cls(
            codes,
            [*rows, sum(totals) - sum(rows)],
            [*granted, totals.granted - sum(granted)],
        )

    @property
    def has_other(self) -> bool:
        return len(self.rows) > len(self.codes)

    @property
    def levels(self) -> list[str]:
        return [str(code) for code in self.codes] + [OTHER] * self.has_other

    def assign(self, values: Sequence[Any], missing: Any) -> LevelLookup:
        """Build a lookup with one value per level. Nulls and codes with no level get ``missing``."""
        rare = values[-1] if self.has_other else missing
        return LevelLookup(self.codes, list(values[: len(self.codes)]), rare, missing)


def fit_pools(
    df: DataFrame, predictors: Sequence[str], threshold: float
) -> dict[str, Pool]:
    """Fit a pool for each predictor on labelled data."""
    return fit_pools_by_split(df, compute_split_counts(df, predictors), threshold)[
        FULL_SPLIT
    ]


def fit_pools_by_split(
    df: DataFrame, split_counts: SplitCounts, threshold: float
) -> dict[int, dict[str, Pool]]:
    """Fit pools for every split in ``split_counts`` from a shared aggregation of code counts."""
    if threshold < MIN_THRESHOLD:
        raise ValueError(f"the pooling threshold must be at least {MIN_THRESHOLD}")
    counts_df = _count_codes_by_split(df, split_counts)
    totals = [
        (
            split,
            [(name, sum(class_counts)) for name, class_counts in by_predictor.items()],
        )
        for split, by_predictor in split_counts.coded.items()
    ]
    frequent_df = counts_df.withColumn(
        "_totals",
        constant_subquery(df.sparkSession, totals, "map<int, map<string, bigint>>"),
    ).filter(f"try_divide(n, _totals[split][predictor]) >= {threshold!r}D")
    kept_counts = _collect_codes(frequent_df)
    if any(
        total and not kept_counts[split, name]
        for split, pairs in totals
        for name, total in pairs
    ):
        top_code = expr("min_by(struct(code, n, granted), struct(-n, code)) AS top")
        most_frequent_df = (
            counts_df.filter("n > 0").groupBy("split", "predictor").agg(top_code)
        )
        for key, top_counts in _collect_codes(
            most_frequent_df.select("*", "top.*")
        ).items():
            kept_counts[key] = kept_counts[key] or top_counts
    return {
        split: {
            name: Pool.of(kept_counts[split, name], class_counts)
            for name, class_counts in by_predictor.items()
        }
        for split, by_predictor in split_counts.coded.items()
    }


def fit_pools_before_and_after(
    base_df: DataFrame, added_df: DataFrame, predictors: Sequence[str], threshold: float
) -> tuple[dict[str, Pool], dict[str, Pool]]:
    """Fit pools without and with ``added_df`` by treating it as a held-out fold."""
    base_fold, added_fold = 1, 2
    combined_df = base_df.selectExpr(
        "outcome", *map(quoted, predictors), f"{base_fold} AS fold"
    ).union(
        added_df.selectExpr(
            "outcome", *map(quoted, predictors), f"{added_fold} AS fold"
        )
    )
    split_counts = compute_split_counts(
        combined_df, predictors, [FULL_SPLIT, added_fold]
    )
    pools = fit_pools_by_split(combined_df, split_counts, threshold)
    return pools[added_fold], pools[FULL_SPLIT]


def _count_codes_by_split(df: DataFrame, split_counts: SplitCounts) -> DataFrame:
    def build_count_expr(split: int) -> str:
        in_train = "true" if split == FULL_SPLIT else f"fold != {split}"
        return f"struct({split}, sum(IF({in_train}, 1, 0)), sum(IF({in_train}, outcome, 0)))"

    fold_cols = ["fold"] if split_counts.folds else []
    return (
        unpivot_codes(df, split_counts.predictors, "outcome", *fold_cols)
        .filter("code IS NOT NULL")
        .groupBy("predictor", "code")
        .agg(
            expr(
                f"array({', '.join(map(build_count_expr, split_counts.splits))}) AS tallies"
            )
        )
        .selectExpr("predictor", "code", "inline(tallies) AS (split, n, granted)")
    )


def _collect_codes(small_counts_df: DataFrame) -> dict[tuple[int, str], list[tuple]]:
    code_counts = defaultdict(list)
    columns = (
        small_counts_df.select("split", "predictor", "code", "n", "granted")
        .toArrow()
        .to_pydict()
    )
    for split, predictor, *level in zip(*columns.values()):
        code_counts[split, predictor].append(tuple(level))
    return code_counts


def apply_pools(df: DataFrame, pools: Mapping[str, Pool]) -> DataFrame:
    """Replace codes with level names. Codes not kept become null if the pool has no ``other``."""

    def build_level_expr(name: str, pool: Pool) -> Column:
        in_list = ", ".join(map(sql_literal, pool.codes)) or "NULL"
        other_clause = (
            f"WHEN {name} IS NOT NULL THEN '{OTHER}'" if pool.has_other else ""
        )
        return expr(
            f"CASE WHEN {name} IN ({in_list}) THEN string({name}) {other_clause} END"
        )

    return df.withColumns(
        {name: build_level_expr(quoted(name), pool) for name, pool in pools.items()}
    )


def mark_kept(counts_df: DataFrame, threshold: float) -> DataFrame:
    """Add a boolean ``kept`` column to the code counts, flagging codes that are not pooled."""
    predictor_stats_df = counts_df.groupBy("predictor").agg(
        expr("sum(n) AS _total"), expr("min(struct(-n, code)).code AS _top")
    )
    return (
        counts_df.join(broadcast(predictor_stats_df), "predictor")
        .withColumn("kept", expr(f"n / _total >= {threshold!r}D OR code = _top"))
        .drop("_total", "_top")
    )


def list_pooled_levels(counts_df: DataFrame, threshold: float) -> DataFrame:
    """Return each level after pooling, with its index, row count and number of ``codes``."""
    return (
        mark_kept(counts_df, threshold)
        .groupBy("predictor", expr("CASE WHEN kept THEN code END AS code"))
        .agg(expr("sum(n) AS n"), expr("count(*) AS codes"))
        .selectExpr(
            f"{threshold!r}D AS threshold",
            "predictor",
            f"coalesce(string(code), '{OTHER}') AS level",
            "row_number() OVER (PARTITION BY predictor ORDER BY code NULLS LAST) AS level_index",
            "n",
            "codes",
        )
    )
