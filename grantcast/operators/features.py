"""Assemble and unpack feature arrays, and compute summary statistics per split and class."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grantcast.functions.arrow import split_batch, to_matrix
from grantcast.functions.state import with_split_state
from grantcast.operators.iteration import aggregate_batches
from grantcast.operators.unbaked import FeatureRows, LazyFeatureRows


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the given numeric columns with a single ``features`` array column."""
    features = expr(f"array({', '.join(f'double({column})' for column in columns)})")
    return df.withColumn("features", features).drop(*columns)


def feature_column_exprs(names: Sequence[str]) -> list[str]:
    """Build SQL to unpack ``features`` into named columns; out-of-range positions are null."""
    return [f"get(features, {i}) AS {name}" for i, name in enumerate(names)]


@dataclass(frozen=True)
class Moments:
    """Row count and per-feature mean, sum of squared deviations, minimum and maximum."""

    n: int
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        """The sample standard deviation, which is exactly 0 for a constant feature."""
        return np.where(
            self.low < self.high, np.sqrt(self.squares / max(self.n - 1, 1)), 0.0
        )

    @property
    def is_far_from_zero(self) -> bool:
        return bool(
            np.any((self.deviation > 0) & (np.abs(self.mean) > 1e5 * self.deviation))
        )

    @classmethod
    def of_counts(
        cls, value_counts: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> Moments:
        """Compute moments from each feature's distinct values (ascending) and their counts."""
        stats = []
        for values, counts in value_counts:
            mean = values[0] + np.average(values - values[0], weights=counts)
            stats.append((mean, counts @ (values - mean) ** 2, values[0], values[-1]))
        return cls(int(counts.sum()), *np.array(stats).T)

    @classmethod
    def combine(cls, parts: Iterable[Moments]) -> Moments:
        """Merge moments computed over disjoint sets of rows."""
        parts = list(parts)
        n = sum(part.n for part in parts)
        mean = parts[0].mean + sum(
            (part.mean - parts[0].mean) * (part.n / n) for part in parts
        )
        return cls(
            n,
            mean,
            sum(part.squares + part.n * (part.mean - mean) ** 2 for part in parts),
            np.min([part.low for part in parts], axis=0),
            np.max([part.high for part in parts], axis=0),
        )


def compute_class_moments(rows: FeatureRows) -> dict[int, dict[int, Moments]]:
    """Compute the moments of finite-valued features, keyed by split and then by outcome.

    One aggregation usually suffices. If a feature's mean is large enough relative to its standard
    deviation to cause precision loss, a second aggregation runs on mean-centred values.
    """
    if isinstance(rows, LazyFeatureRows):
        return _compute_moments_in_tasks(rows)
    values_df = rows.selectExpr(
        "split", "outcome", "posexplode(features) AS (feature, x)"
    )
    moments = _aggregate_moments(values_df.selectExpr("*", "0D AS origin"))
    split_moments = {
        split: Moments.combine(parts.values()) for split, parts in moments.items()
    }
    if not any(stats.is_far_from_zero for stats in split_moments.values()):
        return moments
    means = {split: stats.mean for split, stats in split_moments.items()}
    origin_exprs = {"origin": "_state[feature]"}
    return _aggregate_moments(
        with_split_state(values_df, means, "array<double>", origin_exprs)
    )


def _compute_moments_in_tasks(rows: LazyFeatureRows) -> dict[int, dict[int, Moments]]:
    """Compute mean-centred moments per batch on the worker that builds its features, then merge."""

    def compute_batch_moments(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        for split, sub_batch in split_batch(batch, "split"):
            features = to_matrix(sub_batch["features"])
            outcomes = sub_batch["outcome"].to_numpy()
            for outcome in np.unique(outcomes).tolist():
                columns = features.compress(outcomes == outcome, axis=0).T.copy()
                mean = columns.mean(axis=1)
                bounds = (columns.min(axis=1), columns.max(axis=1))
                sum_squares = np.square(columns - mean[:, None]).sum(axis=1)
                yield 2 * split + outcome, (
                    columns.shape[1],
                    mean,
                    sum_squares,
                    *bounds,
                )

    def merge_moments(left: tuple, right: tuple) -> tuple:
        return astuple(Moments.combine([Moments(*left), Moments(*right)]))

    moments = defaultdict(dict)
    for slot, stats in sorted(
        aggregate_batches(rows, compute_batch_moments, merge_moments).items()
    ):
        moments[slot // 2][slot % 2] = Moments(*stats)
    return dict(moments)


def _aggregate_moments(values_df: DataFrame) -> dict[int, dict[int, Moments]]:
    stats_sql = "array(avg(x - origin) + min(origin), var_pop(x - origin) * count(*), min(x), max(x))"
    summary_df = values_df.groupBy("split", "outcome", "feature").agg(
        expr("count(*)"), expr(stats_sql)
    )
    by_class = defaultdict(list)
    for split, outcome, _, n, feature_stats in sorted(summary_df.collect()):
        by_class[split, outcome, n].append(feature_stats)
    moments = defaultdict(dict)
    for (split, outcome, n), by_feature in by_class.items():
        moments[split][outcome] = Moments(n, *np.array(by_feature).T)
    return dict(moments)
