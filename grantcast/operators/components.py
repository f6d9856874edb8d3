"""Principal component analysis (PCA) of standardised features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantcast.functions.arrow import row_dot_products, split_batch, to_matrix
from grantcast.operators.iteration import aggregate_batches
from grantcast.operators.unbaked import FeatureRows, LazyFeatureRows


@dataclass(frozen=True)
class Components:
    """Retained components in descending order of variance, with one loading per input feature."""

    loadings: list[list[float]]
    variances: list[float]
    cumulative_shares: list[float]

    @classmethod
    def of(cls, covariance: np.ndarray, variance_ratio: float) -> Components:
        """Select the fewest components that explain ``variance_ratio`` of the total variance.

        Signs are normalised so that each component's largest-magnitude loading is positive.
        """
        total_variance = np.trace(covariance)
        if total_variance == 0:
            return cls([], [], [])
        variances, vectors = np.linalg.eigh(covariance)
        variances = variances[::-1]
        vectors = vectors.T[::-1]
        cumulative_ratios = np.cumsum(variances) / total_variance
        k = int(np.argmax(cumulative_ratios >= variance_ratio - 1e-12)) + 1
        magnitudes = np.abs(vectors)
        max_idx = np.argmax(
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-12, axis=1
        )
        vectors = (
            vectors * np.sign(vectors[np.arange(len(vectors)), max_idx])[:, None] + 0.0
        )
        return cls(
            vectors[:k].tolist(), variances[:k].tolist(), cumulative_ratios[:k].tolist()
        )

    def project(self, points: np.ndarray) -> np.ndarray:
        """Return component scores, or one constant feature if there are none. Runs on executors."""
        return row_dot_products(
            points, np.array(self.loadings or [[0.0] * points.shape[1]])
        )

    def score_columns(self, columns: Sequence[str]) -> list[str]:
        """Build SQL expressions for scores ``pc1``, ``pc2``, etc. Dropped components are null."""
        score_exprs = [
            " + ".join(
                f"{column} * {loading!r}D"
                for column, loading in zip(columns, component)
            )
            for component in self.loadings
        ]
        padded = zip_longest(
            score_exprs, component_names(len(columns)), fillvalue="double(NULL)"
        )
        return [f"{expr} AS {name}" for expr, name in padded]


def component_names(count: int) -> list[str]:
    """Return the column names ``pc1`` through ``pc<count>``."""
    return [f"pc{i}" for i in range(1, count + 1)]


def fit_components(
    centred: FeatureRows, width: int, variance_ratio: float, splits: Sequence[int]
) -> dict[int, Components]:
    """Fit PCA for every split in a single aggregation over the centred ``features``."""
    aggregate = (
        _sum_cross_products_in_tasks
        if isinstance(centred, LazyFeatureRows)
        else _sum_cross_products
    )
    rows, columns = np.triu_indices(width)
    covariances = {split: np.zeros((width, width)) for split in splits}
    for split, n, sums in aggregate(centred, width):
        matrix = covariances[split]
        matrix[rows, columns] = matrix[columns, rows] = np.divide(sums, max(n - 1, 1))
    return {
        split: Components.of(matrix, variance_ratio)
        for split, matrix in covariances.items()
    }


def _sum_cross_products(centred: DataFrame, width: int) -> list[tuple]:
    """Return (split, row count, sums of pairwise feature products) for each split."""
    products = ", ".join(f"sum(x{i} * x{j})" for i, j in zip(*np.triu_indices(width)))
    return (
        centred.selectExpr(
            "split", *(f"coalesce(features[{i}], 0) AS x{i}" for i in range(width))
        )
        .groupBy("split")
        .agg(F.expr("count(*)"), F.expr(f"array({products}) AS products"))
        .collect()
    )


def _sum_cross_products_in_tasks(centred: LazyFeatureRows, width: int) -> list[tuple]:
    upper_triangle = np.triu_indices(width)

    def sum_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for split, sub_batch in split_batch(batch, "split"):
            points = to_matrix(sub_batch["features"])
            yield split, np.append(len(points), (points.T @ points)[upper_triangle])

    return [
        (split, sums[0], sums[1:])
        for split, sums in aggregate_batches(centred, sum_batch).items()
    ]
