"""Gaussian kernel density estimation for each feature and class.

Evaluating a kernel per value at each of 512 grid points would explode the row count. Instead,
Spark aggregates power sums of each value's offset within a narrow bin, and a Hermite expansion
recovers the same densities for any bandwidth (Greengard and Strain 1991). Twelve terms give nine
digits of accuracy, even in the far tails.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.polynomial.hermite_e import hermeval
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from grantcast.functions.arrow import split_batch, to_matrix
from grantcast.functions.state import create_small_df
from grantcast.operators.features import Moments
from grantcast.operators.iteration import PARTIAL_SCHEMA, emit_partials, reduce_partials
from grantcast.operators.quantiles import (
    ValueRange,
    exact_quantiles,
    sketched_quantiles,
)

GRID_POINTS = 512
# Number of bandwidths that the grid extends beyond the minimum and maximum values.
GRID_MARGIN = 3
# Densities below KERNEL_CUTOFF / bandwidth are reported as 0.
KERNEL_CUTOFF = 1e-15

_BINS_PER_BANDWIDTH = 4
_KERNEL_RADIUS = 10.5
# Heavy tails make the bin count unbounded, so bins are partitioned in ranges of this size.
_BINS_PER_RUN = 2048


@dataclass(frozen=True)
class Curves:
    """Density estimates for one (split, outcome, feature) at one or more bandwidths."""

    split: int
    outcome: int
    feature: int
    n: int
    low: float
    high: float
    bandwidths: list[float]
    densities: np.ndarray | None = None

    def grid(self, bandwidth: float) -> np.ndarray:
        margin = GRID_MARGIN * bandwidth
        return np.linspace(self.low - margin, self.high + margin, GRID_POINTS)

    @property
    def bin_width(self) -> float:
        return min(self.bandwidths) / _BINS_PER_BANDWIDTH


def silverman_bandwidth(
    n: int, stddev: float, iqr: float, fallback_value: float
) -> float:
    """Compute Silverman's rule-of-thumb bandwidth, with fallback scales for near-constant data."""
    scale = min(stddev, iqr / 1.34) or stddev or abs(fallback_value) or 1.0
    return 0.9 * scale * n**-0.2


def estimate_densities(
    df: DataFrame,
    moments: Mapping[int, Mapping[int, Moments]],
    smoothness: Sequence[float] = (1.0,),
    approximate: bool = False,
) -> list[Curves]:
    """Estimate densities at each ``smoothness`` factor for classes with at least two rows.

    ``approximate`` uses a single-pass sketch for the quartiles and fewer expansion terms.
    """
    class_moments = {
        (split, outcome): stats
        for split, by_outcome in moments.items()
        for outcome, stats in by_outcome.items()
        if stats.n >= 2
    }
    num_features = max((len(stats.mean) for stats in class_moments.values()), default=0)
    # Encode each (split, outcome, feature) as a single group ID.
    values_df = df.selectExpr(
        "split", "outcome", "posexplode(features) AS (feature, x)"
    ).selectExpr(f"(2 * split + outcome) * {num_features} + feature AS group", "x")
    group_keys, ranges = {}, {}
    for (split, outcome), stats in class_moments.items():
        for feature, bounds in enumerate(zip(stats.low.tolist(), stats.high.tolist())):
            group = (2 * split + outcome) * num_features + feature
            group_keys[group], ranges[group] = (split, outcome, feature), ValueRange(
                stats.n, *bounds
            )

    quantile_fn = sketched_quantiles if approximate else exact_quantiles
    quartiles = quantile_fn(values_df, ranges, (0.25, 0.75))
    curves = {}
    for group, (split, outcome, feature) in group_keys.items():
        stats, (q1, q3) = class_moments[split, outcome], quartiles[group]
        base_bandwidth = silverman_bandwidth(
            stats.n, float(stats.deviation[feature]), q3 - q1, q1
        )
        bandwidths = [base_bandwidth * factor for factor in smoothness]
        curves[group] = Curves(split, outcome, feature, *ranges[group], bandwidths)

    kernel_sums = _sum_kernels(values_df, curves, terms=3 if approximate else 12)
    return [
        _with_densities(curve, kernel_sums[group]) for group, curve in curves.items()
    ]


def estimate_densities_from_counts(
    key: tuple[int, int, int],
    values: np.ndarray,
    counts: np.ndarray,
    smoothness: Sequence[float],
) -> Curves:
    """Estimate densities locally for a (split, outcome, feature) from sorted values and counts."""
    moments = Moments.of_counts([(values, counts)])
    ranks = (moments.n - 1) * np.array([0.25, 0.75])
    neighbour_indices = np.cumsum(counts).searchsorted(
        [np.floor(ranks), np.ceil(ranks)], "right"
    )
    lower, upper = values[neighbour_indices]
    q1, q3 = (lower + ranks % 1 * (upper - lower)).tolist()
    base_bandwidth = silverman_bandwidth(
        moments.n, moments.deviation.item(), q3 - q1, q1
    )
    value_range = moments.n, float(values[0]), float(values[-1])
    curves = Curves(
        *key, *value_range, [base_bandwidth * factor for factor in smoothness]
    )
    positions = (values - curves.low) / curves.bin_width
    return _with_densities(
        curves, _kernel_sums_from_bins(curves, positions, counts[:, None])
    )


def _with_densities(curves: Curves, kernel_sums: np.ndarray) -> Curves:
    mean_kernel = kernel_sums / (curves.n * math.sqrt(2 * math.pi))
    mean_kernel[mean_kernel < KERNEL_CUTOFF] = 0
    return replace(curves, densities=mean_kernel / np.array(curves.bandwidths)[:, None])


def _sum_kernels(
    values_df: DataFrame, curves: dict[int, Curves], terms: int
) -> dict[int, np.ndarray]:
    spark = values_df.sparkSession
    bin_specs = [(group, curve.low, curve.bin_width) for group, curve in curves.items()]
    bin_specs_df = create_small_df(
        spark, bin_specs, "group int, low double, width double"
    )
    power_sums_sql = ", ".join(
        f"sum({' * '.join(['1D'] + ['u'] * power)})" for power in range(terms)
    )

    def evaluate_kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return emit_partials(
            (
                group,
                _kernel_sums_from_bins(
                    curves[group], bins["bin"].to_numpy(), to_matrix(bins["sums"])
                ),
            )
            for batch in batches
            for group, bins in split_batch(batch, "group")
        )

    num_partitions = spark.sparkContext.defaultParallelism
    partials_df = (
        values_df.join(broadcast(bin_specs_df), "group")
        .selectExpr("group", "(x - low) / width AS position")
        .selectExpr("group", "rint(position) AS bin", "position - rint(position) AS u")
        .groupBy("group", "bin")
        .agg(expr(f"array({power_sums_sql}) AS sums"))
        .repartition(num_partitions, "group", expr(f"rint(bin / {_BINS_PER_RUN})"))
        .mapInArrow(evaluate_kernels, PARTIAL_SCHEMA)
    )
    return reduce_partials(partials_df, num_partitions)


def _kernel_sums_from_bins(
    curves: Curves, bins: np.ndarray, power_sums: np.ndarray
) -> np.ndarray:
    """Sum exp(-z^2 / 2) over the binned values for each bandwidth and grid point."""
    powers = np.arange(power_sums.shape[1])
    factorials = np.cumprod(np.maximum(powers, 1))
    kernel_sums = []
    for bandwidth in curves.bandwidths:
        grid = (curves.grid(bandwidth) - curves.low) / bandwidth
        step = curves.bin_width / bandwidth
        start, stop = np.searchsorted(
            grid, bins * step + [[-_KERNEL_RADIUS], [_KERNEL_RADIUS]]
        )
        num_points = stop - start
        grid_idx = np.arange(num_points.sum()) + (stop - np.cumsum(num_points)).repeat(
            num_points
        )
        z = grid[grid_idx] - (bins * step).repeat(num_points)
        coefficients = (power_sums * step**powers / factorials).T.repeat(
            num_points, axis=1
        )
        kernels = np.exp(-z * z / 2) * hermeval(z, coefficients, tensor=False)
        kernel_sums.append(np.bincount(grid_idx, kernels, GRID_POINTS))
    return np.array(kernel_sums, dtype=float)
