"""Distributed quantiles for a small number of arbitrarily large groups.

Spark's exact ``percentile`` aggregates each group in a single task. This module locates the target
ranks by iterative histogram refinement instead, so only counts are shuffled. Each pass narrows the
search range by a factor of 4096.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, get, percentile_approx

from grantcast.functions.state import constant_subquery, create_small_df

HISTOGRAM_BINS = 4096


class ValueRange(NamedTuple):
    """Count, minimum and maximum of a set of values."""

    n: int
    low: float
    high: float


class _RankSearch(NamedTuple):
    """Search state: a group's value range, the count of values below it and its target ranks."""

    group: int
    span: ValueRange
    below: int
    ranks: list[int]


def exact_quantiles(
    values: DataFrame, spans: Mapping[int, ValueRange], levels: Sequence[float]
) -> dict[int, list[float]]:
    """Compute quantiles of finite ``x`` per ``group``, interpolated at rank 1 + (n - 1) * level."""
    positions = {
        group: [1 + (span.n - 1) * q for q in levels] for group, span in spans.items()
    }
    searches = [
        _RankSearch(
            group,
            spans[group],
            0,
            sorted({*map(math.floor, targets), *map(math.ceil, targets)}),
        )
        for group, targets in positions.items()
    ]
    value_by_rank = defaultdict(dict)
    while searches:
        for group, span, _, ranks in searches:
            if span.low == span.high:
                value_by_rank[group].update(dict.fromkeys(ranks, span.low))
        searches = _refine_searches(
            values, [s for s in searches if s.span.low < s.span.high]
        )

    def interpolate(group: int, position: float) -> float:
        lower = value_by_rank[group][math.floor(position)]
        upper = value_by_rank[group][math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        group: [interpolate(group, pos) for pos in targets]
        for group, targets in positions.items()
    }


def sketched_quantiles(
    values: DataFrame, spans: Mapping[int, ValueRange], levels: Sequence[float]
) -> dict[int, list[float]]:
    """Approximate ``exact_quantiles`` in a single pass, with a rank error of at most n / 2000."""
    quantiles_df = values.groupBy("group").agg(
        percentile_approx("x", list(levels), 2000)
    )
    return {
        group: quantiles
        for group, quantiles in quantiles_df.collect()
        if group in spans
    }


def _refine_searches(
    values: DataFrame, searches: list[_RankSearch]
) -> list[_RankSearch]:
    """Narrow each search to the histogram bins that contain its target ranks."""
    if not searches:
        return []
    spark = values.sparkSession
    spans = [(i, search.group, *search.span) for i, search in enumerate(searches)]
    spans_df = create_small_df(
        spark, spans, "search int, group int, n long, low double, high double"
    )
    relative_ranks = [
        [rank - search.below for rank in search.ranks] for search in searches
    ]
    # Ranges with few values get one bin per distinct value, which terminates the search.
    linear_bin = f"rint((x / 2 - low / 2) / (high / 2 - low / 2) * {HISTOGRAM_BINS})"
    histogram_bin = expr(
        f"IF(n <= {HISTOGRAM_BINS} OR high / 2 = low / 2, x, {linear_bin})"
    )
    target_bins_df = (
        values.join(broadcast(spans_df), "group")
        .filter("x BETWEEN low AND high")
        .groupBy("search", histogram_bin)
        .agg(
            expr("count(*) AS size"),
            expr("min(x) AS lowest"),
            expr("max(x) AS highest"),
        )
        .withColumn(
            "below", expr("sum(size) OVER (PARTITION BY search ORDER BY lowest) - size")
        )
        .withColumn(
            "ranks",
            get(
                constant_subquery(spark, relative_ranks, "array<array<bigint>>"),
                "search",
            ),
        )
        .filter("exists(ranks, rank -> rank > below AND rank <= below + size)")
        .select("search", "below", "size", "lowest", "highest")
    )
    refined = []
    for search_id, bin_offset, *span in target_bins_df.collect():
        search, span = searches[search_id], ValueRange(*span)
        rank_offset = search.below + bin_offset
        bin_ranks = [
            rank for rank in search.ranks if rank_offset < rank <= rank_offset + span.n
        ]
        refined.append(_RankSearch(search.group, span, rank_offset, bin_ranks))
    return refined
