"""k-nearest-neighbours classification with rank-weighted voting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from grantcast.functions.state import quoted, with_split_state
from grantcast.models.base import Classifier, FittedGrid, TrainingSet
from grantcast.operators.neighbors import EXACT, Points, find_neighbor_lists
from grantcast.operators.unbaked import FeatureRows


def rank_weights(k: int, width: int) -> np.ndarray:
    """Return optimal weights for k neighbours and ``width`` features (Samworth 2012).

    The weights sum to 1.
    """
    increments = np.diff(np.arange(k + 1) ** (1 + 2 / width))
    return (1 + width / 2 - width / (2 * k ** (2 / width)) * increments) / k


@dataclass(frozen=True)
class NearestNeighbors(Classifier):
    """k-NN classifier (k = ``neighbors``) on features scaled by their training standard deviation.

    A ``shrink`` below 1 makes the search approximate.
    """

    neighbors: int = 10
    shrink: float = EXACT

    @classmethod
    def fit_grid(
        cls, training: TrainingSet, candidates: Sequence[NearestNeighbors]
    ) -> NeighborVote:
        return NeighborVote(training, list(candidates))


@dataclass(frozen=True)
class NeighborVote(FittedGrid):
    """A fitted k-NN grid, which scores directly against the training set.

    A single search with the largest k is shared by all candidates and rows with identical features.
    """

    training: TrainingSet
    candidates: list[NearestNeighbors]

    takes_unbaked: ClassVar[bool] = True
    has_few_scores: ClassVar[bool] = True

    def score(self, rows: FeatureRows) -> DataFrame:
        training = self.training
        k_values = [candidate.neighbors for candidate in self.candidates]
        scalers = training.scalers
        key_aliases = {name: f"_neighbor_{name}" for name in training.key}
        neighbor_exprs = "outcome AS _votes", *(
            f"{name} AS {alias}" for name, alias in key_aliases.items()
        )
        corpus = training.rows_for_tasks().transform(
            lambda df: df.selectExpr("split", "features", *neighbor_exprs)
        )
        neighbors_df = find_neighbor_lists(
            Points(rows.transform(_as_queries), ["_row"]),
            Points(corpus, list(key_aliases.values()), training.sizes),
            max(k_values),
            shrink=max(candidate.shrink for candidate in self.candidates),
            scale=lambda split, points: scalers[split].scale(points),
        )
        weights = {
            split: [rank_weights(min(k, size), training.width(split)) for k in k_values]
            for split, size in training.sizes.items()
        }
        votes = (
            "zip_with(weights, _votes, (weight, vote) -> coalesce(weight * vote, 0D))"
        )
        # Round to 12 decimal places so that a unanimous vote is exactly 1.
        total = f"rint(aggregate({votes}, 0D, (so_far, vote) -> so_far + vote) * 1e12) / 1e12"
        scores = {"scores": f"transform(_state, weights -> {total})"}
        scored_df = with_split_state(
            neighbors_df, weights, "array<array<double>>", scores
        )
        return scored_df.select("_row.*", "scores")


def _as_queries(rows: DataFrame) -> DataFrame:
    passthrough = struct("split", *map(quoted, rows.drop("split", "features").columns))
    return rows.select("split", "features", passthrough.alias("_row"))
