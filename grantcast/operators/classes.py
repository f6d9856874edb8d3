"""Class counts and class balance for labelled data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from grantcast.conventions import FULL_SPLIT, UnfitDataError
from grantcast.functions.outcomes import count_denied, count_granted
from grantcast.functions.state import quoted
from grantcast.operators.features import Moments


class ClassCounts(NamedTuple):
    """Row counts per class, indexed by outcome."""

    denied: int
    granted: int

    @classmethod
    def of(cls, moments: Mapping[int, Moments]) -> ClassCounts:
        return cls(
            *(moments[outcome].n if outcome in moments else 0 for outcome in (0, 1))
        )

    @property
    def minority(self) -> int:
        """The minority class label, or 0 on a tie."""
        return int(self.granted < self.denied)


@dataclass(frozen=True)
class SplitCounts:
    """Row counts per fold and class counts per split, overall and for each non-null predictor."""

    fold_rows: dict[int, int]
    classes: dict[int, ClassCounts]
    coded: dict[int, dict[str, ClassCounts]]

    @property
    def splits(self) -> list[int]:
        return list(self.classes)

    @property
    def folds(self) -> list[int]:
        return [split for split in self.classes if split != FULL_SPLIT]

    @property
    def predictors(self) -> list[str]:
        return list(self.coded[self.splits[0]])

    @property
    def size(self) -> int:
        return sum(self.fold_rows.values())


def compute_split_counts(
    df: DataFrame, predictors: Sequence[str] = (), splits: Sequence[int] = (FULL_SPLIT,)
) -> SplitCounts:
    """Count training rows per split. Splits other than ``FULL_SPLIT`` require a ``fold`` column."""
    fold_col = lit(-1) if list(splits) == [FULL_SPLIT] else col("fold")
    columns = "*", *map(quoted, predictors)
    counts_expr = expr(f"array({', '.join(f'count({column})' for column in columns)})")
    fold_rows = Counter()
    totals = {
        split: np.zeros((1 + len(predictors), 2), dtype=np.int64) for split in splits
    }
    for fold, outcome, counts in (
        df.groupBy(fold_col.alias("fold"), "outcome").agg(counts_expr).collect()
    ):
        fold_rows[fold] += counts[0]
        for split in totals.keys() - {fold}:
            totals[split][:, outcome] += counts
    class_counts = {
        split: [ClassCounts(*pair) for pair in totals[split].tolist()]
        for split in splits
    }
    return SplitCounts(
        dict(fold_rows),
        {split: counts[0] for split, counts in class_counts.items()},
        {
            split: dict(zip(predictors, counts[1:]))
            for split, counts in class_counts.items()
        },
    )


def require_min_class_rows(
    counts: Mapping[int, ClassCounts], min_rows: int = 1
) -> None:
    """Raise ``UnfitDataError`` if any split has fewer than ``min_rows`` of either class."""
    for split, (denied, granted) in counts.items():
        if min(denied, granted) < min_rows:
            fold_suffix = "" if split == FULL_SPLIT else f" outside fold {split}"
            raise UnfitDataError(
                f"both classes need at least {min_rows} training row(s), "
                f"but there are {denied} denied and {granted} granted{fold_suffix}"
            )


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Return the row count ``n`` and ``share`` of each observed outcome, for a class bar chart."""
    return (
        df.agg(count_denied().alias("denied"), count_granted().alias("granted"))
        .selectExpr(
            "posexplode(array(denied, granted)) AS (outcome, n)",
            "denied + granted total",
        )
        .filter("n > 0")
        .selectExpr("outcome", "n", "n / total AS share")
    )
