"""Regular grids of hyperparameter candidates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from grantcast.functions.state import create_small_df
from grantcast.models.base import Classifier


def linear_range(low: float, high: float, num_values: int) -> list[float]:
    """Return evenly spaced values from ``low`` to ``high``, inclusive."""
    return [low + (high - low) * i / (num_values - 1) for i in range(num_values)]


def integer_range(low: int, high: int, num_values: int) -> list[int]:
    """Return evenly spaced values, truncated to integers and deduplicated."""
    return sorted({int(value) for value in linear_range(low, high, num_values)})


def log_range(base: float, low: float, high: float, num_values: int) -> list[float]:
    """Return powers of ``base`` with exponents evenly spaced from ``low`` to ``high``."""
    return [base**exponent for exponent in linear_range(low, high, num_values)]


@dataclass(frozen=True)
class Grid:
    """Candidates from one model family, numbered from 1, and the names of the tuned parameters."""

    candidates: tuple[Classifier, ...]
    parameters: tuple[str, ...]

    @classmethod
    def of(cls, model: Classifier, **param_grid: Sequence[float]) -> Grid:
        """Build the Cartesian product of the values, with the first parameter varying fastest."""
        combinations = (
            reversed(values) for values in product(*reversed(param_grid.values()))
        )
        candidates = (
            replace(model, **dict(zip(param_grid, values))) for values in combinations
        )
        return cls(tuple(candidates), tuple(param_grid))

    def settings(self, candidate: Classifier) -> dict[str, float]:
        """Return the candidate's value for each tuned parameter."""
        return {name: getattr(candidate, name) for name in self.parameters}

    @property
    def parameter_columns(self) -> list[str]:
        """DDL column definitions for the tuned parameters."""
        return [
            f"{name} {'int' if all(isinstance(value, int) for value in values) else 'double'}"
            for name, values in zip(self.parameters, list(zip(*self.rows()))[1:])
        ]

    def rows(self) -> list[tuple]:
        """Return one tuple per candidate: its config ID followed by its parameter values."""
        numbered = enumerate(self.candidates, 1)
        return [
            (config_id, *self.settings(candidate).values())
            for config_id, candidate in numbered
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of candidates, with ``config`` and one column per parameter."""
        return create_small_df(
            spark, self.rows(), ", ".join(["config int", *self.parameter_columns])
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the parameter columns by joining on ``config``."""
        return df.join(broadcast(self.table(df.sparkSession)), "config")

    def unstack(self, scored_df: DataFrame) -> DataFrame:
        """Explode the nullable ``scores`` array into one row per candidate with its ``score``."""
        exploded_df = scored_df.selectExpr(
            "*", f"explode(sequence(1, {len(self.candidates)})) AS config"
        )
        return self.label(
            exploded_df.withColumn("score", expr("scores[config - 1]")).drop("scores")
        )
