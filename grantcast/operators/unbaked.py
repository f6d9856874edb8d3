"""Compute features lazily in the task that consumes them.

Chained Python steps pass features through the JVM row by row, and the task holds a Python worker
for each step. Computing the features in the consuming worker avoids both costs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from grantcast.operators.parcels import Batches, PackedBatches


@dataclass(frozen=True)
class LazyFeatureRows:
    """Rows paired with a deferred feature transformation.

    ``coded`` holds category codes in its ``features`` column. ``bake`` replaces them with computed
    features, may replicate a row for other ``split`` values, and passes all other columns through.
    ``ready`` holds already transformed rows with the same columns.
    """

    coded: DataFrame | PackedBatches
    bake: Callable[[Batches], Batches]
    ready: DataFrame | None = None

    @property
    def sparkSession(self) -> SparkSession:
        return self.coded.sparkSession

    @property
    def schema(self) -> StructType:
        features_field = StructField("features", ArrayType(DoubleType()))
        fields = [
            features_field if field.name == "features" else field
            for field in self.coded.schema
        ]
        return StructType(fields).toNullable()

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> LazyFeatureRows:
        """Apply ``func``, which must not modify ``split`` or ``features``. Requires unpacked rows."""
        ready_df = None if self.ready is None else func(self.ready)
        return LazyFeatureRows(func(self.coded), self.bake, ready_df)

    def mapInArrow(
        self, func: Callable[[Batches], Batches], schema: StructType | str
    ) -> DataFrame:
        """Compute the features and apply ``func`` to the result, as in ``DataFrame.mapInArrow``."""
        compute_features = self.bake
        result_df = self.coded.mapInArrow(
            lambda batches: func(compute_features(batches)), schema
        )
        return (
            result_df
            if self.ready is None
            else result_df.union(self.ready.mapInArrow(func, schema))
        )


FeatureRows = DataFrame | LazyFeatureRows


def resolve_features(rows: FeatureRows) -> DataFrame:
    """Return a plain DataFrame, applying any deferred feature transformation."""
    return (
        rows.mapInArrow(iter, rows.schema)
        if isinstance(rows, LazyFeatureRows)
        else rows
    )
