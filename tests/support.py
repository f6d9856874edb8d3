"""Helpers to build inputs, run jobs and compare results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache, cached_property
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantcast.conventions import MEASURES
from grantcast.functions.state import create_small_df
from grantcast.sources.tables import SCHEMAS
from tests import brute_force


def to_pandas(rows: DataFrame | pa.Table, *order_by: str) -> pd.DataFrame:
    """Convert rows to pandas, preserving integer precision in columns that contain nulls."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    if order_by:
        table = table.sort_by([(name, "ascending") for name in order_by])
    return table.to_pandas(integer_object_nulls=True)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, key: list[str], atol: float = 0
) -> None:
    """Assert that tables match when sorted by ``key``, comparing floats with ``rtol=1e-7``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in key]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-7, atol, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def make_feature_rows(
    spark: SparkSession, points, outcomes=None, key: str = "row_id"
) -> DataFrame:
    """Build a three-partition feature DataFrame for the full split, with keys starting at 0."""
    outcomes = np.zeros(len(points), dtype=int) if outcomes is None else outcomes
    rows = [
        (0, i, int(outcomes[i]), x) for i, x in enumerate(np.asarray(points, float))
    ]
    schema = f"split int, {key} bigint, outcome int, features array<double>"
    return create_small_df(spark, rows, schema).repartition(3)


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file that a local session has on disk."""
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


@contextmanager
def shuffled_by(spark: SparkSession) -> Iterator[Counter]:
    """Collect shuffle write metrics for the Spark jobs run inside the block.

    The yielded counter's ``records`` and ``bytes`` are populated only after the block exits.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                records=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )


class Tables:
    """A directory of Parquet input tables, accessible through Spark, DuckDB and pandas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, name: str, rows: list[dict] | pa.Table) -> None:
        """Append a Parquet file to a table. Columns missing from dict rows are written as null."""
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            )
        table_dir = Path(self.folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def run(self, job, **options) -> pa.Table:
        return job(self.spark, self.folder, **options).toArrow()

    def result(self, job, *order_by: str, **options) -> pd.DataFrame:
        return to_pandas(self.run(job, **options), *order_by)

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
                )
            return connection.sql(statement).to_arrow_table()

    @cached_property
    def training(self) -> pd.DataFrame:
        """The labelled requests in ``row_id`` order."""
        pdf = to_pandas(self.arrow("access_train"), "row_id")
        return (
            pdf[pdf.outcome.isin([0, 1])]
            .astype({"outcome": int})
            .reset_index(drop=True)
        )

    @cached_property
    def scoring(self) -> pd.DataFrame:
        return to_pandas(self.arrow("access_score"), "id")

    @cache
    def features(
        self,
        stage: str,
        fold: int | None = None,
        threshold: float = 0.001,
        num_folds: int = 5,
    ) -> tuple:
        """Return training features, training outcomes, test features and test outcomes.

        Folds are assigned round-robin, and ``fold`` is held out as the test set. If ``fold``
        is None, the scoring table is used instead and the test outcomes are None.
        """
        train, test, encoders = self._encoders(fold, threshold, num_folds)
        matrices = brute_force.encode(train, encoders), brute_force.encode(
            test, encoders
        )
        if stage in ("standardized", "components"):
            matrices = brute_force.standardize(*matrices)
        if stage == "components":
            matrices = [
                matrix @ brute_force.components(matrices[0])[0].T for matrix in matrices
            ]
        test_outcomes = test.outcome.to_numpy() if fold else None
        return matrices[0], train.outcome.to_numpy(), matrices[1], test_outcomes

    @cache
    def _encoders(self, fold: int | None, threshold: float, num_folds: int) -> tuple:
        held_out = np.arange(len(self.training)) % num_folds + 1 == fold
        train = self.training[~held_out]
        test = self.training[held_out] if fold else self.scoring
        return train, test, brute_force.fit_encoders(train, threshold)

    @cached_property
    def measures(self) -> MeasureMatrices:
        return MeasureMatrices(to_pandas(self.arrow("access_measures"), "row_id"))


class MeasureMatrices:
    """Raw and standardized measure matrices in ``row_id`` order, with masks for row subsets."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows.row_id.to_numpy()
        self.raw = rows[list(MEASURES)].to_numpy(float)
        self.complete = np.isfinite(self.raw).all(axis=1)
        self.training = self.complete & rows.outcome.isin([0, 1]).to_numpy()
        self.pending = rows.outcome.isna().to_numpy()
        self.queries = self.pending & self.complete
        self.outcomes = rows.outcome[self.training].to_numpy(int)
        finite_or_nan = np.where(np.isfinite(self.raw), self.raw, np.nan)
        self.scaled = brute_force.standardize(self.raw[self.training], finite_or_nan)[1]
