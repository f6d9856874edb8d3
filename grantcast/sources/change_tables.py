"""Parquet tables updated through numbered commits, for idempotent jobs.

Each commit is a directory that becomes visible only after Spark finishes writing it. Write cost
therefore depends on the size of the change rather than the table, readers never see a partial
commit, and replaying a commit leaves the table unchanged.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.types import StructType

from grantcast.functions.state import create_small_df
from grantcast.operators.messages import latest
from grantcast.storage import list_child_names, is_complete, write_table

# Maximum number of key ranges that a lookup pushes down to the Parquet reader.
MAX_KEY_RANGES = 32


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned into ``commit=<number>`` directories."""

    spark: SparkSession
    path: str
    schema: str

    def commits(self, after: int | None = None) -> list[int]:
        """List completed commits in ascending order."""
        candidates = (
            commit for commit in self._started() if after is None or commit > after
        )
        return [
            commit
            for commit in candidates
            if is_complete(self.spark, self._folder(commit))
        ]

    def last_commit(self) -> int | None:
        commits_desc = reversed(self._started())
        return next(
            (n for n in commits_desc if is_complete(self.spark, self._folder(n))), None
        )

    def write(self, df: DataFrame, commit: int) -> None:
        columns = StructType.fromDDL(self.schema).names
        write_table(df.select(*columns), self._folder(commit))

    def read(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits (default: all completed), including the ``commit`` column."""
        schema = f"{self.schema}, commit bigint"
        paths = [
            self._folder(n) for n in (self.commits() if commits is None else commits)
        ]
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _started(self) -> list[int]:
        names = (
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith("commit=")
        )
        return sorted(int(name.removeprefix("commit=")) for name in names)

    def _folder(self, commit: int) -> str:
        return f"{self.path}/commit={commit}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    Reads return the latest record per key, ordered by ``version`` and then by commit. Changes are
    periodically compacted into a snapshot so that reads never replay a long history. Snapshots
    are sorted by key to enable data skipping on lookups.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    version: Sequence[str] = ()
    commits_per_snapshot: int = 16

    def merge(self, changes_df: DataFrame, commit: int) -> None:
        """Upsert rows by key, and delete those whose optional ``deleted`` flag is true."""
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", lit(False))
        self._changes.write(changes_df, commit)
        pending = self._changes.commits(after=self._snapshots.last_commit())
        if len(pending) >= self.commits_per_snapshot:
            self._snapshots.write(
                self._resolve(self._written()).orderBy(*self.key), pending[-1]
            )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._current(self._written())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows whose first key column, which must be an integer, is in ``keys_df``.

        A few range predicates covering all the keys are pushed down to the scan. When keys are
        clustered, as recently issued IDs are, the scan skips the row groups between the ranges.
        """
        join_key = self.key[0]
        pruned_df = self._written().filter(_build_key_range_filter(keys_df, join_key))
        return self._current(
            pruned_df.join(keys_df.select(join_key).distinct(), join_key, "left_semi")
        )

    def changed_keys(self, after: int | None) -> DataFrame:
        """Return the keys written by commits later than ``after``, without deduplication."""
        return self._changes.read(self._changes.commits(after)).select(*self.key)

    def last_commit(self) -> int | None:
        return self._changes.last_commit()

    def _written(self) -> DataFrame:
        snapshot_commit = self._snapshots.last_commit()
        df = self._changes.read(self._changes.commits(after=snapshot_commit))
        return (
            df
            if snapshot_commit is None
            else df.unionByName(self._snapshots.read([snapshot_commit]))
        )

    def _resolve(self, history_df: DataFrame) -> DataFrame:
        return latest(history_df, self.key, [*self.version, "commit"])

    def _current(self, history_df: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names
        return self._resolve(history_df).filter("NOT deleted").select(*columns)

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/changes", f"{self.schema}, deleted boolean"
        )

    @property
    def _snapshots(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/snapshots", f"{self.schema}, deleted boolean"
        )


def _build_key_range_filter(keys_df: DataFrame, key_column: str) -> Column:
    """Build a predicate that covers all the keys with at most ``MAX_KEY_RANGES`` tight ranges."""
    key = col(key_column)
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = shiftright(
        key.cast("bigint"), ((max_key - min_key) // (MAX_KEY_RANGES - 1)).bit_length()
    )
    ranges = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).dropna().collect()
    return reduce(
        operator.or_, (key.between(lower, upper) for _, lower, upper in sorted(ranges))
    )
