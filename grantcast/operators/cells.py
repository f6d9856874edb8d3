"""Partition the feature space into cells of bounded size and cogroup rows by cell.

Each task processes one cell's corpus rows with a bounded shard of its queries. The cell map is
sent to every task, so callers must limit the number of cells.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode
from pyspark.sql.types import LongType, StructField, StructType

from grantcast.functions.arrow import split_batch, to_matrix
from grantcast.functions.state import create_small_df, with_split_state
from grantcast.operators.cell_search import build_kd_tree
from grantcast.operators.parcels import PackedBatches
from grantcast.operators.split_tree import SplitTree

_SAMPLES_PER_CELL = 256
_SAMPLE_ROWS = (4096, 65536)


def make_cell_id(layout: int, leaf: int | np.ndarray) -> int | np.ndarray:
    return layout << 32 | leaf


def get_layout_id(cell_id: int) -> int:
    return cell_id >> 32


def count_by_split(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("split").count().collect())


@dataclass(frozen=True)
class CellMap:
    """Indexed layouts, each a tree that partitions the rows of one split into cells."""

    splits: Sequence[int]
    trees: Sequence[SplitTree]

    @classmethod
    def fit(
        cls, df: DataFrame | PackedBatches, sizes: Mapping[int, int], cell_rows: int
    ) -> CellMap:
        """Fit cells of up to roughly ``cell_rows`` rows. ``sizes`` bounds each split's row count.

        As in range partitioning, boundaries are estimated from samples, selected using each row's
        random ``_draw``. Each pass subdivides every oversized cell into up to 256 cells.
        """
        splits = sorted(sizes)
        cell_map = cls(
            splits, [SplitTree.leaves_only(1, sizes[split]) for split in splits]
        )
        while (refined := cell_map._refine(df, cell_rows)).count > cell_map.count:
            cell_map = refined
        return cell_map

    @property
    def count(self) -> int:
        return sum(int(tree.is_leaf.sum()) for tree in self.trees)

    @property
    def is_uncut(self) -> bool:
        return self.count == len(self.trees)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cell`` ID, dropping rows from unknown splits."""
        if self.is_uncut:
            cells_by_split = {split: [] for split in self.splits}
            for layout, split in enumerate(self.splits):
                cells_by_split[split].append(make_cell_id(layout, 0))
            cells_df = with_split_state(
                df, cells_by_split, "array<bigint>", {"cell": "_state"}
            )
            return cells_df.withColumn("cell", explode("cell"))

        def add_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for layout, batch, leaves in self.route(batches):
                yield batch.append_column(
                    "cell", pa.array(make_cell_id(layout, leaves))
                )

        return df.mapInArrow(add_cell_ids, _add_cell_field(df.schema))

    def visits(
        self, df: DataFrame, sizes: Mapping[int, int] | None = None
    ) -> dict[int, int]:
        """Count rows per cell. Passing per-split ``sizes`` may avoid a Spark job."""
        if self.is_uncut:
            sizes = sizes or count_by_split(df)
            layouts = enumerate(self.splits)
            return {
                make_cell_id(layout, 0): sizes[split]
                for layout, split in layouts
                if split in sizes
            }

        def count_by_cell(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for layout, _, leaves in self.route(batches):
                unique_leaves, counts = np.unique(leaves, return_counts=True)
                yield pa.record_batch(
                    {"cell": make_cell_id(layout, unique_leaves), "n": counts}
                )

        counts_df = df.select("split", "features").mapInArrow(
            count_by_cell, "cell bigint, n bigint"
        )
        return dict(counts_df.groupBy("cell").sum("n").collect())

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield (layout, rows, leaf IDs) for each batch and matching layout. Runs on executors."""
        for batch in batches:
            for split, sub_batch in split_batch(batch, "split"):
                points = to_matrix(sub_batch["features"])
                for layout, tree in enumerate(self.trees):
                    if self.splits[layout] == split:
                        yield layout, sub_batch, tree.route(points)

    def _refine(self, df: DataFrame | PackedBatches, cell_rows: float) -> CellMap:
        rates = [_sampling_rates(tree, cell_rows) for tree in self.trees]
        if not any(rate.any() for rate in rates):
            return self

        def sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for layout, batch, leaves in self.route(batches):
                # Multiplying by a random odd number gives each layout and pass its own sample.
                multiplier = (
                    np.random.default_rng([layout, len(rates[layout])]).integers(2**63)
                    | 1
                )
                draws = (batch["_draw"].to_numpy() * multiplier).view(
                    np.uint64
                ) / 2.0**64
                with_cell = batch.append_column(
                    "cell", pa.array(make_cell_id(layout, leaves))
                )
                yield with_cell.filter(draws < rates[layout][leaves])

        def build_subtree(key: tuple[pa.Scalar], sample: pa.Table) -> pa.Table:
            (layout, leaf), sample = divmod(key[0].as_py(), 2**32), sample.sort_by(
                "_draw"
            )
            rate = rates[layout][leaf]
            points = to_matrix(sample["features"])
            tree = build_kd_tree(points, max(cell_rows * rate, _SAMPLES_PER_CELL))
            arrays = tuple(tree._replace(size=np.floor(tree.size / rate)))
            return pa.table(
                {"layout": [layout], "leaf": [leaf], "tree": [pickle.dumps(arrays)]}
            )

        subtrees_df = (
            df.mapInArrow(sample_rows, _add_cell_field(df.schema).toNullable())
            .select("cell", "features", "_draw")
            .groupBy("cell")
            .applyInArrow(build_subtree, "layout bigint, leaf bigint, tree binary")
        )
        subtrees = [{} for _ in self.trees]
        for layout, leaf, pickled_tree in subtrees_df.collect():
            subtrees[layout][leaf] = SplitTree(*pickle.loads(pickled_tree))
        return CellMap(
            self.splits,
            [tree.graft(by_leaf) for tree, by_leaf in zip(self.trees, subtrees)],
        )


def _sampling_rates(tree: SplitTree, cell_rows: float) -> np.ndarray:
    sample_size = np.clip(_SAMPLES_PER_CELL * tree.size / cell_rows, *_SAMPLE_ROWS)
    oversized = tree.is_leaf & (tree.size > cell_rows)
    return np.where(oversized, sample_size / np.maximum(tree.size, sample_size), 0)


def _add_cell_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField("cell", LongType())])


def cogroup_by_cell(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    shard_counts: Mapping[int, int],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    shards_per_task: int,
) -> DataFrame:
    """Apply ``func`` to each cell's corpus rows and each shard of that cell's queries.

    Skewed cells are salted according to ``shard_counts``: queries are distributed by a hash of the
    whole row, and corpus rows are replicated to every shard. Both sides get a ``_shard`` column.
    """
    spark = corpus_df.sparkSession
    shard_ranges, total_shards = [], 0
    for cell_id, count in shard_counts.items():
        shard_ranges.append((cell_id, total_shards, count))
        total_shards += count
    shard_ranges_df = create_small_df(
        spark, shard_ranges, "cell bigint, _first_shard int, _shards int"
    )
    cores = spark.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(total_shards, cores * math.ceil(total_shards / (cores * shards_per_task))),
    )

    def group_by_shard(df: DataFrame, shard_expr: str):
        # Alias the columns to avoid ambiguous references when both sides share a source DataFrame.
        columns = [f"{column} AS {column}" for column in df.columns]
        joined_df = df.join(broadcast(shard_ranges_df), "cell")
        sharded_df = joined_df.selectExpr(*columns, f"{shard_expr} AS _shard")
        return sharded_df.repartitionById(num_partitions, "_shard").groupBy("_shard")

    def process_shard(corpus: pa.Table, queries: pa.Table) -> pa.Table:
        if not corpus.num_rows or not queries.num_rows:
            return pa.table({})
        return func(corpus, queries)

    replicate_expr = "explode(sequence(_first_shard, _first_shard + _shards - 1))"
    salt_expr = f"_first_shard + pmod(hash({', '.join(queries_df.columns)}), _shards)"
    cogrouped = group_by_shard(corpus_df, replicate_expr).cogroup(
        group_by_shard(queries_df, salt_expr)
    )
    return cogrouped.applyInArrow(process_shard, schema)
