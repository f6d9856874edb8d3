"""A probability forest of fully grown, independent trees stored in DataFrames.

The trees are larger than their training data, so they are never collected in full. For scoring,
rows are routed through the broadcast upper levels (tops) and cogrouped with the subtree they reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    monotonically_increasing_id,
    shiftleft,
)

from grantcast.conventions import DEFAULT_SEED
from grantcast.functions.arrow import from_matrix, group_indices_by_key
from grantcast.functions.numeric import random_bits
from grantcast.functions.state import create_small_df
from grantcast.models.base import Classifier, FittedGrid, TrainingSet
from grantcast.models.forest_growth import (
    TOP_ANCHOR,
    TreeBundle,
    TreeGrower,
    plan_loads,
    plan_waves,
    route_to_anchors,
    count_subtree_tasks,
)
from grantcast.models.gini import Nodes
from grantcast.operators.binning import BLOCK_ROWS, Bins, unpack_rows
from grantcast.operators.cells import count_by_split
from grantcast.operators.split_tree import SplitTree
from grantcast.storage import checkpoint, checkpoint_with_shuffle_cleanup

# Fixed-point scale for votes, so their sum does not depend on task order.
_VOTE_UNITS = 2**36
# Rows of one split per aggregation bucket. Each row has at most one vote per tree.
_VOTE_BUCKET_ROWS = 2_048
_VOTES_SCHEMA = "split bigint, box int, mtry bigint, rows binary, votes binary"


@dataclass(frozen=True)
class Forest(Classifier):
    """A random forest that takes the best Gini split among ``mtry`` random features at each node.

    Only nodes with at least ``min_n`` rows are split. Every tree has its own bootstrap sample and
    no depth limit. Thresholds are the edges of up to 4,096 quantile bins per feature.
    ``task_rows`` limits the rows per task and does not affect results.
    """

    mtry: int = 3
    min_n: int = 11
    trees: int = 500
    task_rows: int = 500_000
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.task_rows < 2 * self.min_n:
            raise ValueError("task_rows must be at least twice min_n")

    @classmethod
    def fit_grid(
        cls, training: TrainingSet, candidates: Sequence[Forest]
    ) -> GrownForest:
        if len({replace(candidate, mtry=0, min_n=0) for candidate in candidates}) > 1:
            raise ValueError(
                "the forests of one grid may differ only in mtry and min_n"
            )
        forest = candidates[0]
        split_sizes = training.sizes
        bins = Bins.fit(training.rows)
        tag = shiftleft(random_bits(forest.seed, "forest", *training.key), 1) + col(
            "outcome"
        )
        blocks_df = bins.pack(training.rows, tag)
        if max(split_sizes.values()) > forest.task_rows:
            blocks_df = checkpoint(blocks_df)

        feature_counts = {split: training.width(split) for split in split_sizes}
        grower = TreeGrower(
            feature_counts,
            min(c.min_n for c in candidates),
            forest.task_rows,
            forest.seed,
        )
        num_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
        mtrys = {candidate.mtry for candidate in candidates}
        waves = plan_waves(
            split_sizes, mtrys, forest.trees, forest.task_rows, num_cores
        )
        tops, subtrees = zip(
            *(
                batch
                for wave in waves
                for batch in grower.grow(blocks_df, split_sizes, wave)
            )
        )
        return GrownForest(list(candidates), bins, list(tops), list(subtrees))


@dataclass(frozen=True)
class GrownForest(FittedGrid):
    """The tops and subtrees of all trees, stored in batches.

    One forest per split and ``mtry`` is shared by every ``min_n``, since a larger ``min_n`` only
    ends traversal earlier.
    """

    candidates: list[Forest]
    bins: Bins
    tops: list[DataFrame]
    subtrees: list[DataFrame]

    def score(self, df: DataFrame) -> DataFrame:
        df = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
        blocks_df, split_sizes = self.bins.pack(df, col("_row")), count_by_split(df)
        max_split_rows = max(split_sizes.values(), default=0)
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        if (
            len(self.tops) > 1
            or sum(split_sizes.values()) > self.candidates[0].task_rows
        ):
            blocks_df = checkpoint(blocks_df)
        aggregator = _VoteAggregator(
            self.candidates,
            boxes=max(num_cores, math.ceil(max_split_rows / _VOTE_BUCKET_ROWS)),
        )
        vote_batches = (
            (
                bundles,
                self._votes(
                    blocks_df, max_split_rows, aggregator, bundles, subtrees_df
                ),
            )
            for bundles, subtrees_df in self._loads(split_sizes, num_cores)
        )
        buckets = _aggregate_votes(vote_batches, aggregator).groupBy("split", "box")
        scores_df = buckets.applyInArrow(
            lambda bucket: aggregator.tally(bucket), "_row bigint, scores array<double>"
        )
        return df.drop("features").join(scores_df, "_row").drop("_row")

    def nodes(self) -> DataFrame:
        """Return one row per node, with its total (``n``) and ``granted`` bootstrap row counts.

        The key is ``split``, ``mtry``, ``tree`` and ``node``, and each root is node 1. Values of
        ``feature`` up to ``threshold`` go to ``left_node``, the rest to ``right_node``. These
        four columns are null for leaves.
        """
        bins = self.bins

        def list_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _part_to_node_batch(part, bins)
                for batch in batches
                for part in batch.to_pylist()
            )

        schema = (
            "split bigint, mtry bigint, tree bigint, node bigint, feature bigint, "
            "threshold double, left_node bigint, right_node bigint, n bigint, granted bigint"
        )
        return reduce(DataFrame.union, self.tops + self.subtrees).mapInArrow(
            list_nodes, schema
        )

    def _loads(
        self, split_sizes: Mapping[int, int], num_cores: int
    ) -> Iterator[tuple[list[TreeBundle], DataFrame]]:
        """Yield the stored tree batches, subdivided where scoring rows outnumber training rows."""
        for tops_df, subtrees_df in zip(self.tops, self.subtrees):
            bundles = [
                TreeBundle(
                    top.split, top.mtry, range(top.trees), Nodes.unpack(top.nodes)
                )
                for top in sorted(tops_df.collect())
            ]
            for batch in plan_loads(bundles, split_sizes, num_cores):
                batch_df = subtrees_df.filter(
                    col("bundle").between(batch.start, batch.stop - 1)
                )
                yield bundles[batch], batch_df.withColumn(
                    "bundle", col("bundle") - batch.start
                )

    def _votes(
        self,
        blocks_df: DataFrame,
        max_split_rows: int,
        aggregator: _VoteAggregator,
        bundles: list[TreeBundle],
        subtrees_df: DataFrame,
    ) -> DataFrame:
        """A subtree that very many rows reach is copied to as many ``shards`` as they need."""
        spark = blocks_df.sparkSession
        task_rows = self.candidates[0].task_rows
        routed_df, key_cols = route_to_anchors(blocks_df, bundles), ["bundle", "anchor"]
        num_tasks = count_subtree_tasks(bundles, spark.sparkContext.defaultParallelism)
        if max_split_rows > task_rows:
            shard_counts_df = routed_df.groupBy(*key_cols).agg(
                ceil(F.sum("n") / task_rows).alias("shards")
            )
            hot_keys = shard_counts_df.filter("shards > 1").collect()
            hot_keys_df = broadcast(
                create_small_df(spark, hot_keys, shard_counts_df.schema.toDDL())
            )
            routed_df, subtrees_df = (
                df.join(hot_keys_df, key_cols, "left").withColumn(
                    "shard", expr(shard_expr)
                )
                for df, shard_expr in (
                    (routed_df, "pmod(xxhash64(rows), coalesce(shards, 1))"),
                    (subtrees_df, "explode(sequence(0, coalesce(shards, 1) - 1))"),
                )
            )
            routed_df, subtrees_df = routed_df.drop("shards"), subtrees_df.drop(
                "shards"
            )
            key_cols, num_tasks = [*key_cols, "shard"], num_tasks + sum(
                row.shards for row in hot_keys
            ) // 8
        grouped_rows, grouped_subtrees = (
            df.repartition(num_tasks, *key_cols).groupBy(*key_cols)
            for df in (routed_df, subtrees_df)
        )
        return grouped_rows.cogroup(grouped_subtrees).applyInArrow(
            lambda row_blocks, subtrees: aggregator.cast(row_blocks, subtrees),
            _VOTES_SCHEMA,
        )


def _aggregate_votes(
    vote_batches: Iterator[tuple[list[TreeBundle], DataFrame]],
    aggregator: _VoteAggregator,
) -> DataFrame:
    """Combine the votes of all batches, aggregating each batch before computing the next.

    A batch carries forward only the totals of its own forests, one per split and ``mtry``. Totals
    of completed forests stay in their checkpoints until the final aggregation.
    """
    (prev_bundles, votes_df), completed_dfs = next(vote_batches), []
    for bundles, batch_df in vote_batches:
        buckets = votes_df.groupBy("split", "box", "mtry")
        totals_df = checkpoint_with_shuffle_cleanup(
            buckets.applyInArrow(
                lambda bucket: aggregator.add_up(bucket), _VOTES_SCHEMA
            )
        )
        prev_forests, forests = (
            {(b.split, b.mtry) for b in batch} for batch in (prev_bundles, bundles)
        )
        if prev_forests - forests:
            completed_dfs.append(
                _filter_votes_by_forest(totals_df, prev_forests - forests)
            )
        votes_df = (
            _filter_votes_by_forest(totals_df, prev_forests & forests).union(batch_df)
            if prev_forests & forests
            else batch_df
        )
        prev_bundles = bundles
    return reduce(DataFrame.union, completed_dfs, votes_df)


def _filter_votes_by_forest(
    votes_df: DataFrame, forests: set[tuple[int, int]]
) -> DataFrame:
    predicates = [
        f"split = {split} AND mtry = {mtry}" for split, mtry in sorted(forests)
    ]
    return votes_df.filter(" OR ".join(predicates))


@dataclass(frozen=True)
class _VoteAggregator:
    """Computes and sums votes in tasks. Each row's votes all go to one of ``boxes`` buckets."""

    candidates: list[Forest]
    boxes: int

    @property
    def min_ns(self) -> list[int]:
        return sorted({candidate.min_n for candidate in self.candidates})

    def cast(self, row_blocks: pa.Table, subtrees: pa.Table) -> pa.Table:
        """Sum the votes of the cogrouped subtrees for each row and ``min_n``."""
        if not len(row_blocks):
            return pa.table({})
        rows = unpack_rows(row_blocks)
        bins, votes = np.ascontiguousarray(rows["bins"]), np.zeros(
            (len(self.min_ns), len(rows))
        )
        for num_trees, packed in zip(
            subtrees["trees"].to_pylist(), subtrees["nodes"].to_pylist()
        ):
            nodes = Nodes.unpack(packed)
            routes, node_votes = nodes.routes, np.rint(
                nodes.granted / nodes.size * _VOTE_UNITS
            )
            votes_by_min_n = np.array(
                [
                    node_votes[_pruned_leaf_indices(routes, min_n)]
                    for min_n in self.min_ns
                ]
            )
            for roots in batched(range(num_trees), math.ceil(BLOCK_ROWS / len(rows))):
                leaves = routes.route(
                    bins, np.repeat(roots, len(rows)).reshape(-1, len(rows))
                )
                votes += votes_by_min_n.take(leaves, axis=1).sum(axis=1)
        bucket_ids, row_indices = zip(*group_indices_by_key(rows["tag"] % self.boxes))
        return pa.table(
            {
                "split": pa.repeat(subtrees["split"][0], len(bucket_ids)),
                "box": pa.array(bucket_ids, pa.int32()),
                "mtry": pa.repeat(subtrees["mtry"][0], len(bucket_ids)),
                "rows": [rows["tag"][idx].tobytes() for idx in row_indices],
                "votes": [votes[:, idx].tobytes() for idx in row_indices],
            }
        )

    def add_up(self, bucket: pa.Table) -> pa.Table:
        """Merge one forest's votes in a bucket into a single partial aggregate record."""
        row_ids, totals = self._totals(bucket)
        (votes,) = totals.values()
        group_key = {name: bucket[name][:1] for name in ("split", "box", "mtry")}
        return pa.table(
            {**group_key, "rows": [row_ids.tobytes()], "votes": [votes.tobytes()]}
        )

    def tally(self, bucket: pa.Table) -> pa.Table:
        """Compute the final scores of a bucket's rows from all their votes."""
        row_ids, totals = self._totals(bucket)
        scores = [
            totals[c.mtry][self.min_ns.index(c.min_n)] / (c.trees * _VOTE_UNITS)
            for c in self.candidates
        ]
        return pa.table(
            {"_row": row_ids, "scores": from_matrix(np.column_stack(scores))}
        )

    def _totals(self, bucket: pa.Table) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        id_arrays = [
            np.frombuffer(packed.as_buffer(), np.int64) for packed in bucket["rows"]
        ]
        row_ids = np.unique(np.concatenate(id_arrays))
        mtrys = bucket["mtry"].to_pylist()
        totals = {
            mtry: np.zeros((len(self.min_ns), len(row_ids))) for mtry in set(mtrys)
        }
        for mtry, ids, packed in zip(mtrys, id_arrays, bucket["votes"]):
            votes = np.frombuffer(packed.as_buffer()).reshape(-1, len(ids))
            totals[mtry][:, row_ids.searchsorted(ids)] += votes
        return row_ids, totals


def _pruned_leaf_indices(trees: SplitTree, min_n: int) -> np.ndarray:
    """Map each node to its highest ancestor with fewer than ``min_n`` rows, or else to itself."""
    leaf_idx = np.arange(len(trees.left))
    pruned_idx = np.flatnonzero(~trees.is_leaf & (trees.size < min_n))
    leaf_idx[trees.left[pruned_idx]] = leaf_idx[trees.left[pruned_idx] + 1] = pruned_idx
    for _ in range(min_n.bit_length()):
        leaf_idx = leaf_idx[leaf_idx]
    return leaf_idx


def _part_to_node_batch(part: dict, bins: Bins) -> pa.RecordBatch:
    """Unpack a top or subtree record into node rows.

    Nodes in a top are numbered from 1. Nodes below an anchor store it in their id's upper 32 bits.
    """
    nodes = Nodes.unpack(part["nodes"])
    routes, num_nodes = nodes.routes, len(nodes.size)
    tree_idx = _pruned_leaf_indices(routes, int(nodes.size.max()) + 1)
    node_ids = np.empty(num_nodes, np.int64)
    for _, node_idx in group_indices_by_key(tree_idx):
        node_ids[node_idx] = np.arange(1, len(node_idx) + 1) + (
            max(part["anchor"], 0) << 32
        )
    if part["anchor"] != TOP_ANCHOR:
        node_ids[: part["trees"]] = part["anchor"] + 1
    bin_edges = bins.cuts[part["split"]]
    edge_idx = np.cumsum([0, *map(len, bin_edges)])[routes.feature] + nodes.cut
    branch_cols = {
        "feature": routes.feature,
        "threshold": np.concatenate(bin_edges).take(edge_idx, mode="clip"),
        "left_node": node_ids[routes.left],
        "right_node": node_ids.take(routes.left + 1, mode="clip"),
    }
    batch = pa.record_batch(
        {
            **{name: pa.repeat(part[name], num_nodes) for name in ("split", "mtry")},
            "tree": part["first_tree"] + tree_idx + 1,
            "node": node_ids,
            **{
                name: pa.array(values, mask=routes.is_leaf)
                for name, values in branch_cols.items()
            },
            "n": nodes.size.astype(np.int64),
            "granted": nodes.granted.astype(np.int64),
        }
    )
    return batch.filter(~routes.is_leaf) if part["anchor"] == TOP_ANCHOR else batch
