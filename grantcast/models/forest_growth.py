"""Grow independent trees level by level from histograms, on datasets of any size.

Every node is split by the same rule, using the histograms of all its bootstrap rows. While a node
has more rows than fit in a task, the rows are not shuffled and Spark aggregates their histograms,
one pass per level. The rows of a smaller node are shuffled to a single task, which grows the rest
of the subtree locally (Panda et al. 2009). The switchover point does not affect the trees.

Trees are stored as *parts*: each tree's *top*, plus a subtree for each leaf (*anchor*) of the top.
Only tops are broadcast, and trees are trained in *waves* to bound the broadcast size. Each top
needs its own copy of the rows, so a wave's subtrees are trained in *loads* with a bounded row
count. Each load releases its shuffle files before the next one starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from grantcast.functions.arrow import (
    enable_allocator_reuse,
    group_indices_by_key,
    split_batch,
)
from grantcast.functions.state import create_small_df
from grantcast.models import gini
from grantcast.models.gini import Histogram, Nodes, Splits
from grantcast.operators.binning import BIN_BITS, unpack_rows
from grantcast.operators.split_tree import SplitTree
from grantcast.storage import (
    checkpoint,
    checkpoint_with_shuffle_cleanup,
    with_shuffle_cleanup,
)

TREE_PARTS_SCHEMA = (
    "bundle bigint, anchor bigint, split bigint, mtry bigint, first_tree bigint, trees bigint, "
    "nodes binary"
)
TOP_ANCHOR = -1

# Subtree limit per wave. A wave's tops contain a few times this many nodes.
WAVE_SUBTREES = 200_000
# Replicated rows shuffled per load, per cluster core.
LOAD_ROWS_PER_CORE = 4_000_000
_LOADS_PER_WAVE = 8

# Work budgets in rows * trees: per subtree task, and per in-memory batch within a task.
_BUNDLE_WORK = 8_000_000
_BATCH_WORK = 200_000
_TOP_NODES_PER_TASK = 8
_BLOCKS_PER_BATCH = 4
# One histogram slot per (bin, label) pair.
_HISTOGRAM_SLOTS = 2 << BIN_BITS


@dataclass
class TreeBundle:
    """Trees with the same split, ``mtry`` and top. Multiple trees only share a root-only top."""

    split: int
    mtry: int
    trees: range
    top: Nodes


def plan_waves(
    sizes: Mapping[int, int],
    mtry_values: Sequence[int],
    trees: int,
    task_rows: int,
    cores: int,
) -> Iterator[list[TreeBundle]]:
    """Group trees into enough bundles to use all cores, and yield the bundles in waves."""
    max_trees = math.ceil(trees / math.ceil(cores / len(sizes)))
    wave, num_subtrees, num_rows = [], 0, 0
    for mtry, (split, size) in product(
        sorted(mtry_values, reverse=True), sizes.items()
    ):
        bundle_size = (
            1 if size > task_rows else min(max_trees, math.ceil(_BUNDLE_WORK / size))
        )
        for start in range(0, trees, bundle_size):
            if (
                num_subtrees >= WAVE_SUBTREES
                or num_rows >= _LOADS_PER_WAVE * LOAD_ROWS_PER_CORE * cores
            ):
                yield wave
                wave, num_subtrees, num_rows = [], 0, 0
            tree_ids = range(start, min(start + bundle_size, trees))
            wave.append(TreeBundle(split, mtry, tree_ids, Nodes.leaves([size], [1])))
            num_subtrees += math.ceil(size / task_rows)
            num_rows += size
    yield wave


def plan_loads(
    bundles: Sequence[TreeBundle], sizes: Mapping[int, int], cores: int
) -> list[slice]:
    """Slice bundles evenly into loads. ``sizes`` maps each split to the rows sent per bundle."""
    num_rows = sum(sizes.get(bundle.split, 0) for bundle in bundles)
    num_loads = min(len(bundles), 1 + num_rows // (LOAD_ROWS_PER_CORE * cores))
    return [
        slice(*bounds)
        for bounds in pairwise(
            len(bundles) * i // num_loads for i in range(num_loads + 1)
        )
    ]


def route_to_anchors(
    blocks: DataFrame,
    bundles: Sequence[TreeBundle],
    row_filter: Callable[[TreeBundle, int, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Partition each block's rows by the anchor they reach, once per bundle of the same split."""
    bundles_bc = blocks.sparkSession.sparkContext.broadcast(_serialize_bundles(bundles))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_allocator_reuse()
        for bundle_id, bundle, rows, tags, columns in _iter_bundle_blocks(
            batches, bundles_bc.value
        ):
            metadata = {"bundle": bundle_id, "width": len(columns)}
            records = []
            for anchor, mask, row_indices in _iter_leaf_masks(
                bundle.top.routes, columns
            ):
                idx = row_indices.compress(mask)
                if row_filter:
                    idx = idx.compress(row_filter(bundle, anchor, tags.take(idx)))
                if len(idx):
                    record = {
                        "anchor": anchor,
                        "n": len(idx),
                        "rows": rows.take(idx).tobytes(),
                    }
                    records.append(metadata | record)
            if records:
                yield pa.RecordBatch.from_pylist(records)

    schema = "bundle bigint, width bigint, anchor bigint, n bigint, rows binary"
    return _filter_blocks_for_bundles(blocks, bundles).mapInArrow(route_batches, schema)


def count_subtree_tasks(bundles: Sequence[TreeBundle], cores: int) -> int:
    """Return the number of tasks to use for a load's subtrees."""
    num_nodes = sum(len(bundle.top.size) for bundle in bundles)
    return max(2, cores * math.ceil(num_nodes / (cores * _TOP_NODES_PER_TASK)))


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees on row blocks. Each row's tag is random, with the label in its lowest bit."""

    widths: Mapping[int, int]
    min_n: int
    task_rows: int
    seed: int

    def grow(
        self, blocks: DataFrame, sizes: Mapping[int, int], bundles: list[TreeBundle]
    ) -> list[tuple[DataFrame, DataFrame]]:
        """Grow one wave and return the checkpointed tops and subtrees of each load."""
        keys = self._grow_tops(blocks, bundles)
        loads = plan_loads(
            bundles, sizes, blocks.sparkSession.sparkContext.defaultParallelism
        )
        return [self._grow_load(blocks, bundles[load], keys[load]) for load in loads]

    def _grow_load(
        self, blocks: DataFrame, bundles: list[TreeBundle], keys: list[np.ndarray]
    ) -> tuple[DataFrame, DataFrame]:
        spark, driver_parts = blocks.sparkSession, []
        for bundle_id, bundle in enumerate(bundles):
            top, metadata = bundle.top, (
                bundle.split,
                bundle.mtry,
                bundle.trees[0],
                len(bundle.trees),
            )
            driver_parts.append((bundle_id, TOP_ANCHOR, *metadata, top.pack()))
            for anchor in np.flatnonzero(top.routes.is_leaf & ~self._goes_to_task(top)):
                leaf = Nodes.leaves(top.size[[anchor]], top.granted[[anchor]])
                driver_parts.append((bundle_id, anchor, *metadata, leaf.pack()))
        driver_parts = checkpoint(
            create_small_df(spark, driver_parts, TREE_PARTS_SCHEMA)
        )
        bundles_bc = spark.sparkContext.broadcast(
            [(b.split, b.mtry, b.trees) for b in bundles]
        )
        keys_bc = spark.sparkContext.broadcast(keys)

        def grow_subtrees(group: pa.Table) -> pa.Table:
            enable_allocator_reuse()
            bundle_id, anchor = (
                group[name][0].as_py() for name in ("bundle", "anchor")
            )
            (split, mtry, trees), rows = bundles_bc.value[bundle_id], unpack_rows(group)
            metadata = {
                "bundle": bundle_id,
                "anchor": anchor,
                "split": split,
                "mtry": mtry,
            }
            step = math.ceil(_BATCH_WORK / len(rows))
            parts = []
            for batch in (
                trees[start : start + step] for start in range(0, len(trees), step)
            ):
                root_keys = self._root_keys(batch)
                weights = gini.bootstrap_weights(rows["tag"], root_keys)
                root_keys = keys_bc.value[bundle_id][[anchor]] if anchor else root_keys
                nodes = self._grow_in_task(rows, weights, root_keys, mtry).pack()
                parts.append(
                    {
                        **metadata,
                        "first_tree": batch[0],
                        "trees": len(batch),
                        "nodes": nodes,
                    }
                )
            return pa.Table.from_pylist(parts)

        node_offsets = lit([0, *accumulate(len(bundle.top.size) for bundle in bundles)])
        subtrees = (
            route_to_anchors(blocks, bundles, self._needed_below)
            .withColumn(
                "task", (node_offsets[col("bundle")] + col("anchor")).cast("int")
            )
            .repartitionById(
                count_subtree_tasks(bundles, spark.sparkContext.defaultParallelism),
                "task",
            )
            .groupBy("task", "bundle")
            .applyInArrow(grow_subtrees, TREE_PARTS_SCHEMA)
        )
        is_top = col("anchor") == TOP_ANCHOR
        subtrees = checkpoint_with_shuffle_cleanup(subtrees)
        return driver_parts.filter(is_top), subtrees.union(driver_parts.filter(~is_top))

    def _grow_tops(
        self, blocks: DataFrame, bundles: list[TreeBundle]
    ) -> list[np.ndarray]:
        """Split all nodes that are too large for one task and return each top's node keys."""
        keys = [self._root_keys(bundle.trees[:1]) for bundle in bundles]
        oversized = (
            i for i, bundle in enumerate(bundles) if bundle.top.size[0] > self.task_rows
        )
        frontier = {bundle_id: np.zeros(1, np.int64) for bundle_id in oversized}
        while frontier:
            sampled_features = {}
            for bundle_id, nodes in frontier.items():
                width = self.widths[bundles[bundle_id].split]
                mtry = bundles[bundle_id].mtry
                sampled_features[bundle_id] = gini.sample_features(
                    keys[bundle_id][nodes], width, mtry
                )
            for bundle_id, splits in self._split_level(
                blocks, bundles, frontier, sampled_features
            ):
                top = bundles[bundle_id].top
                nodes = frontier.pop(bundle_id)
                children = top.branch(nodes, sampled_features[bundle_id], splits)
                bundles[bundle_id].top = Nodes.joined([top, children])
                parent_keys = keys[bundle_id][nodes[splits.slot >= 0]]
                keys[bundle_id] = np.append(
                    keys[bundle_id], gini.child_keys(parent_keys)
                )
                if len(
                    oversized := np.flatnonzero(children.may_split(self.task_rows + 1))
                ):
                    frontier[bundle_id] = len(top.size) + oversized
        return keys

    def _split_level(
        self,
        blocks: DataFrame,
        bundles: list[TreeBundle],
        frontier: dict[int, np.ndarray],
        sampled_features: dict[int, np.ndarray],
    ) -> list[tuple[int, Splits]]:
        """Aggregate the frontier nodes' histograms in one pass and select their best splits."""
        active = {
            bundle_id: serialized
            for bundle_id, serialized in _serialize_bundles(bundles).items()
            if bundle_id in frontier
        }
        level_bc = blocks.sparkSession.sparkContext.broadcast(
            (active, frontier, sampled_features)
        )

        def build_partial_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            enable_allocator_reuse()
            tops, nodes, features = level_bc.value
            for bundle_id, bundle, _, tags, columns in _iter_bundle_blocks(
                batches, tops
            ):
                node_positions = {node: i for i, node in enumerate(nodes[bundle_id])}
                root_key = self._root_keys(bundle.trees)
                records = []
                for leaf, mask, row_indices in _iter_leaf_masks(
                    bundle.top.routes, columns
                ):
                    if (node := node_positions.get(leaf)) is not None:
                        idx, node_features = (
                            row_indices.compress(mask),
                            features[bundle_id][:, node],
                        )
                        counts = _pack_histograms(
                            [columns[f].take(idx) for f in node_features],
                            tags[idx],
                            root_key,
                        )
                        records.append(
                            {"bundle": bundle_id, "node": node, "counts": counts}
                        )
                if records:
                    yield pa.RecordBatch.from_pylist(records)

        def select_best_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(max_features * _HISTOGRAM_SLOTS, np.int64)
            for batch in batches:
                for packed in batch["counts"]:
                    deltas, counts = np.frombuffer(
                        packed.as_buffer(), np.uint32
                    ).reshape(2, -1)
                    totals[deltas.cumsum()] += counts
            splits = gini.best_splits(
                Histogram(
                    bins, counts[bins].sum(axis=1).cumsum(), counts[bins, 1].cumsum()
                )
                for counts in totals.reshape(max_features, -1, 2)
                if len(bins := np.flatnonzero(counts.any(axis=1)))
            )
            group_key = {name: batch[name][:1] for name in ("bundle", "node")}
            yield pa.record_batch(group_key | splits._asdict())

        max_features = max(map(len, sampled_features.values()))
        best_splits = (
            _filter_blocks_for_bundles(
                blocks, [bundles[bundle_id] for bundle_id in frontier]
            )
            .mapInArrow(
                build_partial_histograms, "bundle bigint, node bigint, counts binary"
            )
            .groupBy("bundle", "node")
            .applyInArrow(
                select_best_split, _bigint_schema(["bundle", "node", *Splits._fields])
            )
        )
        best_splits = with_shuffle_cleanup(best_splits).toArrow().sort_by("node")
        level_bc.destroy()
        columns = [best_splits[name].to_numpy() for name in Splits._fields]
        by_bundle = group_indices_by_key(best_splits["bundle"].to_numpy())
        return [
            (bundle_id, Splits(*(values[idx] for values in columns)))
            for bundle_id, idx in by_bundle
        ]

    def _grow_in_task(
        self, rows: np.ndarray, weights: np.ndarray, keys: np.ndarray, mtry: int
    ) -> Nodes:
        """Grow one tree per row of ``weights``, level by level, from in-memory rows."""
        # A bootstrap sample of a tiny table can be empty; fall back to using every row once.
        weights[~weights.any(axis=1)] = 1
        bins = rows["bins"].ravel()
        width = rows["bins"].shape[1]
        nodes, idx = np.divmod(np.flatnonzero(weights > 0), len(rows))
        offsets, weighted_labels = idx * width, _pack_weighted_labels(
            rows["tag"][idx], weights[nodes, idx]
        )
        levels = [Nodes.leaves(weights.sum(axis=1), weights @ (rows["tag"] & 1))]
        while len(frontier := np.flatnonzero(levels[-1].may_split(self.min_n))):
            level = levels[-1]
            node_positions = np.full(len(level.size) + 1, -1)
            node_positions[frontier] = np.arange(len(frontier))
            nodes = node_positions.take(nodes)
            idx = np.flatnonzero(nodes >= 0)
            nodes, offsets, weighted_labels = (
                arr.take(idx, mode="wrap") for arr in (nodes, offsets, weighted_labels)
            )

            sampled_features = gini.sample_features(keys[frontier], width, mtry)
            splits = gini.best_splits(
                gini.build_histograms(
                    bins, offsets, nodes, weighted_labels, sampled_features
                )
            )
            levels.append(level.branch(frontier, sampled_features, splits))

            is_split = splits.slot >= 0
            keys = gini.child_keys(keys[frontier[is_split]])
            values = gini.lookup_bins(
                bins, offsets, nodes, level.feature[frontier].clip(0).astype(int)
            )
            left = np.where(is_split, 2 * np.cumsum(is_split) - 2, -1)
            nodes = left.take(nodes) + (values > level.cut[frontier].take(nodes))
        return Nodes.joined(levels)

    def _needed_below(
        self, bundle: TreeBundle, anchor: int, tags: np.ndarray
    ) -> np.ndarray:
        mask = np.full(len(tags), self._goes_to_task(bundle.top)[anchor])
        if len(bundle.trees) == 1:
            mask &= gini.bootstrap_weights(tags, self._root_keys(bundle.trees))[0] > 0
        return mask

    def _goes_to_task(self, top: Nodes) -> np.ndarray:
        return top.may_split(1) & (top.size <= self.task_rows)

    def _root_keys(self, trees: range) -> np.ndarray:
        return gini.hash_uint64(self._seed_key + np.array(trees, np.uint64))

    @cached_property
    def _seed_key(self) -> np.ndarray:
        return np.random.SeedSequence(self.seed).generate_state(1, np.uint64)


def _filter_blocks_for_bundles(
    blocks: DataFrame, bundles: Sequence[TreeBundle]
) -> DataFrame:
    return blocks.filter(
        col("split").isin(sorted({bundle.split for bundle in bundles}))
    )


def _serialize_bundles(bundles: Sequence[TreeBundle]) -> dict[int, tuple]:
    """Convert bundles to tuples keyed by ID, which executors can unpickle without this package."""
    return {i: (b.split, b.mtry, b.trees, tuple(b.top)) for i, b in enumerate(bundles)}


def _iter_bundle_blocks(
    batches: Iterator[pa.RecordBatch], serialized_bundles: dict[int, tuple]
) -> Iterator[tuple]:
    """Yield (ID, bundle, rows, tags, bin columns) per bundle and chunk of its split's blocks."""
    for block_split, blocks in (
        pair for batch in batches for pair in split_batch(batch, "split")
    ):
        for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
            rows = unpack_rows(blocks.slice(start, _BLOCKS_PER_BATCH))
            tags = rows["tag"].copy()
            columns = rows["bins"].T.copy()
            for bundle_id, (split, mtry, trees, top) in serialized_bundles.items():
                if split == block_split:
                    yield bundle_id, TreeBundle(
                        split, mtry, trees, Nodes(*top)
                    ), rows, tags, columns


def _iter_leaf_masks(top: SplitTree, columns: np.ndarray) -> Iterator[tuple]:
    """Yield (leaf, mask, row indices) per non-empty leaf. The mask selects the leaf's indices.

    Comparing a whole column is much faster than gathering a node's rows, unless the mask is sparse.
    """
    stack = [(0, np.ones(columns.shape[1], bool), np.arange(columns.shape[1]), columns)]
    while stack:
        node, mask, row_indices, columns = stack.pop()
        if not (count := np.count_nonzero(mask)):
            continue
        if (left := int(top.left[node])) == node:
            yield node, mask, row_indices
            continue
        if 32 * count < len(mask):
            mask, row_indices, columns = (
                arr.compress(mask, -1) for arr in (mask, row_indices, columns)
            )
        right_mask = mask & (columns[top.feature[node]] > top.threshold[node])
        stack += [
            (left, mask ^ right_mask, row_indices, columns),
            (left + 1, right_mask, row_indices, columns),
        ]


def _pack_histograms(
    columns: list[np.ndarray], tags: np.ndarray, root_key: np.ndarray
) -> bytes:
    """Pack a node's concatenated histograms as delta-encoded non-zero indices, then counts."""
    weights = gini.bootstrap_weights(tags, root_key)[0].astype(float)
    labels = (tags & 1).astype(np.uint16)
    counts = np.concatenate(
        [np.bincount(2 * bins + labels, weights, _HISTOGRAM_SLOTS) for bins in columns]
    )
    nonzero = np.flatnonzero(counts)
    return np.array([np.diff(nonzero, prepend=0), counts[nonzero]], np.uint32).tobytes()


def _pack_weighted_labels(tags: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights << 1 | (tags & 1).astype(np.uint8)


def _bigint_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)
