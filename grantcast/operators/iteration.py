"""Iterative model fitting from additive statistics, such as gradients and Hessians.

A fit has two parts. The *statistic* maps a block of rows and a query to a bounded-size partial
aggregate that can be summed across blocks. The *solver* is a generator that yields queries,
receives the totals, and returns the solution. All solvers advance in lockstep, so one pass over
the data covers every fold and grid search candidate instead of requiring one pass per fit.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
from collections import defaultdict
from collections.abc import (
    Callable,
    Generator,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from functools import partial
from itertools import chain, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, spark_partition_id

from grantcast.conventions import FULL_SPLIT
from grantcast.functions.arrow import split_batch, to_matrix
from grantcast.functions.state import create_small_df
from grantcast.operators.parcels import PackedBatches
from grantcast.operators.partitioning import task_count
from grantcast.operators.unbaked import FeatureRows
from grantcast.session import SMALL_BATCH_SETTING, held_setting
from grantcast.storage import checkpoint

Statistic = Callable[[np.ndarray, Any], Any]
Solver = Generator[Any, Any, Any]
Add = Callable[[Any, Any], Any]

PARTIAL_SCHEMA = "slot bigint, partial binary"
_BLOCK_SCHEMA = "split bigint, width bigint, block binary"

# Rows per cached block: large enough to amortise Python overhead, small enough for the CPU cache.
BLOCK_ROWS = 8192
# Maximum number of partitions whose partial aggregates are merged by one task or the driver.
FAN_IN = 64
# Maximum row count for a group to be solved within a single task.
TASK_ROWS = 250_000
# Maximum number of large groups solved concurrently.
GROUPS_PER_WAVE = 10_000


class SplitRows(NamedTuple):
    """Rows used only by their own ``split``, with their count and block conversion function."""

    rows: DataFrame
    size: int
    to_block: Callable[[int, pa.RecordBatch], np.ndarray]


def run_solvers(
    rows: DataFrame | PackedBatches,
    size: int,
    to_block: Callable[[int, pa.RecordBatch], np.ndarray],
    statistic: Statistic,
    solvers: Mapping[tuple[int, Hashable], Solver],
    add: Add = operator.add,
    view: Callable[[int, np.ndarray], np.ndarray] | None = None,
    extra_rows: SplitRows | None = None,
) -> dict[tuple[int, Hashable], Any]:
    """Run all solvers to completion and return their solutions under the same keys.

    Each solver is keyed by its training ``split`` and an arbitrary tag. ``size`` is the input row
    count, and ``to_block`` converts a batch from a single split into a matrix. Blocks are cached on
    the executor that builds them, are never shuffled, and are recomputed after executor loss.

    If ``view`` is given, blocks are shared across splits: ``view(split, block)`` derives a split's
    matrix during the pass, so rows are cached once regardless of the number of splits.
    ``extra_rows`` are appended to their own split and bypass the view.

    Identical queries for the same split in a pass share one total, which solvers must not mutate.
    """
    packed_df, num_partitions = _as_blocks(
        rows, size, to_block, shared=view is not None
    )
    if extra_rows:
        extra_df, extra_partitions = _as_blocks(*extra_rows, shared=False)
        packed_df = packed_df.union(extra_df)
        num_partitions = num_partitions + extra_partitions
    blocks_df = packed_df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        solutions = {}
        queries = {key: next(solver) for key, solver in solvers.items()}
        while queries:
            unique_queries, slots = _deduplicate_queries(queries)
            map_fn = _measure(statistic, unique_queries, add, view)
            with held_setting(rows.sparkSession, *SMALL_BATCH_SETTING):
                totals = reduce_partials(
                    blocks_df.mapInArrow(map_fn, PARTIAL_SCHEMA), num_partitions, add
                )
            for key, slot in slots.items():
                try:
                    queries[key] = solvers[key].send(totals[slot])
                except StopIteration as stop:
                    solutions[key] = stop.value
                    del queries[key]
        return solutions
    finally:
        blocks_df.unpersist()


def solve_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    statistic: Statistic,
    solver_factory: Callable[[], Solver],
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Fit one model per group of ``values`` and return the keys with a ``solution`` array.

    Supports any number and size of groups. Groups with up to ``task_rows`` rows are each solved
    within a single task; larger groups stay partitioned and are solved with distributed passes.
    """
    rows = checkpoint(rows.select(*keys, "values"))
    spark = rows.sparkSession
    key_schema = rows.select(*keys).schema.toNullable().toDDL()
    result_schema = f"{key_schema}, solution array<double>"

    def solve_in_task(group: pa.Table) -> pa.Table:
        solution = solve_on_block(
            to_matrix(group["values"]), statistic, solver_factory()
        )
        return (
            group.select(keys)
            .slice(0, 1)
            .append_column("solution", pa.array([solution]))
        )

    large_groups = (
        rows.groupBy(*keys).count().filter(f"count > {task_rows}").toLocalIterator()
    )
    small_groups_df, solution_dfs = rows, []
    while chunk := list(islice(large_groups, GROUPS_PER_WAVE)):
        solvers = {
            (group_id, group[:-1]): solver_factory()
            for group_id, group in enumerate(chunk)
        }
        indexed_keys = [(*key, group_id) for group_id, key in solvers]
        group_ids_df = broadcast(
            create_small_df(spark, indexed_keys, f"{key_schema}, split int")
        )
        solutions = run_solvers(
            rows.join(group_ids_df, list(keys)),
            sum(group["count"] for group in chunk),
            lambda _, batch: to_matrix(batch["values"]),
            statistic,
            solvers,
        )
        solution_rows = [(*key, solution) for (_, key), solution in solutions.items()]
        solution_dfs.append(create_small_df(spark, solution_rows, result_schema))
        small_groups_df = small_groups_df.join(group_ids_df, list(keys), "left_anti")
    result_df = small_groups_df.groupBy(*keys).applyInArrow(
        solve_in_task, result_schema
    )
    for solution_df in solution_dfs:
        result_df = result_df.unionByName(solution_df)
    return result_df


def solve_on_block(block: np.ndarray, statistic: Statistic, solver: Solver) -> Any:
    """Run a solver locally on a block that is small enough to fit in memory."""
    try:
        query = next(solver)
        while True:
            query = solver.send(statistic(block, query))
    except StopIteration as stop:
        return stop.value


def emit_partials(
    results: Iterable[tuple[int, Any]], add: Add = operator.add
) -> Iterator[pa.RecordBatch]:
    """Combine a task's results by slot and yield the partial aggregates in ``PARTIAL_SCHEMA``."""
    if not gc.get_freeze_count():
        # Python workers run garbage collection after every task. Excluding loaded modules from it
        # saves more time than a pass over a small block takes.
        gc.freeze()
    if totals := _sum_by_slot(results, add):
        payloads = [pickle.dumps(total) for total in totals.values()]
        yield pa.record_batch({"slot": list(totals), "partial": payloads})


def reduce_partials(
    partials_df: DataFrame, num_partitions: int, add: Add = operator.add
) -> dict[int, Any]:
    """Merge partial aggregates by slot, using a tree reduction above ``FAN_IN`` partitions."""

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return emit_partials(
            ((slot, pickle.loads(payload)) for slot, payload in rows), add
        )

    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        # Partition by source partition ID so a retried task's output goes to the same reducer.
        shuffled_df = partials_df.withColumn(
            "task", spark_partition_id()
        ).repartitionById(num_partitions, "task")
        partials_df = shuffled_df.drop("task").mapInArrow(
            merge_partials, PARTIAL_SCHEMA
        )
    return _sum_by_slot(
        ((slot, pickle.loads(payload)) for slot, payload in partials_df.collect()), add
    )


def aggregate_batches(
    rows: FeatureRows,
    batch_fn: Callable[[pa.RecordBatch], Iterable[tuple[int, Any]]],
    add: Add = operator.add,
) -> dict[int, Any]:
    """Apply ``batch_fn`` to every batch and aggregate the results by slot in a single pass."""
    partials_df = rows.mapInArrow(
        lambda batches: emit_partials(chain.from_iterable(map(batch_fn, batches)), add),
        PARTIAL_SCHEMA,
    )
    return reduce_partials(partials_df, partials_df.rdd.getNumPartitions(), add)


def _deduplicate_queries(
    queries: Mapping[tuple, Any],
) -> tuple[list[tuple[int, Any]], dict]:
    """Return the distinct (split, query) pairs and each solver's index into that list."""
    unique_queries, slot_by_query, slots = [], {}, {}
    for key, query in queries.items():
        slots[key] = slot_by_query.setdefault(
            (key[0], pickle.dumps(query)), len(unique_queries)
        )
        if slots[key] == len(unique_queries):
            unique_queries.append((key[0], query))
    return unique_queries, slots


def _sum_by_slot(results: Iterable[tuple[int, Any]], add: Add) -> dict[int, Any]:
    totals = {}
    for slot, result in results:
        totals[slot] = add(totals[slot], result) if slot in totals else result
    return totals


def _as_blocks(
    rows: DataFrame | PackedBatches, size: int, to_block: Callable, shared: bool
) -> tuple[DataFrame, int]:
    num_partitions = task_count(rows.sparkSession, size)
    packed_df = rows.coalesce(num_partitions).mapInArrow(
        partial(_pack_blocks, to_block, shared), _BLOCK_SCHEMA
    )
    return packed_df.withColumn("shared", lit(shared)), num_partitions


def _pack_blocks(
    to_block: Callable, shared: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise rows into column-major blocks for zero-copy reads in later passes."""

    def serialise_block(split: int, chunks: list[np.ndarray]) -> pa.RecordBatch:
        block = np.concatenate(chunks)
        return pa.record_batch(
            {
                "split": [split],
                "width": [block.shape[1]],
                "block": [block.tobytes(order="F")],
            }
        )

    buffers = defaultdict(list)
    for batch in batches:
        for split, sub_batch in (
            [(FULL_SPLIT, batch)] if shared else split_batch(batch, "split")
        ):
            buffers[split].append(to_block(split, sub_batch))
            if sum(map(len, buffers[split])) >= BLOCK_ROWS:
                yield serialise_block(split, buffers.pop(split))
    for split, chunks in buffers.items():
        yield serialise_block(split, chunks)


def _measure(
    statistic: Statistic,
    queries: list[tuple[int, Any]],
    add: Add,
    view: Callable | None,
) -> Callable:
    queries_by_split = defaultdict(list)
    for slot, (split, query) in enumerate(queries):
        queries_by_split[split].append((slot, query))

    def evaluate_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Any]]:
        for batch in batches:
            for block_split, width, payload, shared in zip(*batch.columns):
                cached_block = (
                    np.frombuffer(payload.as_buffer()).reshape(width.as_py(), -1).T
                )
                for split in (
                    queries_by_split if shared.as_py() else [block_split.as_py()]
                ):
                    block = (
                        view(split, cached_block) if shared.as_py() else cached_block
                    )
                    for slot, query in queries_by_split[split] if len(block) else ():
                        yield slot, statistic(block, query)

    return lambda batches: emit_partials(evaluate_queries(batches), add)
