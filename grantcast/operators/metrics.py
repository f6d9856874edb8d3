"""Classification metrics, computed for any number of groups at once."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    percentile_approx,
    rint,
    spark_partition_id,
)

from grantcast.conventions import DEFAULT_SEED
from grantcast.functions.arrow import split_batch, to_matrix
from grantcast.functions.memory import release_memory_after_task
from grantcast.functions.outcomes import predict_class, is_labelled
from grantcast.operators.partitioning import MAX_TASK_ROWS
from grantcast.operators.unbaked import FeatureRows
from grantcast.storage import checkpoint

# Mean AUCs within this tolerance are treated as tied when selecting the best config.
TIE_TOLERANCE = 1e-9

PROBABILITY_BINS = 2**14

# A sorted run holds the distinct scores of one class in a chunk of rows, ascending, with counts.
_RUN_SCHEMA = (
    "split bigint, position bigint, outcome bigint, scores binary, counts binary"
)
_RUN_ROWS = 30_000
_SAMPLES_PER_RANGE = 2_000
_RANGES_PER_TASK = 4

# Maps a split ID and a feature matrix to a score matrix with one row per point.
Scorer = Callable[[int, np.ndarray], np.ndarray]


def roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute the exact ROC AUC per group, with its ``positives`` and ``negatives`` counts.

    Tied scores count as half. Rows without a label or a score are ignored, and a group missing a
    class gets null. Rows are pre-aggregated by score and the scores are range-partitioned, so
    neither a very large group nor a very frequent score causes task skew.
    """
    partitioned_df = (
        _count_by_score(scored_df, group_cols, col(score_col))
        .repartitionByRange(*group_cols, "_score")
        .withColumn("_range", spark_partition_id())
    )
    range_totals_df = _count_ordered_pairs(
        partitioned_df, [*group_cols, "_range"], "_score"
    )
    return _with_roc_auc(_count_ordered_pairs(range_totals_df, group_cols, "_range"))


def binned_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], prob_col: str
) -> DataFrame:
    """Approximate ``roc_auc`` with a fixed-size histogram. Probabilities within 2^-14 may tie."""
    bins_df = _count_by_score(
        scored_df, group_cols, rint(col(prob_col) * PROBABILITY_BINS)
    )
    return _with_roc_auc(_count_ordered_pairs(bins_df, group_cols, "_score"))


def compute_candidate_aucs(
    scored_rows: FeatureRows,
    max_split_rows: int,
    decimals: int | None = None,
    task_rows: int = MAX_TASK_ROWS,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Compute ``roc_auc`` per ``split`` and ``position`` in the ``scores`` of labelled rows.

    Scores are first rounded to ``decimals`` places, if given, and are shuffled as sorted arrays.
    If a split exceeds ``task_rows`` rows, scores are partitioned into ranges of about that size.
    Only the range boundaries come from a sample; the result is exact.

    With a ``scorer``, the input has ``features`` instead and is scored in the task that sorts it.
    """
    key_cols = ["split", "position"]
    num_ranges = math.ceil(max_split_rows / task_rows)
    sample_step = math.ceil(task_rows / _SAMPLES_PER_RANGE)
    rows = scored_rows if scorer else scored_rows.select("split", "outcome", "scores")
    runs = rows.mapInArrow(
        partial(_build_sorted_runs, scorer, decimals, sample_step),
        f"{_RUN_SCHEMA}, sample array<double>",
    )
    if num_ranges > 1:
        by_range = _range_partition_runs(checkpoint(runs), num_ranges).groupBy(
            "_turn", *key_cols, "_range"
        )
    else:
        by_range = (
            runs.drop("sample")
            .withColumn("_range", expr("0L"))
            .groupBy(*key_cols, "_range")
        )
    counts_schema = "positives bigint, negatives bigint, _pairs double"
    totals_df = by_range.applyInArrow(
        _count_pairs_in_range,
        f"split bigint, position bigint, _range bigint, {counts_schema}",
    )
    if num_ranges > 1:
        totals_df = _count_ordered_pairs(totals_df, key_cols, "_range")
    return _with_roc_auc(totals_df).select(*key_cols, "roc_auc")


def compute_candidate_aucs_from_counts(
    scored_df: DataFrame, decimals: int | None = None
) -> DataFrame:
    """Like ``compute_candidate_aucs``, but counts low-cardinality scores without Python UDFs."""
    exploded_df = scored_df.selectExpr(
        "split", "outcome", "posexplode(scores) AS (position, score)"
    )
    if decimals is not None:
        exploded_df = exploded_df.withColumn(
            "score", rint(col("score") * 10.0**decimals)
        )
    return roc_auc(exploded_df, ["split", "position"], "score").select(
        "split", "position", "roc_auc"
    )


def _build_sorted_runs(
    scorer: Scorer | None,
    decimals: int | None,
    sample_step: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_split_runs(split: int, chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        table, runs = pa.Table.from_batches(chunks), []
        is_positive = table["outcome"].to_numpy() == 1
        score_matrix = (
            scorer(split, to_matrix(table["features"]))
            if scorer
            else to_matrix(table["scores"])
        )
        for position, column in enumerate(score_matrix.T):
            column = column if decimals is None else np.rint(column * 10.0**decimals)
            for outcome, class_mask in enumerate([~is_positive, is_positive]):
                scores, counts = np.unique(column[class_mask], return_counts=True)
                runs.append(
                    {
                        "split": split,
                        "position": position,
                        "outcome": outcome,
                        "scores": scores.tobytes(),
                        "counts": counts.astype(np.uint32).tobytes(),
                        "sample": scores[rng.integers(sample_step) :: sample_step],
                    }
                )
        return pa.RecordBatch.from_pylist(runs)

    release_memory_after_task()
    buffers = defaultdict(list)
    rng = np.random.default_rng(DEFAULT_SEED)
    for split, chunk in (
        pair for batch in batches for pair in split_batch(batch, "split")
    ):
        buffers[split].append(chunk)
        if sum(map(len, buffers[split])) >= _RUN_ROWS:
            yield build_split_runs(split, buffers.pop(split))
    yield from map(build_split_runs, buffers, buffers.values())


def _range_partition_runs(runs: DataFrame, num_ranges: int) -> DataFrame:
    """Slice runs into segments tagged with their ``_range``. Equal scores share a range.

    Ranges are assigned to partitions round-robin via ``_turn``, since hashing would cause skew.
    """
    percentiles = [i / num_ranges for i in range(1, num_ranges)]
    quantiles_df = (
        runs.select("split", "position", explode("sample").alias("score"))
        .groupBy("split", "position")
        .agg(percentile_approx("score", percentiles, 100 * num_ranges))
    )
    bounds = {
        (split, position): quantiles
        for split, position, quantiles in quantiles_df.collect()
    }

    def slice_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (run,) in (
            batch.slice(i, 1).to_pylist()
            for batch in batches
            for i in range(len(batch))
        ):
            scores, counts = np.frombuffer(run["scores"]), np.frombuffer(
                run["counts"], np.uint32
            )
            offsets = scores.searchsorted(
                bounds.get((run["split"], run["position"]), [])
            )
            segments = [
                dict(
                    run,
                    scores=scores[lo:hi].tobytes(),
                    counts=counts[lo:hi].tobytes(),
                    _range=range_id,
                )
                for range_id, (lo, hi) in enumerate(
                    pairwise([0, *offsets, len(scores)])
                )
                if lo < hi
            ]
            if segments:
                yield pa.RecordBatch.from_pylist(segments)

    cores = runs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(cores, math.ceil(len(bounds) * num_ranges / _RANGES_PER_TASK))
    num_positions = 1 + max((position for _, position in bounds), default=0)
    partition_id = expr(
        f"int(pmod((split * {num_positions} + position) * {num_ranges} + _range, {num_tasks}))"
    )
    segments_df = runs.drop("sample").mapInArrow(
        slice_runs, f"{_RUN_SCHEMA}, _range bigint"
    )
    return segments_df.withColumn("_turn", partition_id).repartitionById(
        num_tasks, "_turn"
    )


def _count_pairs_in_range(runs: pa.Table) -> pa.Table:
    """Count rows per class and pairs where the positive scores higher. Ties count as half."""
    release_memory_after_task()

    def iter_class_runs(outcome: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for run_outcome, scores, counts in zip(
            runs["outcome"], runs["scores"], runs["counts"]
        ):
            if run_outcome.as_py() == outcome:
                yield np.frombuffer(scores.as_buffer()), np.frombuffer(
                    counts.as_buffer(), "uint32"
                )

    neg_scores, neg_counts = map(np.concatenate, zip(([], []), *iter_class_runs(0)))
    order = np.argsort(neg_scores, kind="stable")
    neg_scores, neg_cumsum = neg_scores[order], np.append(
        0.0, neg_counts[order].cumsum()
    )
    num_positives, num_pairs = 0, 0.0
    for pos_scores, counts in iter_class_runs(1):
        below, at_or_below = (
            neg_cumsum[neg_scores.searchsorted(pos_scores, side)]
            for side in ("left", "right")
        )
        num_positives += int(counts.sum())
        num_pairs += counts @ (below + at_or_below) / 2
    key = runs.select(["split", "position", "_range"]).slice(0, 1).to_pydict()
    totals = {"positives": [num_positives], "negatives": [int(neg_cumsum[-1])]}
    return pa.table({**key, **totals, "_pairs": [num_pairs]})


def _count_by_score(
    scored_df: DataFrame, group_cols: Sequence[str], score: Column
) -> DataFrame:
    return (
        scored_df.withColumn("_score", score)
        .groupBy(*group_cols, "_score")
        .agg(
            expr("count_if(outcome = 1 AND _score <= double('inf')) AS positives"),
            expr("count_if(outcome = 0 AND _score <= double('inf')) AS negatives"),
        )
        .withColumn("_pairs", expr("positives / 2 * negatives"))
    )


def _count_ordered_pairs(
    counts_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial counts in score order: each row's positives outrank all earlier negatives."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        counts_df.withColumn("_negatives_so_far", F.sum("negatives").over(window))
        .groupBy(*group_cols)
        .agg(
            expr(
                "sum(_pairs + double(positives) * (_negatives_so_far - negatives)) AS _pairs"
            ),
            expr("sum(positives) AS positives"),
            expr("sum(negatives) AS negatives"),
        )
    )


def _with_roc_auc(totals_df: DataFrame) -> DataFrame:
    auc = expr("try_divide(_pairs, double(positives) * negatives)")
    return totals_df.withColumn("roc_auc", auc).drop("_pairs")


def rank_candidates(fold_aucs_df: DataFrame, run_col: str) -> DataFrame:
    """Aggregate each ``config`` of a run across its folds and flag the ``best``.

    The best config has the highest mean per-fold AUC; ties go to the lowest config.
    """
    run_window = f"OVER (PARTITION BY {run_col})"
    return (
        fold_aucs_df.groupBy(run_col, "config")
        .agg(
            expr("int(count(roc_auc)) AS folds"),
            expr("avg(roc_auc) AS mean_auc"),
            expr("try_divide(stddev_samp(roc_auc), sqrt(count(roc_auc))) AS std_err"),
        )
        .withColumn(
            "best", expr(f"max(mean_auc) {run_window} - mean_auc <= {TIE_TOLERANCE}")
        )
        .withColumn(
            "best", expr(f"config <=> min(IF(best, config, NULL)) {run_window}")
        )
    )


def confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str], prob_col: str
) -> DataFrame:
    """Compute the confusion matrix of labelled rows per group, plus how many are unscored."""
    return (
        scored_df.filter(is_labelled())
        .withColumn("_class", predict_class(prob_col))
        .groupBy(*group_cols)
        .agg(
            expr("count_if(_class = 1 AND outcome = 1) AS true_1"),
            expr("count_if(_class = 1 AND outcome = 0) AS false_1"),
            expr("count_if(_class = 0 AND outcome = 0) AS true_0"),
            expr("count_if(_class = 0 AND outcome = 1) AS false_0"),
            expr("count_if(_class IS NULL) AS unscored"),
        )
    )
