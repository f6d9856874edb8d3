"""Exact top-k inner-product search on a bit-sliced index.

The index stores each attribute of a block of rows as bitmaps, one per bit of its two's complement.
Query scores are computed with bitmap arithmetic, 64 rows per machine word, and are also bit-sliced.
The top-k rows are then selected by scanning the slices from most to least significant
(Rinfret, O'Neil and O'Neil 2001, "Bit-sliced index arithmetic").
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
)

from grantcast.functions.arrow import enable_allocator_reuse
from grantcast.llm import bitmaps
from grantcast.llm.groups import shuffle_partitions
from grantcast.storage import checkpoint

BLOCK_ROWS = 16_384
_QUERY_BATCH_SIZE = 1_024

_INDEX_SCHEMA = "first_id bigint, ids array<bigint>, bits int, slices binary"
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vectors_df: DataFrame, scale: float = 256) -> DataFrame:
    """Quantize each component of ``embedding`` to ``floor(scale * x)``.

    Return ``vec_id`` and the quantized vector as ``codes``. Rows with a null id or vector, or a
    null or non-finite component, are dropped. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    codes = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = vectors_df.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(col("vec_id").cast("bigint"), codes.alias("codes"))


def build_index(quantized_df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build the index without a shuffle, as a table of blocks that can be persisted."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch.slice(start, block_rows)
                ids = block["vec_id"].to_numpy()
                slices = bitmaps.to_bit_slices(_to_padded_matrix(block["codes"]))
                num_bits = pa.array([len(slices)], pa.int32())
                yield pa.record_batch(
                    {
                        "first_id": ids[:1],
                        "ids": [ids],
                        "bits": num_bits,
                        "slices": [slices.tobytes()],
                    }
                )

    # Sort so that ties can be broken by row position and task retries produce identical blocks.
    sorted_df = quantized_df.select("vec_id", "codes").sortWithinPartitions(
        "vec_id", "codes"
    )
    return sorted_df.mapInArrow(build_blocks, _INDEX_SCHEMA)


def search(
    index_df: DataFrame, queries_df: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ``k`` indexed rows with the highest inner product for each quantized query.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, with fewer than ``k``
    rows if there are too few candidates. Ties go to the smaller id, and a query's own id is
    excluded. Shorter vectors are zero-padded. Duplicate indexed rows are separate candidates,
    while queries are deduplicated. Scores that could overflow 64 bits raise an error.

    Neither side is broadcast. Each block of about ``block_rows`` queries is joined to every index
    block. Each block pair is scored within one task and emits at most ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df = checkpoint(queries_df.select("vec_id", "codes").distinct())
    num_query_blocks = max(1, math.ceil(queries_df.count() / block_rows))
    num_index_buckets = math.ceil(
        shuffle_partitions(index_df.sparkSession) / num_query_blocks
    )
    query_blocks_df = (
        queries_df.groupBy(pmod(F.hash("vec_id"), num_query_blocks).alias("group"))
        .agg(collect_list(struct("vec_id", "codes")).alias("queries"))
        .withColumn("lane", explode(sequence(lit(0), lit(num_index_buckets - 1))))
    )
    index_blocks_df = index_df.withColumn(
        "lane", pmod(F.hash("first_id"), num_index_buckets)
    ).withColumn("group", explode(sequence(lit(0), lit(num_query_blocks - 1))))

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_allocator_reuse()
        for batch in batches:
            for ids, num_bits, slices, query_block in zip(*batch.columns):
                ids = ids.values.to_numpy()
                shape = num_bits.as_py(), -1, math.ceil(len(ids) / 64)
                slices = np.frombuffer(slices.as_py(), np.uint64).reshape(shape)
                for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
                    query_batch = query_block.values.slice(start, _QUERY_BATCH_SIZE)
                    yield _top_k_in_block(ids, slices, query_batch, k)

    block_pairs_df = index_blocks_df.join(
        query_blocks_df.hint("merge"), ["group", "lane"]
    )
    hits_df = block_pairs_df.select("ids", "bits", "slices", "queries").mapInArrow(
        search_blocks, _HITS_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _top_k_in_block(
    ids: np.ndarray, slices: np.ndarray, queries: pa.StructArray, k: int
) -> pa.RecordBatch:
    query_ids = queries.field("vec_id").to_numpy()
    scores = bitmaps.weighted_sums(slices, _to_padded_matrix(queries.field("codes")))
    candidate_mask = bitmaps.pack(query_ids[:, None] != ids)
    query_idx, row_idx = np.nonzero(bitmaps.top_k_mask(scores, candidate_mask, k))
    top_scores = bitmaps.values_at(scores, query_idx, row_idx)
    return pa.record_batch(
        {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": top_scores}
    )


def _to_padded_matrix(codes: pa.ListArray) -> np.ndarray:
    """Convert integer lists to the rows of a zero-padded matrix with at least one column."""
    lengths = codes.value_lengths().to_numpy()
    matrix = np.zeros((len(codes), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = codes.flatten().to_numpy()
    return matrix
