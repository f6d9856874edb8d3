"""Compute word shingles and their exact document frequencies in a single pass over the texts.

There are about as many shingles as words, far too many for one row each. Documents are therefore
processed in size-bounded blocks, and shingles are shuffled as packed arrays:

1. Each block hash-partitions its distinct shingles and local counts into buckets.
2. Each bucket sums the counts and responds to each block with the totals of its shared shingles.
3. Each block joins the responses to its postings, which stay compressed through both shuffles.

A block emits each shingle only once, so even very common passages do not cause bucket skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from grantcast.functions.memory import release_memory_after_task
from grantcast.functions.arrow import enable_allocator_reuse
from grantcast.llm.batches import limit_batch_size, run_starts
from grantcast.llm.packing import (
    PACKED_LIST_TYPE,
    compress,
    decompress,
    pack_lists,
    unpack_lists,
)

# A request holds keys and counts from offset ``start`` of its block's vocabulary. A response holds
# its keys' vocabulary indices in ``places``. Block-local arrays (``own``) use a negative bucket ID.
_PACKET_SCHEMA = (
    f"block bigint, bucket bigint, start bigint, keys {PACKED_LIST_TYPE}, counts {PACKED_LIST_TYPE}, "
    f"places {PACKED_LIST_TYPE}, own array<binary>"
)
_PACKED_ARROW_TYPE = pa.struct(
    {"first": pa.int64(), "width": pa.int64(), "content": pa.binary()}
)
_PACKET_TYPES = {
    **dict.fromkeys(["block", "bucket", "start"], pa.int64()),
    **dict.fromkeys(["keys", "counts", "places"], _PACKED_ARROW_TYPE),
    "own": pa.list_(pa.binary()),
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text to split into words at a time. Splitting uses about ten times as much memory.
_SPLIT_BYTES = 1 << 20


class ShingledBlock(NamedTuple):
    """A block of documents, with one posting per distinct (document, shingle) pair.

    Documents have ``doc_ids`` and 128-bit ``fingerprints`` of their word sequences. Postings are
    sorted by key. Each holds its ``document`` index, the shingle's ``count`` in that document, its
    global document ``frequency``, and its hash ``key`` (0 if the frequency is 1).
    """

    doc_ids: np.ndarray
    fingerprints: np.ndarray
    document: np.ndarray
    count: np.ndarray
    frequency: np.ndarray
    key: np.ndarray


def map_shingled_blocks(
    texts: DataFrame,
    func: Callable[[ShingledBlock], pa.Table],
    schema: str,
    shingle_size: int,
    block_bytes: int,
    num_buckets: int,
) -> DataFrame:
    """Apply ``func`` to each shingled block. ``doc_id`` and ``text`` must be non-null."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_allocator_reuse()
        release_memory_after_task()
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            limit_batch_size(batches, "text", block_bytes), first_block_id
        ):
            yield from _build_lookup_requests(
                block_id, batch, shingle_size, num_buckets
            ).to_batches()

    def process_block(packets: pa.Table) -> pa.Table:
        release_memory_after_task()
        return func(_reassemble_block(packets))

    # Sort so that block boundaries are deterministic across task retries.
    requests = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_requests, _PACKET_SCHEMA
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _build_lookup_responses, _PACKET_SCHEMA
    )
    return responses.groupBy("block").applyInArrow(process_block, schema)


def shingle_keys(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased word shingles and the number of shingles per text.

    A text with fewer than ``shingle_size`` words, including an empty one, yields a single shingle.
    """
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = (
        pc.utf8_lower(encoded.dictionary)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    lengths = np.bincount(text_indices, minlength=len(texts))
    padding = np.repeat(np.cumsum(lengths), np.maximum(shingle_size - lengths, 0))
    sequence = np.insert(hashes[encoded.indices.to_numpy()], padding, 0)
    lengths = np.maximum(lengths, shingle_size)

    keys = np.zeros(len(sequence), np.uint64)
    for offset in range(shingle_size):
        keys[: len(keys) - offset] ^= sequence[offset:]
        mix_bits(keys)
    cross_boundary_indices = np.cumsum(lengths)[:, None] - np.arange(1, shingle_size)
    return np.delete(keys, cross_boundary_indices.ravel()), lengths - shingle_size + 1


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values in place."""
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _build_lookup_requests(
    block_id: int, batch: pa.RecordBatch, shingle_size: int, num_buckets: int
) -> pa.Table:
    parts = (
        shingle_keys(part["text"], shingle_size)
        for part in limit_batch_size([batch], "text", _SPLIT_BYTES)
    )
    keys, sizes = map(np.concatenate, zip(*parts))
    digests = b"".join(
        map(xxhash.xxh3_128_digest, np.split(keys, np.cumsum(sizes)[:-1]))
    )
    vocabulary, term_ids = np.unique(keys, return_inverse=True)
    shingle_doc_indices = np.repeat(np.arange(len(batch)), sizes)
    postings, counts = np.unique(
        term_ids * len(batch) + shingle_doc_indices, return_counts=True
    )
    term_ids, doc_indices = np.divmod(postings, len(batch))
    frequencies = np.bincount(term_ids)

    doc_metadata = batch["doc_id"].to_numpy(), np.frombuffer(digests, np.uint64)
    local_arrays = list(
        map(compress, (*doc_metadata, doc_indices, counts, frequencies))
    )
    bucket_ids = ((vocabulary >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(
        32
    )
    starts = run_starts(bucket_ids)
    requests = _build_packet_table(
        block=np.full(len(starts), block_id),
        bucket=bucket_ids[starts],
        start=starts,
        keys=pack_lists(vocabulary, starts, rising=True),
        counts=pack_lists(frequencies, starts),
    )
    return pa.concat_tables(
        [
            _build_packet_table(
                block=[block_id], bucket=[-1 - block_id], own=[local_arrays]
            ),
            requests,
        ]
    )


def _build_lookup_responses(packets: pa.Table) -> pa.Table:
    release_memory_after_task()
    if packets["bucket"][0].as_py() < 0:
        return packets
    keys, request_rows = unpack_lists(packets["keys"], rising=True)
    _, term_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(term_ids, unpack_lists(packets["counts"])[0])[term_ids]
    shared = np.flatnonzero(totals > 1)
    vocab_indices = (
        shared
        + (packets["start"].to_numpy() - run_starts(request_rows))[request_rows[shared]]
    )
    starts = run_starts(request_rows[shared])
    matched_rows = request_rows[shared[starts]]
    return _build_packet_table(
        block=packets["block"].to_numpy()[matched_rows],
        bucket=packets["bucket"].to_numpy()[matched_rows],
        keys=pack_lists(keys[shared], starts, rising=True),
        counts=pack_lists(totals[shared], starts),
        places=pack_lists(vocab_indices, starts, rising=True),
    )


def _reassemble_block(packets: pa.Table) -> ShingledBlock:
    (local_arrays,) = packets["own"].drop_null().to_pylist()
    doc_ids, digests, doc_indices, counts, num_postings = (
        decompress(part).view(np.int64) for part in local_arrays
    )
    responses = packets.filter(packets["own"].is_null())
    vocab_indices, _ = unpack_lists(responses["places"], rising=True)
    frequencies = np.ones(len(num_postings), np.uint64)
    keys = np.zeros(len(num_postings), np.uint64)
    frequencies[vocab_indices], _ = unpack_lists(responses["counts"])
    keys[vocab_indices], _ = unpack_lists(responses["keys"], rising=True)
    posting_fields = np.repeat(frequencies, num_postings), np.repeat(keys, num_postings)
    return ShingledBlock(
        doc_ids, digests.reshape(-1, 2), doc_indices, counts, *posting_fields
    )


def _build_packet_table(**columns) -> pa.Table:
    """Build a table matching ``_PACKET_SCHEMA``, filling omitted columns with nulls."""
    num_rows = len(columns["block"])
    arrays = {
        name: columns.get(name, pa.nulls(num_rows, dtype))
        for name, dtype in _PACKET_TYPES.items()
    }
    return pa.table(arrays, pa.schema(_PACKET_TYPES))
