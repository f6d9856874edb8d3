"""Compressed Arrow batches, each of which Spark stores and shuffles as one binary value.

Converting a row with an array column to and from Arrow costs more than most arithmetic on it, so
rows that are only passed from one Python task to the next stay serialized in between.
"""

from __future__ import annotations

import struct
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantcast.functions.arrow import from_matrix, split_batch, to_matrix
from grantcast.functions.memory import release_memory_after_task
from grantcast.operators.codebook import CODE_BYTES, Codebook
from grantcast.storage import checkpoint

PACKED_BATCH_SCHEMA = "address bigint, n bigint, parcel binary"

Batches = Iterator[pa.RecordBatch]
AddressedBatches = Iterable[tuple[int, pa.RecordBatch]]

_MAX_BUFFER_BYTES = 16 << 20
_OUTPUT_BATCH_BYTES = 1 << 20
# Payload header: uncompressed size in bytes and number of codebook-encoded features per row.
_HEADER_FORMAT = "<QI"


class BatchSerializer:
    """Executor-side serializer for one schema, with optional codebook encoding of ``features``."""

    def __init__(self, schema: StructType, codebook: Codebook | None = None):
        self.layout = to_arrow_schema(schema.toNullable())
        self.codebook = codebook

    def conform(self, rows: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
        """Select and cast the schema's columns into a single record batch."""
        columns = [
            _to_contiguous_array(rows[field.name]).cast(field.type)
            for field in self.layout
        ]
        return pa.record_batch(columns, schema=self.layout)

    def pack(self, addressed_batches: AddressedBatches) -> Batches:
        """Serialize and compress each non-empty batch into one ``PACKED_BATCH_SCHEMA`` row."""
        release_memory_after_task()
        buffer = []
        buffered_bytes = 0
        codec = pa.Codec("zstd")
        for address, batch in addressed_batches:
            if len(batch):
                raw, num_features = self._write(
                    batch if batch.schema == self.layout else self.conform(batch)
                )
                payload = struct.pack(
                    _HEADER_FORMAT, len(raw), num_features
                ) + codec.compress(raw, asbytes=True)
                buffer.append({"address": address, "n": len(batch), "parcel": payload})
                buffered_bytes += len(payload)
            if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    def unpack(self, packed: pa.Table | pa.RecordBatch) -> Batches:
        release_memory_after_task()
        codec = pa.Codec("zstd")
        for payload in (value.as_buffer() for value in packed["parcel"]):
            size, num_features = struct.unpack_from(_HEADER_FORMAT, payload)
            yield self._read(
                codec.decompress(payload[struct.calcsize(_HEADER_FORMAT) :], size),
                num_features,
            )

    def table(self, packed: pa.Table | pa.RecordBatch) -> pa.Table:
        """Deserialize packed batches into a single Arrow table."""
        return pa.Table.from_batches(self.unpack(packed), self.layout).combine_chunks()

    def _write(self, batch: pa.RecordBatch) -> tuple[pa.Buffer | bytes, int]:
        if self.codebook and (
            codes := self.codebook.encode(points := to_matrix(batch["features"]))
        ):
            return (
                b"".join([batch.drop_columns("features").serialize(), codes]),
                points.shape[1],
            )
        return batch.serialize(), 0

    def _read(self, raw: pa.Buffer, num_features: int) -> pa.RecordBatch:
        if not num_features:
            return pa.ipc.read_record_batch(raw, self.layout)
        col_idx = self.layout.get_field_index("features")
        batch = pa.ipc.read_record_batch(raw, self.layout.remove(col_idx))
        field = self.layout[col_idx]
        points = self.codebook.decode(
            raw[len(raw) - CODE_BYTES * num_features * len(batch) :], num_features
        )
        return batch.add_column(col_idx, field, from_matrix(points).cast(field.type))


@dataclass(frozen=True)
class PackedBatches:
    """A ``PACKED_BATCH_SCHEMA`` DataFrame and the schema of the rows serialized in it."""

    packed: DataFrame
    schema: StructType
    codebook: Codebook | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame | PackedBatches,
        route_fn: Callable[[Batches], AddressedBatches],
        schema: StructType,
        codebook: Codebook | None = None,
    ) -> PackedBatches:
        """Apply ``route_fn`` to each partition and pack the batches it yields."""
        serializer = BatchSerializer(schema, codebook)
        packed_df = rows.mapInArrow(
            lambda batches: serializer.pack(route_fn(batches)), PACKED_BATCH_SCHEMA
        )
        return cls(packed_df, schema, codebook)

    def stored(self) -> PackedBatches:
        return replace(self, packed=checkpoint(self.packed))

    @property
    def sparkSession(self) -> SparkSession:
        return self.packed.sparkSession

    def coalesce(self, num_partitions: int) -> PackedBatches:
        return replace(self, packed=self.packed.coalesce(num_partitions))

    def mapInArrow(
        self, func: Callable[[Batches], Batches], schema: StructType | str
    ) -> DataFrame:
        """Apply ``DataFrame.mapInArrow`` to the rows, deserializing one batch at a time."""
        serializer = BatchSerializer(self.schema, self.codebook)
        return self.packed.mapInArrow(
            lambda batches: func(
                batch for packed in batches for batch in serializer.unpack(packed)
            ),
            schema,
        )


def rebatch_by_split(batches: Batches) -> Batches:
    """Regroup rows into large single-split batches, buffering a bounded number of bytes."""
    buffers = defaultdict(list)
    buffered_bytes = Counter()
    for split, chunk in (
        pair for batch in batches for pair in split_batch(batch, "split")
    ):
        buffers[split].append(chunk)
        buffered_bytes[split] += chunk.nbytes
        if buffered_bytes.total() >= _MAX_BUFFER_BYTES:
            largest_split = max(buffered_bytes, key=buffered_bytes.get)
            del buffered_bytes[largest_split]
            yield _concat_batches(buffers.pop(largest_split))
    for split in buffered_bytes:
        yield _concat_batches(buffers.pop(split))


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    (combined,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return combined


def _to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
