"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a record boundary from a false match in a payload.
Each task therefore only emits candidate records, each with the offset of its successor. The real
records are those reachable by following successors from the start of the file. They are resolved
by pointer jumping, first within each split and then across splits.
"""

from __future__ import annotations

import io
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    ifnull,
    lit,
    regexp_extract,
    replace,
    sequence,
    sha2,
    substring_index,
    when,
)

from grantcast.llm.expressions import text_or_empty
from grantcast.llm.groups import (
    broadcast_if_small,
    shuffle_partitions,
    with_group_totals,
)
from grantcast.llm.warc_records import MAGIC_BYTES, extract_payload, read_record_at
from grantcast.storage import checkpoint, list_child_names, qualify_path, set_marker

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 8 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPLITS_PER_TASK = 16
_BATCH_BYTES = 1 << 22
_GZIP_LEVEL = 3

_RECORD_SCHEMA = (
    "file string, offset bigint, fields map<string, string>, payload binary"
)
_RECORD_TYPES = pa.string(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()


def build_page_records(
    pages_df: DataFrame,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Serialise each row of ``page_id``, ``url`` and ``html`` to a binary WARC ``record``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the rest as revisits that refer to it and omit the payload. A null
    html becomes an empty payload, a null url falls back to the record id, and a page with a null id
    is always a response. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    body = text_or_empty("html").cast("binary")
    hashed_df = pages_df.select(
        "page_id", "url", body.alias("body"), sha2(body, 256).alias("digest")
    )
    eligible_df = hashed_df.filter(F.length("body") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    grouped_df = with_group_totals(
        checkpoint(eligible_df), "digest", "page_id", original=(F.min, "page_id")
    )
    revisits_df = broadcast_if_small(grouped_df.filter("page_id > original").distinct())
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    joined_df = hashed_df.join(revisits_df, ["page_id", "digest"], "left")
    return joined_df.select(_build_record(warc_date).alias("record"))


def write_archives(
    records_df: DataFrame, output_dir: str, compress: bool = True
) -> int:
    """Write the ``record`` column to a new directory, one file per partition; return the row count.

    Each file is written under a temporary name and renamed once complete, so a retried task
    overwrites its own file and a failed task leaves nothing visible to readers. With ``compress``,
    each record is a separate gzip member.
    """
    spark = records_df.sparkSession
    if list_child_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_uri = qualify_path(spark, output_dir)
    suffix = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_system, path = _resolve_uri(output_uri)
        file_system.create_dir(path)
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        num_written = 0
        with file_system.open_output_stream(temp_path, None, _BATCH_BYTES) as sink:
            for batch in chain([first_batch], batches):
                num_written += len(batch)
                for record in batch["record"]:
                    data = record.as_buffer()
                    sink.write(
                        zlib.compress(data, _GZIP_LEVEL, wbits=31) if compress else data
                    )
        file_system.move(
            temp_path, f"{path}/{TaskContext.get().partitionId():06d}{suffix}"
        )
        yield pa.record_batch({"written": [num_written]})

    counts_df = records_df.select("record").mapInArrow(
        write_partition, "written bigint"
    )
    total = counts_df.agg(F.sum("written")).first()[0]
    set_marker(spark, output_dir, "_SUCCESS")
    return total or 0


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read WARC records as ``file``, ``offset``, header ``fields`` and ``payload`` columns.

    ``path`` is a WARC file or a directory of them, uncompressed or with one gzip member per record.
    Header field names are lower-cased. Records may be longer than a split. Empty files and
    directories yield no records. Reading fails if the record chain breaks before the end of a file,
    unless ``strict`` is false, in which case the records before the corruption are returned.
    """
    files_df = (
        spark.read.format("binaryFile").load(path).selectExpr("path AS file", "length")
    )
    files_df = checkpoint(files_df.filter("length > 0"))
    num_splits = ceil(col("length") / split_bytes)
    total_splits, max_splits = (
        files_df.agg(F.sum(num_splits), F.max(num_splits)).fillna(1).first()
    )
    num_tasks = max(
        min(total_splits, shuffle_partitions(spark)),
        math.ceil(total_splits / _SPLITS_PER_TASK),
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield _scan_candidate_records(split_bytes=split_bytes, **split)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_split(split_bytes=split_bytes, strict=strict, **split)

    split_offsets = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    candidates_df = (
        files_df.withColumn("start", split_offsets)
        .repartition(num_tasks)
        .mapInArrow(
            scan_partition, "file string, length bigint, offset bigint, onward bigint"
        )
    )
    split_starts_df = _resolve_split_starts(
        checkpoint(candidates_df), files_df, max_splits
    )
    return split_starts_df.repartition(num_tasks).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def extract_archived_pages(records_df: DataFrame) -> DataFrame:
    """Extract page metadata from ``build_page_records`` output read back from an archive.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``url``. A response's size and digest are computed from the payload itself.
    """
    get_field = col("fields").getItem
    is_response = get_field("warc-type") == "response"

    def parse_page_id(field_name: str) -> Column:
        return regexp_extract(get_field(field_name), "<urn:page:(.*)>", 1).try_cast(
            "bigint"
        )

    declared_size = get_field("payload-length").cast("bigint")
    payload_size = when(is_response, F.length("payload")).otherwise(declared_size)
    declared_digest = substring_index(get_field("warc-payload-digest"), ":", -1)
    return records_df.select(
        parse_page_id("warc-record-id").alias("page_id"),
        payload_size.alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        get_field("warc-type").alias("record_type"),
        parse_page_id("warc-refers-to").alias("refers_to"),
        get_field("warc-target-uri").alias("url"),
    )


def _build_record(warc_date: str) -> Column:
    def to_urn(page_id: Column) -> Column:
        return concat(lit("urn:page:"), page_id.cast("string"))

    def wrap_in_brackets(uri: Column) -> Column:
        return concat(lit("<"), uri, lit(">"))

    is_revisit = col("original").isNotNull()
    size = F.length("body")
    record_id = ifnull(to_urn(col("page_id")), concat(lit("urn:sha256:"), "digest"))
    target_uri = col("url")
    for whitespace in "\t\n\r ":
        target_uri = replace(target_uri, lit(whitespace), lit(quote(whitespace)))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    block = when(is_revisit, http_header).otherwise(concat(http_header, "body"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": wrap_in_brackets(record_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": ifnull(target_uri, record_id),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": wrap_in_brackets(to_urn(col("original"))),
        "Payload-Length": when(is_revisit, size),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(block),
    }
    return concat(_build_header("WARC/1.1", fields), block, lit(b"\r\n\r\n"))


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialise a header, including its terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _scan_candidate_records(
    file: str, length: int, start: int, split_bytes: int
) -> pa.RecordBatch:
    """Find each well-formed record in a split and the offset where its chain exits or breaks."""
    with _open(file) as source:
        source.seek(start)
        content = source.read(split_bytes + max(map(len, MAGIC_BYTES)))
        positions = (
            match.start()
            for magic in MAGIC_BYTES
            for match in re.finditer(re.escape(magic), content)
        )
        links = [
            (start + pos, record.successor)
            for pos in sorted(positions)
            if pos < split_bytes
            and (record := read_record_at(source, start + pos, length, False))
        ]
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
    successor_idx = offsets.searchsorted(successors)
    tail_idx = np.where(
        np.isin(successors, offsets), successor_idx, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        tail_idx = tail_idx[tail_idx]
    file_cols = {
        "file": pa.repeat(file, len(tail_idx)),
        "length": pa.repeat(length, len(tail_idx)),
    }
    return pa.record_batch(
        {**file_cols, "offset": offsets, "onward": successors[tail_idx]}
    )


def _resolve_split_starts(
    candidates_df: DataFrame, files_df: DataFrame, max_splits: int
) -> DataFrame:
    """Find the first real record of each split. Each iteration doubles the jump distance."""
    join_keys = ["file", "length", "offset"]

    def select_targets(df: DataFrame) -> DataFrame:
        return df.selectExpr("file", "length", "onward AS offset")

    reachable_df = files_df.withColumn("offset", lit(0).cast("bigint"))
    jumps_df = candidates_df.filter("onward < length")
    jumps_df = jumps_df.join(
        select_targets(jumps_df).union(reachable_df).distinct(), join_keys, "left_semi"
    )
    for _ in range((max_splits - 1).bit_length()):
        jumps_df = checkpoint(jumps_df)
        reachable_df = checkpoint(
            reachable_df.union(select_targets(reachable_df.join(jumps_df, join_keys)))
        )
        first_hop_df = jumps_df.withColumnsRenamed(
            {"offset": "origin", "onward": "offset"}
        )
        jumps_df = first_hop_df.join(jumps_df, join_keys).selectExpr(
            "file", "length", "origin AS offset", "onward"
        )
    return reachable_df


def _read_split(
    file: str, length: int, offset: int, split_bytes: int, strict: bool
) -> Iterator[pa.RecordBatch]:
    split_end = min(length, (offset // split_bytes + 1) * split_bytes)
    rows, buffered_bytes = [], 0
    with _open(file) as source:
        while offset < split_end and (
            record := read_record_at(source, offset, length, True)
        ):
            rows.append((file, offset, record.fields, extract_payload(record)))
            offset, buffered_bytes = record.successor, buffered_bytes + len(
                record.block
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield _record_batch(rows)
                rows, buffered_bytes = [], 0
    if strict and offset < split_end:
        raise ValueError(f"{file} holds no well-formed WARC record at offset {offset}")
    if rows:
        yield _record_batch(rows)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [
        pa.array(column, dtype) for column, dtype in zip(zip(*rows), _RECORD_TYPES)
    ]
    return pa.record_batch(columns, ["file", "offset", "fields", "payload"])


def _open(uri: str) -> BinaryIO:
    file_system, path = _resolve_uri(uri)
    return io.BufferedReader(file_system.open_input_file(path), 1 << 20)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))
