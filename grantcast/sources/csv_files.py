"""CSV I/O on any file system: numbered lines, tables with inferred schemas, and submissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantcast.operators.ranking import number_rows, number_rows_within
from grantcast.sources.tables import FILES_PER_BATCH

_CSV_OPTIONS = {"header": True, "nullValue": "NA"}

# Take the ID from a file_id=<number> parent directory, falling back to a hash of the file path.
_FILE_ID_EXPR = r"""coalesce(
    bigint(nullif(regexp_extract(_metadata.file_path, r'/file_id=(-?\d+)/[^/]*$'), '')),
    xxhash64(_metadata.file_path)) AS file_id"""
_RAW_LINE_EXPRS = (
    _FILE_ID_EXPR,
    "_metadata.file_block_start AS block_start",
    "value AS line_text",
)
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_csv_table(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read well-formed CSV files that share a header. The schema is inferred unless provided."""
    return spark.read.csv(
        path, schema=schema, inferSchema=schema is None, **_CSV_OPTIONS
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files at ``path`` as ``file_id``, ``line_no`` and ``line_text``."""
    return number_lines(
        spark.read.text(path, **_TEXT_OPTIONS).selectExpr(*_RAW_LINE_EXPRS)
    )


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List each file's ``file_id`` and ``path``, for tracing a reported line to its source."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(_FILE_ID_EXPR, "path")


def stream_raw_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from files arriving in a directory, as micro-batches for ``number_lines``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(input_dir, **_TEXT_OPTIONS).selectExpr(*_RAW_LINE_EXPRS)


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to the direct output of a file scan, even if a file is split across tasks."""
    indexed_df = scan_df.selectExpr("*", "monotonically_increasing_id() AS read_order")
    numbered_df = number_rows_within(
        indexed_df, ["file_id"], ["block_start", "read_order"], "line_no"
    )
    return numbered_df.drop("block_start", "read_order")


def write_submission(
    predictions_df: DataFrame, path: str, order_by: Sequence[str] = ()
) -> None:
    """Write ``id`` and ``action`` as a directory of ``id,Action`` files, overwriting ``path``.

    With ``order_by``, the output is range-partitioned and globally sorted in file name order.
    """
    output_df = predictions_df.orderBy(*order_by) if order_by else predictions_df
    output_df.selectExpr("id", "action AS Action").write.csv(
        path, "overwrite", **_CSV_OPTIONS
    )


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission written by ``write_submission``."""
    return read_csv_table(spark, path, "id bigint, action double")


def read_submission_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission and add a 1-based row ``position`` across all files in name order."""
    df = read_submission(spark, path).selectExpr(
        "*",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() n",
    )
    numbered_df = number_rows(df, ["file_name", "file_block_start", "n"], "position")
    return numbered_df.select("position", "id", "action")


def write_ordered_submissions(predictions_df: DataFrame, path: str) -> None:
    """Write one ``id,Action`` file per ``file_id``, in ``record_no`` order.

    Each file is written by a single task, streaming from a sort that can spill to disk. If order
    does not matter, use ``write_submission`` to write in parallel.
    """
    (
        predictions_df.repartition("file_id")
        .sortWithinPartitions("file_id", "record_no")
        .selectExpr("file_id", "id", "action AS Action")
        .write.partitionBy("file_id")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", 0)
        .csv(path, "overwrite", **_CSV_OPTIONS)
    )


def read_ordered_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Read ordered submissions with line numbers in ``out_line``; the header is line 1."""
    df = read_csv_table(spark, path, "id bigint, action double, file_id bigint")
    numbered_df = number_lines(
        df.selectExpr("*", "_metadata.file_block_start AS block_start")
    )
    return numbered_df.selectExpr("file_id", "line_no + 1 AS out_line", "id", "action")
