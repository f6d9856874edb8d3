"""Recover the order in which a table's rows were written, which is not preserved on read.

Spark packs files into tasks by size, so a sorted table is read back out of order. The original
order can be reconstructed from the file names and each row's index within its file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from grantcast.llm.groups import broadcast_if_small, with_running_totals


def select_with_position(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and each row's zero-based ``position`` in its source Parquet table.

    The position is null for rows not read from a Parquet table. Computing the file offsets reads
    no data columns and shuffles one row per file.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        location_cols = metadata["file_path"].alias("_file"), metadata[
            "row_index"
        ].alias("_index")
        indexed_df = df.select(*columns, *location_cols)
    except AnalysisException:
        return df.select(*columns, lit(None).cast("bigint").alias("position"))
    row_counts = indexed_df.groupBy("_file").agg((F.max("_index") + 1).alias("size"))
    # Part numbers are only padded to five digits, so longer file names must sort later.
    row_counts = row_counts.withColumn("digits", length("_file"))
    file_ends = with_running_totals(row_counts, ["digits", "_file"], end=col("size"))
    file_starts = broadcast_if_small(
        file_ends.select("_file", (col("end") - col("size")).alias("_start"))
    )
    return indexed_df.join(file_starts, "_file").select(
        *columns, expr("_start + _index AS position")
    )
