"""Helpers for the shared folder that holds checkpoints and, by default, job outputs."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from grantcast.session import held_setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured folder shared by all executors.

    Only a local-mode session may leave it unset, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="grantcast-"))
    return (folder or sc.getCheckpointDir()).rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and have Spark delete its upstream shuffle files immediately.

    They are no longer needed, but would otherwise remain until the driver runs garbage collection.
    """
    return checkpoint(with_shuffle_cleanup(df))


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return a single-use copy of a DataFrame whose shuffle files are deleted after one action."""
    with held_setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        # A query captures the setting when it is created.
        return df.select("*")


def checkpoint_with_size_stats(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame via a temporary table, so that later plans use its on-disk size.

    A plain checkpoint inherits Spark's size estimate, which for a join is the product of both
    sides. In iterative joins its digit count grows exponentially, until the estimate itself
    exhausts the heap.
    """
    with scratch_folder(df.sparkSession) as folder:
        return checkpoint(publish_table(df, f"{folder}/rows"))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path inside the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    folder = f"{get_shared_folder(spark)}/grantcast-output-{uuid.uuid4().hex}"
    _log.warning("no output folder was given, so this run writes to %s", folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder inside the shared folder and delete it recursively on exit."""
    folder = f"{get_shared_folder(spark)}/grantcast-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Overwrite a table and add a ``_SUCCESS`` marker, even if the cluster does not write one."""
    df.write.save(path, file_format, mode="overwrite")
    set_marker(df.sparkSession, path, "_SUCCESS")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to this folder completed successfully."""
    return has_marker(spark, path, "_SUCCESS")


def has_marker(spark: SparkSession, path: str, marker: str) -> bool:
    """Return whether the folder contains the given marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{path}/{marker}")
    return fs.exists(hadoop_path)


def set_marker(spark: SparkSession, path: str, marker: str) -> None:
    """Create an empty marker file. Readers skip it if its name starts with an underscore."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{path}/{marker}")
    fs.createNewFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, folder = _get_filesystem_and_path(spark, path)
    if not fs.exists(folder):
        return []
    return [status.getPath().getName() for status in fs.listStatus(folder)]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below a path or glob pattern."""
    fs, pattern = _get_filesystem_and_path(spark, path)
    matches = fs.globStatus(pattern) or []
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
