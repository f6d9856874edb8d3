"""The input tables and their declared schemas. Each is ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grantcast.conventions import MEASURES, PREDICTORS, UnfitDataError
from grantcast.functions.outcomes import is_labelled
from grantcast.operators.partitioning import repartition_for_parallelism
from grantcast.storage import stored_bytes

CODE_COLUMNS = ", ".join(f"{name} bigint" for name in PREDICTORS)
_MEASURE_COLUMNS = ", ".join(f"{name} double" for name in MEASURES)
_LINE_COLUMNS = "file_id bigint, line_no bigint, line_text string"

SCHEMAS = {
    "access_train": f"row_id bigint, outcome int, {CODE_COLUMNS}",
    "access_score": f"id bigint, {CODE_COLUMNS}",
    "access_measures": f"row_id bigint, outcome int, {_MEASURE_COLUMNS}",
    "train_lines": _LINE_COLUMNS,
    "score_lines": _LINE_COLUMNS,
    "outside_probs": "file_id bigint, seq_no bigint, pred_1 double",
    "assessment_log": (
        "run_id bigint, config int, fold int, row_no bigint, outcome int, pred_1 double, "
        "margin double"
    ),
    "request_feed": (
        f"message_id bigint, id bigint, {CODE_COLUMNS}, sent_at timestamp, logged_at timestamp"
    ),
    "decision_feed": (
        "message_id bigint, id bigint, outcome int, decided_at timestamp, logged_at timestamp"
    ),
}

# Limits the micro-batch size when a stream starts on a large backlog.
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, failing if any column is missing."""
    _require_columns(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    _require_columns(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only if the path is a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the on-disk size of an input table in bytes."""
    return stored_bytes(spark, f"{data_dir}/{name}.parquet")


def _require_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail if the table is missing a declared column, which Spark would silently read as null."""
    try:
        actual_columns = spark.read.parquet(f"{data_dir}/{name}.parquet").columns
    except AnalysisException as error:
        has_no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if has_no_files_yet:
            return
        raise
    expected_columns = StructType.fromDDL(SCHEMAS[name]).names
    missing = [
        col for col in expected_columns if col not in map(str.lower, actual_columns)
    ]
    if missing:
        raise UnfitDataError(f"{name} lacks the columns {', '.join(missing)}")


def read_labelled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training requests, keeping only rows with an outcome of 0 or 1."""
    return read_table(spark, data_dir, "access_train").filter(is_labelled())


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests to be scored."""
    return read_table(spark, data_dir, "access_score")


def read_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the labelled CSV files."""
    return _repartition_for_parsing(read_table(spark, data_dir, "train_lines"))


def read_scoring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the unlabelled CSV files."""
    return _repartition_for_parsing(read_table(spark, data_dir, "score_lines"))


def _repartition_for_parsing(lines: DataFrame) -> DataFrame:
    return repartition_for_parallelism(lines, lines.count(), work_per_row=2)
