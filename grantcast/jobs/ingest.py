"""Jobs that ingest and profile CSV deliveries and export their submission files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from grantcast.conventions import PREDICTORS
from grantcast.functions.outcomes import predict_class
from grantcast.operators.joins import join_by_position
from grantcast.sources import deliveries
from grantcast.sources.csv_files import (
    read_ordered_submissions,
    write_ordered_submissions,
)
from grantcast.sources.delivery_store import DeliveryStore
from grantcast.sources.tables import read_scoring_lines, read_table, read_training_lines
from grantcast.storage import resolve_output_folder, publish_table

log = logging.getLogger(__name__)


def load_training_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load labelled CSV files into the typed training table and quarantine invalid records.

    Reloading a file replaces its rows in both the training and quarantine tables.
    """
    store = DeliveryStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/deliveries"
    )
    store.load(read_training_lines(spark, data_dir))
    return store.training()


def load_scoring_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load unlabelled CSV files into the typed scoring table.

    Malformed records are kept as nulls because external predictions are joined by position.
    """
    records_df = deliveries.scoring_records(read_scoring_lines(spark, data_dir))
    return publish_table(
        records_df, f"{resolve_output_folder(spark, output_dir)}/scoring"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and modelling role of every CSV column from all of its values."""
    return _union_with_source(
        deliveries.column_profiles(read_training_lines(spark, data_dir)),
        deliveries.column_profiles(read_scoring_lines(spark, data_dir)),
    )


def csv_problem_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every parse error by file, line and column, so it can be fixed upstream."""
    train = read_training_lines(spark, data_dir)
    score = read_scoring_lines(spark, data_dir)
    return _union_with_source(
        deliveries.parsing_problems(train, [deliveries.OUTCOME_HEADER, *PREDICTORS]),
        deliveries.parsing_problems(score, [deliveries.ID_HEADER, *PREDICTORS]),
    )


def bind_predictions_by_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join external probabilities, which have no record key, to each file's records by position.

    Files whose probability and record counts differ cannot be matched. They are excluded and
    listed in ``refused_files`` with both counts.
    """
    records_df = deliveries.scoring_records(
        read_scoring_lines(spark, data_dir), predictors=()
    )
    join_result = join_by_position(
        records_df, read_table(spark, data_dir, "outside_probs"), "seq_no"
    )
    report_path = f"{resolve_output_folder(spark, output_dir)}/refused_files"
    rejected_df = publish_table(
        join_result.refused.withColumnRenamed("values", "probabilities"), report_path
    )
    if not rejected_df.isEmpty():
        log.warning(
            "some files have more or fewer probabilities than records; see %s",
            report_path,
        )
    return join_result.pairs.withColumnRenamed("pred_1", "action").select(
        "file_id",
        "record_no",
        "id",
        "action",
        predict_class("action").alias("pred_class"),
    )


def export_submission_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an ordered ``id,Action`` file per scoring file and return the written rows."""
    output_root = resolve_output_folder(spark, output_dir)
    predictions_df = bind_predictions_by_position(spark, data_dir, output_root)
    write_ordered_submissions(predictions_df, f"{output_root}/submission_files")
    return read_ordered_submissions(spark, f"{output_root}/submission_files")


def _union_with_source(train: DataFrame, score: DataFrame) -> DataFrame:
    return train.selectExpr("'train' AS source", "*").union(
        score.selectExpr("'score'", "*")
    )
