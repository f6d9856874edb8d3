"""Ingest labelled CSV files as they arrive in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from grantcast.conventions import PREDICTORS
from grantcast.functions.outcomes import count_granted
from grantcast.sources.csv_files import number_lines, stream_raw_lines
from grantcast.sources.delivery_store import DeliveryStore
from grantcast.sources.tables import FILES_PER_BATCH
from grantcast.storage import resolve_output_folder
from grantcast.streaming.runner import run_available_now


def stream_load_training_csv(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each new CSV file into the training and quarantine tables exactly once.

    Returns the accepted, granted, incomplete and rejected counts for each file that has records.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/deliveries"
    store = DeliveryStore(spark, folder)
    raw_lines = stream_raw_lines(spark, landing_dir, files_per_batch)
    writer = raw_lines.writeStream.foreachBatch(
        lambda batch, _: store.load(number_lines(batch))
    )
    run_available_now(spark, writer, folder)
    any_null_code = " OR ".join(f"{name} IS NULL" for name in PREDICTORS)
    return (
        store.training()
        .unionByName(store.quarantine(), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            expr("count(outcome) AS accepted"),
            count_granted().alias("granted"),
            expr(f"count_if(reason IS NULL AND ({any_null_code})) AS incomplete"),
            expr("count(reason) AS rejected"),
        )
    )
