"""Training and quarantine tables for ingesting labelled CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from grantcast.operators.joins import join_details
from grantcast.sources import deliveries
from grantcast.sources.change_tables import AppendTable
from grantcast.sources.tables import CODE_COLUMNS
from grantcast.storage import checkpoint


class DeliveryStore:
    """Stores each file's records from the latest load that included the file.

    A load commits by writing its file manifest last. Only then do its rows become visible in
    both tables, replacing earlier rows from the same files, even if a file is now empty.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        key_schema = "file_id bigint, line_no bigint"
        self._accepted = AppendTable(
            spark, f"{base_path}/training", f"{key_schema}, outcome int, {CODE_COLUMNS}"
        )
        self._rejected = AppendTable(
            spark,
            f"{base_path}/quarantine",
            f"{key_schema}, reason string, line_text string",
        )
        self._files = AppendTable(spark, f"{base_path}/loaded_files", "file_id bigint")

    def load(self, lines_df: DataFrame) -> None:
        """Parse complete files and store their records."""
        commit = (self._files.last_commit() or 0) + 1
        records_df = checkpoint(deliveries.training_records(lines_df))
        self._accepted.write(deliveries.accepted(records_df), commit)
        self._rejected.write(deliveries.rejected(records_df), commit)
        self._files.write(lines_df.select("file_id").distinct(), commit)

    def training(self) -> DataFrame:
        """Return the accepted records."""
        return self._current(self._accepted)

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their raw text and rejection reason."""
        return self._current(self._rejected)

    def _current(self, table: AppendTable) -> DataFrame:
        commits = self._files.commits()
        df = table.read(commits)
        if len(commits) > 1:
            latest_commits_df = (
                self._files.read(commits)
                .groupBy("file_id")
                .agg(expr("max(commit) commit"))
            )
            df = join_details(df, latest_commits_df, ["file_id", "commit"])
        return df.drop("commit")
