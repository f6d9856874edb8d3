"""Build a tokenized training mix from raw documents in five stages.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage is materialized as a Parquet table that the next stage reads, so losing an executor
only affects the current stage, and an interrupted run can resume after its last completed stage.

Every stage processes texts of any length without truncation and returns an empty table for empty
input. All stages except the last preserve their input columns, including any extra ones.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from grantcast.llm.jobs import read_table, standard_mix, tokenize_and_verify
from grantcast.llm.near_duplicates import drop_near_duplicates
from grantcast.llm.personal_data import redact
from grantcast.llm.quality_rules import filter_by_quality_rules
from grantcast.llm.stored_order import select_with_position
from grantcast.session import build_session
from grantcast.storage import is_complete, resolve_output_folder, publish_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule.

    Null or empty text counts as too short. Thresholds are inclusive, and duplicate rows are
    evaluated independently.
    """
    return filter_by_quality_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and blank texts form one group, and identical rows are kept once. Rows with a null id are
    always kept.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars`` if the column exists.

    Null texts and duplicate rows are preserved. Overlapping spans are merged.
    """
    return (
        redact(docs).withColumn("n_chars", length("text")).to(docs.schema.toNullable())
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with one row for each time the mix samples them.

    A null source is treated as its own source, and ties are broken by the smaller id. Rows with a
    null id or no words are excluded, and rows that share an id are sampled together.
    """
    return standard_mix(docs).arrange(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests verifying that they decode to the original text.

    ``position`` numbers the rows in training order, which distinguishes repeats of a document. It
    is null unless ``docs`` was read from Parquet. Null or empty text produces no token ids.
    """
    return tokenize_and_verify(
        select_with_position(docs, "doc_id", "text"), keep=["position"]
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return the output of the final stage.

    With ``resume``, skip completed stages in ``output_dir`` and start at the first incomplete one.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_root}/{name}"
        resume = resume and is_complete(spark, path)
        docs = (
            spark.read.parquet(path)
            if resume
            else publish_table(stage(spark, docs, sf_dir), path)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for one table per stage")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are complete"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir, options.resume).show()


if __name__ == "__main__":
    main()
