"""Jobs that run each operator on a full table, read from ``<data_dir>/<name>.parquet``.

``documents``      doc_id, text, source and any other columns
``labels``         doc_id, quality (0 or 1), for a subset of the documents
``embeddings``     vec_id, embedding
``pages``          page_id, url, html
``conversations``  conv_id, turn, role, text
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from grantcast.llm import bit_sliced, chat, warc
from grantcast.llm.byte_bpe import encode_texts
from grantcast.llm.compression_quality import fit_classifier
from grantcast.llm.mixing import Mix, cycle_weights, plan_mix
from grantcast.llm.near_duplicates import find_near_duplicates
from grantcast.llm.personal_data import PII_RECOGNIZERS, find_personal_data
from grantcast.llm.quality_rules import evaluate_quality_rules
from grantcast.llm.token_counts import count_tokens
from grantcast.llm.vocabularies import vocabulary_path
from grantcast.storage import resolve_output_folder

QUERY_STRIDE = 50
TOP_K = 5
HOLDOUT_FOLDS = 5
GOOD_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 2048
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by quantized inner product for every 50th vector."""
    vectors = bit_sliced.quantize(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return bit_sliced.search(bit_sliced.build_index(vectors), queries, TOP_K)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with 20% of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % HOLDOUT_FOLDS == 0
    classifier = fit_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return classifier.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics and quality rule results for each document.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    base_rules = lit(["too_short", "repeated_phrases"])
    return evaluate_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix the size of the corpus, with source weights cycling through 5, 2 and 1."""
    return plan_mix(docs, cycle_weights(docs, SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    summary = standard_mix(read_table(spark, data_dir, "documents")).summary()
    return summary.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and report the archived pages."""
    archive_dir = f"{resolve_output_folder(spark, output_dir)}/archives"
    warc.write_archives(
        warc.build_page_records(read_table(spark, data_dir, "pages")), archive_dir
    )
    return warc.extract_archived_pages(warc.read_archives(spark, archive_dir)).drop(
        "url"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the base kinds, plus all detected spans."""
    base_kinds = [recognizer.name for recognizer in PII_RECOGNIZERS if recognizer.base]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", parts)

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss mask spans."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def tokenize_and_verify(
    docs: DataFrame, tokenizer_dir: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and the decoded text.

    Columns listed in ``keep`` are passed through unchanged.
    """
    ranks_path = vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    return encode_texts(docs, ranks_path, and_decode=True, keep=keep).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
        *keep,
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return tokenize_and_verify(docs, tokenizer_dir).drop("token_ids")
