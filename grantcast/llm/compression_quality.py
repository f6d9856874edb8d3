"""Text quality classifier based on compression dictionaries trained on good and bad text.

A text's *margin* is the number of bytes that the good dictionary saves over the bad one, per byte
of text. The full text is compressed in short, independent windows, because on long inputs
back-references into the text itself would outweigh the dictionary. A sigmoid fitted on texts held
out from both dictionaries converts the margin to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    length,
    lit,
    posexplode,
    sequence,
    substring,
    transform,
)

from grantcast.conventions import DEFAULT_SEED
from grantcast.functions.numeric import random_bits
from grantcast.llm.batches import limit_batch_size
from grantcast.llm.expressions import text_or_empty
from grantcast.models.log_loss import loss_terms, minimise_log_loss
from grantcast.operators.iteration import solve_on_block
from grantcast.storage import checkpoint

COMPRESSION_LEVEL = 3
WINDOW_BYTES = 512
PASSAGE_BYTES = 2_048

# Smoothing term added to the text length, so a one-byte difference has little effect on short texts.
_DAMPING_BYTES = 256
_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality classifier made of two zstandard dictionaries and a sigmoid calibration.

    The log-odds are ``intercept + slope * margin + shift * evidence``. The *evidence* grows from 0
    to 1 with text length, so very short texts fall back to the prior probability of the good class.
    """

    good: bytes
    bad: bytes
    intercept: float = 0.0
    slope: float = 0.0
    shift: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``margin``, ``evidence`` and ``score``, computed on the full ``text``.

        There is one output row per input row. Scores are between 0 and 1, and identical texts get
        identical scores. Null or empty text has zero margin and evidence. Other columns are
        ignored, and no shuffle is required.
        """
        dictionaries = self.good, self.bad

        def compute_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            compressors = list(map(_build_compressor, dictionaries))
            for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
                texts = batch["text"].to_pylist()
                good_sizes, bad_sizes = (
                    _compressed_sizes(compressor, texts) for compressor in compressors
                )
                raw_sizes = np.array(list(map(len, texts)))
                margin, evidence = np.array([bad_sizes - good_sizes, raw_sizes]) / (
                    raw_sizes + _DAMPING_BYTES
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "margin": margin, "evidence": evidence}
                )

        schema = "doc_id bigint, margin double, evidence double"
        features = _encode_documents(docs).mapInArrow(compute_features, schema)
        log_odds = (
            self.intercept + self.slope * col("margin") + self.shift * col("evidence")
        )
        return features.withColumn("score", 1 / (1 + exp(-log_odds)))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_sample_rows: int = 20_000,
    max_passages: int = 4_000,
    dictionary_bytes: int = 65_536,
    seed: int = DEFAULT_SEED,
) -> CompressionClassifier:
    """Fit a classifier on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Up to ``max_sample_rows`` labelled documents are randomly sampled. Half are split into passages,
    with up to ``max_passages`` used to train each dictionary; the other half calibrate the score.
    A document with conflicting labels is treated as bad. The score is constant if either class is
    missing, and 0.5 if there are no labels.
    """
    texts = _encode_documents(docs)
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.min("quality").alias("outcome"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(random_bits(seed, "sample", "doc_id"), "doc_id")
        .limit(max_sample_rows)
    )
    sample = checkpoint(texts.join(broadcast(sampled_labels), "doc_id"))
    is_calibration = random_bits(seed, "role", "doc_id") < 0

    passages = _split_into_passages(sample.filter(~is_calibration))
    shuffled = passages.orderBy(
        random_bits(seed, "passage", "doc_id", "place"), "passage"
    )
    good_dict, bad_dict = (
        _train_dictionary(
            shuffled.filter(f"outcome = {outcome}").limit(max_passages),
            dictionary_bytes,
        )
        for outcome in (1, 0)
    )
    classifier = CompressionClassifier(good_dict, bad_dict)

    calibration_docs = sample.filter(is_calibration)
    outcomes = calibration_docs.select("doc_id", "outcome").distinct()
    scored = (
        classifier.score(calibration_docs)
        .dropDuplicates(["doc_id"])
        .join(outcomes, "doc_id")
    )
    rows = sorted(scored.select("outcome", "margin", "evidence").collect())
    return (
        CompressionClassifier(good_dict, bad_dict, *_calibrate(np.array(rows)))
        if rows
        else classifier
    )


def _calibrate(rows: np.ndarray) -> list[float]:
    """Fit Platt scaling on (outcome, margin, evidence) rows; smoothed targets keep it finite."""
    n_good = rows[:, 0].sum()
    targets = np.where(
        rows[:, 0], (n_good + 1) / (n_good + 2), 1 / (len(rows) - n_good + 2)
    )
    prior_log_odds = float(np.log(targets.mean() / (1 - targets.mean())))

    def sum_loss_terms(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        loss, residual, curvature = loss_terms(
            prior_log_odds + features @ weights, targets
        )
        hessian = (features.T * curvature) @ features
        return np.concatenate(
            [[len(features), loss], residual @ features, hessian.ravel()]
        )

    weights, _ = solve_on_block(
        rows[:, 1:], sum_loss_terms, minimise_log_loss(np.zeros(2))
    )
    return [prior_log_odds, *weights.tolist()]


def _encode_documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )


def _split_into_passages(sample: DataFrame) -> DataFrame:
    starts = sequence(lit(1), length("text"), lit(PASSAGE_BYTES))
    passages = transform(starts, lambda start: substring("text", start, PASSAGE_BYTES))
    return sample.filter("length(text) > 0").select(
        "doc_id", "outcome", posexplode(passages).alias("place", "passage")
    )


def _train_dictionary(training_passages: DataFrame, dictionary_bytes: int) -> bytes:
    passages = [bytes(row["passage"]) for row in training_passages.collect()]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, passages, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw passages as the dictionary.
        return b"".join(passages)


def _compressed_sizes(
    compressor: zstandard.ZstdCompressor, texts: list[bytes]
) -> np.ndarray:
    def compressed_size(text: bytes) -> int:
        starts = range(0, len(text), WINDOW_BYTES)
        return sum(
            len(compressor.compress(text[start : start + WINDOW_BYTES]))
            for start in starts
        )

    return np.array(list(map(compressed_size, texts)))


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
