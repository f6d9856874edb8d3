"""Text profiles for near-duplicate linking: TF-IDF weighted shingle sets and their LSH bands."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from grantcast.conventions import DEFAULT_SEED
from grantcast.llm.batches import to_lists
from grantcast.llm.expressions import text_or_empty
from grantcast.llm.groups import shuffle_partitions
from grantcast.llm.shingles import ShingledBlock, map_shingled_blocks
from grantcast.llm.weighted_minhash import BandSampler

_PROFILE_SCHEMA = (
    "doc_id bigint, first_id bigint, fingerprint binary, total double, reach double, "
    "rarity double, keys array<bigint>, weights array<float>, bands array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and candidate generation settings for near-duplicate detection.

    Each text is a set of shingles of ``shingle_words`` lowercased words. Two texts are near
    duplicates if their weighted Jaccard similarity is at least ``threshold``. Given N documents, a
    shingle with term frequency tf and document frequency df has the weight
    ``tf * (idf_floor + (1 - idf_floor) * ln(N / df) / ln(N))``. Without the floor, a heavily
    duplicated text would have negligible weight compared with a one-word edit.

    Texts are compared if they match in any of ``bands`` LSH bands of ``band_samples`` samples. The
    defaults miss one in 20,000 pairs exactly at the threshold, and far fewer above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    bands: int = 25
    band_samples: int = 5
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.idf_floor <= 1):
            raise ValueError("threshold and idf_floor must be above 0 and at most 1")

    @property
    def least_overlap(self) -> float:
        """Minimum overlap as a fraction of two sets' summed weights, less a rounding tolerance."""
        return self.threshold / (1 + self.threshold) * (1 - 1e-9)

    def idf(self, doc_frequency: np.ndarray, num_docs: int) -> np.ndarray:
        """Return the IDF weight per shingle occurrence for the given document frequencies."""
        return 1 - (1 - self.idf_floor) * np.log(doc_frequency) / math.log(
            max(num_docs, 2)
        )


def profile_texts(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build one profile row per document with a non-null ID.

    ``first_id`` is the first document in the block with the same word sequence. Only that document
    has a ``fingerprint``, and only it may have ``bands`` and the ``keys`` and ``weights`` of the
    shingles shared with other documents. ``total`` is the weight of all shingles and ``rarity`` is
    their mean IDF. A text's overlap is bounded by its shared weight, so it can only match texts
    whose total is at most its ``reach``. If that rules out every match, it has no bands.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    num_docs, total_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    num_buckets = max(
        math.ceil((total_bytes or 0) / block_bytes),
        shuffle_partitions(docs.sparkSession),
    )
    profiler = _Profiler(similarity, num_docs)
    return map_shingled_blocks(
        texts,
        profiler.profile,
        _PROFILE_SCHEMA,
        similarity.shingle_words,
        block_bytes,
        num_buckets,
    )


@dataclass
class _Profiler:
    similarity: SimilarityConfig
    documents: int

    def profile(self, block: ShingledBlock) -> pa.Table:
        idf = self.similarity.idf(block.frequency, self.documents)
        weight = (block.count * idf).astype(np.float32)
        is_shared = block.frequency > 1
        total_weight = np.bincount(block.document, weight)
        unshared_weight = np.bincount(block.document, weight * ~is_shared)
        _, first_indices, inverse_indices = np.unique(
            block.fingerprints, True, True, axis=0
        )
        is_first = first_indices[inverse_indices] == np.arange(len(total_weight))
        is_candidate = is_first & (
            unshared_weight <= (1 - self.similarity.threshold + 1e-9) * total_weight
        )

        postings = np.flatnonzero(is_shared & is_candidate[block.document])
        postings = postings[np.argsort(block.document[postings], kind="stable")]
        offsets = np.cumsum(
            np.bincount(block.document[postings], minlength=len(total_weight))
        )[:-1]
        keys = np.split(block.key[postings], offsets)
        weights = np.split(weight[postings], offsets)
        bands = map(
            self._bands,
            keys,
            weights,
            block.fingerprints.view(np.uint64)[:, 0],
            unshared_weight,
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "first_id": block.doc_ids[first_indices[inverse_indices]],
                "fingerprint": pa.array(
                    list(map(bytes, block.fingerprints)), mask=~is_first
                ),
                "total": total_weight,
                "reach": (total_weight - unshared_weight)
                / self.similarity.least_overlap
                - total_weight,
                "rarity": total_weight / np.bincount(block.document, block.count),
                "keys": to_lists(keys, np.int64),
                "weights": to_lists(weights, np.float32),
                "bands": to_lists(list(bands), np.int64),
            }
        )

    def _bands(
        self,
        keys: np.ndarray,
        weights: np.ndarray,
        unshared_key: np.uint64,
        unshared_weight: float,
    ) -> np.ndarray:
        if not len(keys):
            return keys
        # Collapsing unshared shingles into one key with their total weight preserves similarity.
        if unshared_weight > 0:
            keys = np.append(keys, unshared_key)
            weights = np.append(weights, np.float32(unshared_weight))
        return self._sampler.band_keys(keys, weights)

    @cached_property
    def _sampler(self) -> BandSampler:
        similarity = self.similarity
        return BandSampler(similarity.bands, similarity.band_samples, similarity.seed)
