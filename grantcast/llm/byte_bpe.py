"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from grantcast.functions.memory import release_memory_after_task
from grantcast.llm.batches import limit_batch_size, to_lists
from grantcast.llm.expressions import text_or_empty
from grantcast.llm.vocabularies import SAFE_SPLIT_PATTERN, broadcast_vocabulary

# Pre-tokenization pattern; BPE merges are applied to each match separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SEGMENT_CHARS = 16_384
_BATCH_SIZE = 1 << 20
_ENCODED_SCHEMA = "token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"

# Long matches of ``\s+(?!\S)``. Exclude \x1c-\x1f, which are whitespace in Python but not tiktoken.
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE})({_WHITESPACE}{{1000,}})(?![\S\x1c-\x1f])"
)


def encode_texts(
    docs_df: DataFrame,
    rank_file: str,
    segment_chars: int = SEGMENT_CHARS,
    and_decode: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize the full ``text`` and return ``doc_id`` and ``token_ids`` for each input row.

    Special token strings are treated as ordinary text. Null or empty text yields no ids. Long text
    is encoded in segments of about ``segment_chars``, split at guaranteed token boundaries so the
    ids match those of the unsplit text. Other columns are dropped unless listed in ``keep``. No
    shuffle is required.

    ``and_decode`` adds the output of ``decode_tokens`` without needing a second Python worker.
    """
    ranks = broadcast_vocabulary(docs_df.sparkSession, rank_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        codec = ByteCodec(ranks.value, segment_chars)
        for batch in limit_batch_size(batches, "text", _BATCH_SIZE):
            ids = [codec.encode(text) for text in batch["text"].to_pylist()]
            columns = {name: batch[name] for name in ("doc_id", *keep)}
            columns["token_ids"] = to_lists(ids, np.int32)
            if and_decode:
                columns["decoded"] = pa.array(map(codec.decode, ids), pa.binary())
            yield pa.record_batch(columns)

    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), *keep, text_or_empty().alias("text")
    )
    passthrough_schema = texts_df.drop("text").schema.toNullable().toDDL()
    return texts_df.mapInArrow(
        encode_batches,
        f"{passthrough_schema}, {_DECODED_SCHEMA if and_decode else _ENCODED_SCHEMA}",
    )


def decode_tokens(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode token ids to raw bytes, returning ``doc_id``, ``token_ids`` and ``decoded``.

    The bytes may be invalid UTF-8, since a token can end mid-character. Null lists are treated as
    empty and null ids are skipped; out-of-vocabulary ids raise an error. Other columns are ignored.
    """
    ranks = broadcast_vocabulary(encoded_df.sparkSession, rank_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        codec = ByteCodec(ranks.value)
        for batch in limit_batch_size(batches, "token_ids", _BATCH_SIZE):
            id_arrays = (
                ids.values.drop_null().to_numpy() for ids in batch["token_ids"]
            )
            decoded = [codec.decode(ids) for ids in id_arrays]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    ids = coalesce("token_ids", array()).cast("array<int>").alias("token_ids")
    tokens_df = encoded_df.select(col("doc_id").cast("bigint"), ids)
    return tokens_df.mapInArrow(decode_batches, f"doc_id bigint, {_DECODED_SCHEMA}")


class ByteCodec:
    """A tiktoken wrapper built from the contents of a rank file; supports text of any length."""

    def __init__(self, rank_data: bytes, segment_chars: int = SEGMENT_CHARS):
        lines = map(bytes.split, filter(None, rank_data.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._segment_chars = segment_chars
        self._splitting = self._encoding(SPLIT_PATTERN)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids."""
        parts, start = [], 0
        while boundary := SAFE_SPLIT_PATTERN.search(text, start + self._segment_chars):
            parts += self._encode_segment(text[start : boundary.start()])
            start = boundary.start()
        return np.concatenate(parts + self._encode_segment(text[start:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes."""
        return self._splitting.decode_bytes(ids.tolist())

    def _encode_segment(self, segment: str) -> list[np.ndarray]:
        # Very long whitespace runs overflow tiktoken's regex stack, so they skip pre-tokenization.
        is_oversized = len(segment) > 2 * self._segment_chars
        pieces = _LONG_WHITESPACE_PATTERN.split(segment) if is_oversized else [segment]
        return [
            np.array(
                (self._whole if i % 2 else self._splitting).encode_ordinary(piece),
                np.int32,
            )
            for i, piece in enumerate(pieces)
        ]

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
