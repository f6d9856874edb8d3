"""Count byte-pair encoding (BPE) tokens without materializing them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from grantcast.llm.batches import limit_batch_size
from grantcast.llm.expressions import text_or_empty
from grantcast.llm.vocabularies import split_into_words, broadcast_vocabulary

# Bytes of text per batch. Tokens are counted once per distinct word in a batch.
_BATCH_BYTES = 1 << 25
_PIECE_CACHE_SIZE = 1 << 19
# Sentinel for symbols removed by a merge and for word boundaries.
_REMOVED_SYMBOL = -1

# Tokenizer settings that affect token counts but are not implemented here.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "byte_fallback",
    "ignore_merges",
    "continuing_subword_prefix",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for the full ``text``, one row per input row.

    ``tokenizer_file`` is a BPE model in the ``tokenizers`` JSON format. Counts match that library
    with no token insertion, truncation or padding; a special token in the text counts as one. Null
    or empty text has no tokens. A word of n symbols takes O(n log n) time, so texts may be of any
    length. Other columns are ignored, and no shuffle is required.
    """
    tokenizer_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_file)
    TokenCounter(tokenizer_broadcast.value).check_supported()

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_broadcast.value)
        for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
            counts = pa.array(counter.count(batch["text"]))
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    texts = docs.select(
        col("doc_id").cast("bigint"),
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        text_or_empty().alias("text"),
    )
    return texts.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def count_merges(
    symbols: list[int],
    ranks: Sequence[Mapping[int, int]],
    merged_symbols: Sequence[int],
) -> int:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the merge count.

    ``ranks[left][right]`` is the rank of a pair, and ``merged_symbols[rank]`` is the symbol it
    produces. Symbols form a linked list, and candidate pairs are stored in a heap as
    ``rank * size + position``. Stale entries, whose pair no longer has that rank, are skipped.
    """
    size = len(symbols)
    heap = [
        rank * size + left
        for left in range(size - 1)
        if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
    ]
    heapify(heap)
    symbols, num_merges = [*symbols, _REMOVED_SYMBOL], 0
    next_index = [*range(1, size + 2)]
    prev_index = [*range(-1, size)]
    while heap:
        rank, left = divmod(heappop(heap), size)
        right = next_index[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        merged = merged_symbols[rank]
        previous = prev_index[left]
        following = next_index[right]
        symbols[left], symbols[right] = merged, _REMOVED_SYMBOL
        next_index[left], prev_index[following] = following, left
        num_merges += 1
        if (rank := ranks[symbols[previous]].get(merged)) is not None:
            heappush(heap, rank * size + previous)
        if (rank := ranks[merged].get(symbols[following])) is not None:
            heappush(heap, rank * size + left)
    return num_merges


class TokenCounter:
    """BPE token counter that uses the normalizer and pre-tokenizer from a tokenizer file."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        self._model = config["model"]
        self._added = config["added_tokens"]
        if self._model.get("type", "BPE") != "BPE" or not config.get("pre_tokenizer"):
            raise ValueError("only BPE tokenizers with a pre-tokenizer are supported")
        self._ids = self._model["vocab"]
        self._results = []
        # The extra last entry stays empty so that lookups for _REMOVED_SYMBOL (-1) find no merge.
        self._ranks = [{} for _ in range(max(self._ids.values()) + 2)]
        for rank, merge in enumerate(self._model.pop("merges", ())):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[self._ids[left]][self._ids[right]] = rank
            self._results.append(self._ids[left + right])
        self._word_end = self._model.get("end_of_word_suffix") or ""
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        longest_first = sorted(
            (token["content"] for token in self._added), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._piece_tokens = lru_cache(_PIECE_CACHE_SIZE)(self._count_piece)

    def check_supported(self) -> None:
        """Raise ``ValueError`` if the tokenizer uses settings that would give incorrect counts."""
        flags = [
            *_UNSUPPORTED_ADDED_TOKEN_OPTIONS,
            *(["normalized"] if self._normalizer is not None else []),
        ]
        unsupported = [
            name for name in _UNSUPPORTED_MODEL_OPTIONS if self._model.get(name)
        ]
        unsupported += [
            flag for flag in flags if any(token[flag] for token in self._added)
        ]
        sample_text = "It's 12.\nA  b, c?!\n\n d"
        words = split_into_words(pa.array([sample_text]))[0].to_pylist()
        if [piece for word in words for piece in self._pieces(word)] != self._pieces(
            sample_text
        ):
            unsupported.append("pieces that span words")
        added_tokens = pa.array(
            [f"  {token['content']}" for token in self._added] or [""]
        )
        if any(
            len(split_into_words(added_tokens[i : i + 1])[0]) > 1
            for i in range(len(added_tokens))
        ):
            unsupported.append("added tokens that span words")
        if unsupported:
            raise ValueError(
                f"unsupported tokenizer settings: {', '.join(unsupported)}"
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        words, offsets = split_into_words(texts)
        words = words.dictionary_encode()
        count_piece_tokens = self._piece_tokens

        def count_word_tokens(word: str) -> int:
            segments = self._special.split(word)
            piece_counts = [
                count_piece_tokens(piece)
                for segment in segments
                for piece in self._pieces(segment)
            ]
            return sum(piece_counts) + len(segments) - 1

        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        tokens_per_word = np.fromiter(map(count_word_tokens, distinct_words), np.int64)
        cumulative_counts = np.append(
            0, tokens_per_word[words.indices.to_numpy()].cumsum()
        )
        return np.diff(cumulative_counts[offsets])

    def _pieces(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [piece for piece, _ in self._splitter.pre_tokenize_str(text)]

    def _count_piece(self, piece: str) -> int:
        symbol_ids = map(self._ids.get, [*piece[:-1], piece[-1:] + self._word_end])
        symbols = [symbol for symbol in symbol_ids if symbol is not None]
        return len(symbols) - count_merges(symbols, self._ranks, self._results)
