"""Test token counts and byte-level token IDs against the reference tokenizer libraries."""

import base64
import json
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from grantcast.functions.state import create_small_df
from grantcast.llm import jobs
from grantcast.llm.byte_bpe import SPLIT_PATTERN, ByteCodec, decode_tokens, encode_texts
from grantcast.llm.token_counts import TokenCounter, count_tokens
from grantcast.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    by_id,
    documents,
    generate_random_strings,
    sample_texts,
    sha256,
)

PIECES = [
    *"aeinrst AZ19.,'\n\t\r\x00\x1c\x85\xa0\u2028\u3000\u0301ßİΣé漢😀",
    *(
        "  ",
        "'s",
        "'LL",
        " the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.fixture
def odd_texts(random):
    long_texts = [
        "ab" * 30_000,
        "word, " * 30_000,
        " " * 5_000 + "x",
        "x" + "\n " * 3_000,
    ]
    return [
        None,
        "",
        "same",
        "same",
        *long_texts,
        *generate_random_strings(random, PIECES, 1_500, 40),
    ]


@pytest.fixture(scope="module")
def byte_library():
    lines = Path(vocabulary_path(jobs.BYTE_VOCABULARY)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_counts(name, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_token_counts_job_matches_reference(tables):
    texts = sample_texts(tables)
    result = by_id(tables.run(jobs.token_counts))
    counts = reference_token_counts(jobs.WORD_VOCABULARY, texts.values())
    for (doc_id, text), count in zip(texts.items(), counts):
        assert list(result[doc_id].values()) == [
            doc_id,
            len(text.encode()),
            count,
            count > 2048,
        ]


@pytest.mark.parametrize("name", [jobs.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_counts_match_reference_on_edge_cases(spark, odd_texts, name):
    result = by_id(count_tokens(documents(spark, odd_texts), vocabulary_path(name)))
    counts = [result[doc_id]["n_tokens"] for doc_id in range(len(odd_texts))]
    assert counts == reference_token_counts(name, odd_texts)


def test_rejects_unsupported_tokenizer():
    config = json.loads(Path(vocabulary_path(jobs.WORD_VOCABULARY)).read_bytes())
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        TokenCounter(json.dumps(config).encode()).check_supported()


def test_token_digests_job_matches_reference(tables, byte_library):
    result = by_id(tables.run(jobs.token_digests))
    for doc_id, text in sample_texts(tables).items():
        token_ids = byte_library.encode_ordinary(text)
        expected = [
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(text),
        ]
        assert list(result[doc_id].values()) == expected


def test_segmented_encoding_matches_reference_and_round_trips(
    spark, odd_texts, byte_library
):
    ranks_path = vocabulary_path(jobs.BYTE_VOCABULARY)
    encoded = encode_texts(documents(spark, odd_texts), ranks_path, segment_chars=1)
    result = by_id(decode_tokens(encoded, ranks_path))
    for doc_id, text in enumerate(odd_texts):
        assert result[doc_id]["token_ids"] == byte_library.encode_ordinary(text or "")
        assert result[doc_id]["decoded"] == (text or "").encode()


def test_encodes_whitespace_run_exceeding_tiktoken_limit():
    codec = ByteCodec(Path(vocabulary_path(jobs.BYTE_VOCABULARY)).read_bytes())
    text = "a" + " " * 1_100_000 + "b"
    token_ids = codec.encode(text)
    assert codec.decode(token_ids) == text.encode()
    assert codec.decode(token_ids[-1:]) == b" b"


def test_decoding_preserves_partial_utf8_and_skips_nulls(spark, byte_library):
    first_token = byte_library.encode_ordinary("漢")[0]
    rows = [(0, [first_token]), (1, None), (2, [None, first_token])]
    encoded = create_small_df(spark, rows, "doc_id bigint, token_ids array<int>")
    result = by_id(decode_tokens(encoded, vocabulary_path(jobs.BYTE_VOCABULARY)))
    partial_bytes = byte_library.decode_single_token_bytes(first_token)
    assert len(partial_bytes) < 3
    assert [result[doc_id]["decoded"] for doc_id in range(3)] == [
        partial_bytes,
        b"",
        partial_bytes,
    ]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert count_tokens(docs, vocabulary_path(jobs.WORD_VOCABULARY)).collect() == []
    assert jobs.tokenize_and_verify(docs).collect() == []
