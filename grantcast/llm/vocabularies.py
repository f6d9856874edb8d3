"""Shared tokenization helpers for loading vocabulary files and finding safe split points."""

from __future__ import annotations

import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

# In the supported vocabularies, no token crosses from non-whitespace into a space or newline.
SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)(?=[ \n])")

# Lookup table indexed by the bytes before and after a split point.
_CAN_SPLIT_BETWEEN = np.zeros((256, 256), bool)
_CAN_SPLIT_BETWEEN[0x21:, list(b" \n")] = True
_CAN_SPLIT_BETWEEN[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_WHITESPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts at safe split points and between a letter and punctuation (zero-copy).

    Returns the words, each with its leading whitespace, and the offset of each text's first word,
    followed by the total word count.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    splits = 2 + np.flatnonzero(_CAN_SPLIT_BETWEEN[data[1:-1], data[2:]])
    splits = splits[
        ~np.isin(
            data[splits - 2].astype(np.uint16) << 8 | data[splits - 1],
            _MULTIBYTE_WHITESPACE_SUFFIXES,
        )
    ]
    insert_indices = splits.searchsorted(text_offsets - text_offsets[0])
    splits = np.insert(splits + text_offsets[0], insert_indices, text_offsets)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data_buffer
    )
    return words, insert_indices + np.arange(len(insert_indices))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary file's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file from the driver so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())
