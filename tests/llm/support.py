"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import re

from grantcast.functions.state import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score size spans kept n_words label bucket block target weight queue epoch position row part "
    "entry digest body record original codes group token_ids margin outcome class_id _salt _range"
).split()


def table(spark, rows, schema):
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        create_small_df(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def by_id(rows, key="doc_id"):
    """Return a mapping from key to row dict, asserting that keys are unique."""
    records = (rows.toArrow() if hasattr(rows, "toArrow") else rows).to_pylist()
    records_by_key = {record[key]: record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def sample_texts(tables):
    return {
        doc_id: row["text"] or ""
        for doc_id, row in by_id(tables.arrow("documents")).items()
    }


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def generate_prose(rng, n_words):
    """Generate a list of random words in which every fifth word is a stop word."""
    letters = rng.choice(list("abcdefghijklmnop"), (n_words, 6))
    return ["the" if i % 5 == 0 else "".join(word) for i, word in enumerate(letters)]


def generate_random_strings(rng, fragments, count, fragment_limit):
    """Generate `count` strings, each joining fewer than `fragment_limit` random fragments."""
    lengths = rng.integers(0, fragment_limit, count)
    return [
        "".join(fragments[i] for i in rng.integers(0, len(fragments), n))
        for n in lengths
    ]
