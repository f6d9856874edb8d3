"""Column expressions for strings and arrays. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    ifnull,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often it is referenced.

    Spark does not apply subexpression elimination to lambdas, so an array referenced inside
    ``transform`` would otherwise be recomputed for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in O(log n) passes."""

    def scan_step(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + ifnull(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
        strides = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
        return aggregate(strides, values, scan_step)

    return let(numbers, scan)


def piece_ends(pieces: Column) -> Column:
    """Return each string's end offset in the concatenated array, in ``chars`` and ``bytes``."""
    return struct(
        running_sums(transform(pieces, length)).alias("chars"),
        running_sums(transform(pieces, octet_length)).alias("bytes"),
    )


def byte_range(encoded: Column, start: Column, end: Column) -> Column:
    """Decode a UTF-8 byte slice, avoiding the scan to ``start`` that a string ``substring`` needs."""
    return substring(encoded, start + 1, end - start).cast("string")
