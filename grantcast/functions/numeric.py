"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, pmod, shiftrightunsigned


def all_finite(*columns: str) -> Column:
    """Return true where none of the columns is null, NaN or infinite, else false (never null)."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    predicate = " AND ".join(f"abs({column}) < double('inf')" for column in columns)
    return expr(f"coalesce({predicate}, false)")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN abs({column}) < double('inf') THEN {column} END")


def sigmoid(log_odds: str) -> Column:
    """Convert a log-odds SQL expression to a probability."""
    return expr(f"1 / (1 + exp(-({log_odds})))")


def random_bits(seed: int, salt: str, *key_cols: str) -> Column:
    """Return 64 pseudorandom bits that depend only on the seed, the salt and the key columns.

    Unlike ``rand()``, the result is stable across task retries and repartitioning.
    """
    return expr(f"xxhash64({seed}L, '{salt}', {', '.join(key_cols)})")


def random_fraction(seed: int, salt: str, *key_cols: str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, salt, *key_cols), 11) / float(2**53)


def random_choice(num_choices: int, seed: int, salt: str, *key_cols: str) -> Column:
    """Return a deterministic, uniformly distributed integer from 1 to ``num_choices`` inclusive."""
    return (pmod(random_bits(seed, salt, *key_cols), num_choices) + 1).cast("int")
