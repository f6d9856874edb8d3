"""Column expressions for outcomes and predicted classes."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_labelled() -> Column:
    """Return true where the outcome is 0 or 1."""
    return expr("outcome IN (0, 1)")


def count_granted() -> Column:
    """Return an aggregate expression that counts rows with outcome 1."""
    return expr("count_if(outcome = 1)")


def count_denied() -> Column:
    """Return an aggregate expression that counts rows with outcome 0."""
    return expr("count_if(outcome = 0)")


def predict_class(probability_col: str, threshold: float = 0.5) -> Column:
    """Return 1 above the threshold, 0 at or below it, and null for a null or NaN probability."""
    return expr(f"CAST(nanvl({probability_col}, NULL) > {threshold!r}D AS INT)")
