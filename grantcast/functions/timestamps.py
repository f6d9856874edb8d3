"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, trunc

MICROS_PER_HOUR = 3_600_000_000


def period_number(timestamp_col: str, period_hours: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    micros = f"unix_micros({timestamp_col})"
    period_micros = period_hours * MICROS_PER_HOUR
    return expr(f"({micros} - pmod({micros}, {period_micros}L)) DIV {period_micros}L")


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp_col, 24).cast("int"))


def utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday of the UTC week containing the timestamp."""
    return trunc(utc_day(timestamp_col), "week")
