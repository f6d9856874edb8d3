"""Assign column roles and conform input tables to the schema that recipes expect."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, when
from pyspark.sql.types import FractionalType, IntegralType, NumericType

from grantcast.functions.state import quoted
from grantcast.storage import checkpoint

_NON_PREDICTOR_COLUMNS = ("row_id", "outcome", "fold")


def get_predictors(df: DataFrame) -> list[str]:
    """Return all column names of a training table except the key, outcome and fold."""
    return [column for column in df.columns if column not in _NON_PREDICTOR_COLUMNS]


def get_numeric_predictors(df: DataFrame) -> list[str]:
    """Return the names of the numeric predictors."""
    return [name for name in get_predictors(df) if _has_type(df, name, NumericType)]


def get_nominal_predictors(df: DataFrame) -> list[str]:
    """Return the names of the non-numeric predictors."""
    return [name for name in get_predictors(df) if not _has_type(df, name, NumericType)]


def as_training_table(
    df: DataFrame, outcome_col: str, key_col: str | None = None
) -> DataFrame:
    """Standardise the ``outcome`` and ``row_id`` columns. Outcomes other than 0 or 1 become null.

    Without ``key_col``, a surrogate key is generated and checkpointed so it is stable on retries.
    """
    numeric_outcome = F.col(quoted(outcome_col)).try_cast("double")
    row_id = (
        F.col(quoted(key_col)).cast("bigint")
        if key_col
        else monotonically_increasing_id()
    )
    train_df = df.select(
        row_id.alias("row_id"),
        when(numeric_outcome.isin(0, 1), numeric_outcome.cast("int")).alias("outcome"),
        *map(quoted, df.drop(outcome_col, key_col or outcome_col).columns),
    )
    return train_df if key_col else checkpoint(train_df)


def as_categories(
    df: DataFrame, predictors: Sequence[str], as_text: bool = False
) -> DataFrame:
    """Cast the predictors to BIGINT if all are integral and ``as_text`` is false, else to STRING.

    Whole numbers are formatted without decimals, so ``1200`` and ``1200.0`` map to the same code.
    """
    if not as_text and all(_has_type(df, name, IntegralType) for name in predictors):
        return convert_columns(df, predictors, lambda col: col.cast("bigint"))
    fractional_cols = [
        name for name in predictors if _has_type(df, name, FractionalType)
    ]
    df = convert_columns(df, fractional_cols, _number_as_text)
    return convert_columns(df, predictors, lambda col: col.cast("string"))


def convert_columns(
    df: DataFrame, columns: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``convert`` to each of the given columns in a single projection."""
    return df.withColumns({name: convert(F.col(quoted(name))) for name in columns})


def _number_as_text(number: Column) -> Column:
    as_bigint = number.try_cast("bigint")
    return when(as_bigint == number, as_bigint.cast("string")).otherwise(
        number.cast("string")
    )


def _has_type(df: DataFrame, column: str, data_type: type) -> bool:
    return isinstance(df.schema[column].dataType, data_type)
