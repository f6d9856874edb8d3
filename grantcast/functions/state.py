"""Make small amounts of fitted state available to column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, try_element_at
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def sql_literal(value: int | str) -> str:
    """Format an integer or string as a SQL literal."""
    if isinstance(value, int):
        return f"{value}L"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, sent directly to the JVM without a Python task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def constant_subquery(spark: SparkSession, value: Any, data_type: str) -> Column:
    """Wrap a nested constant in a scalar subquery.

    Unlike a literal, the value is not inlined in the query plan, so planning is fast and the
    generated code is reused across fits.
    """
    return create_small_df(spark, [(value,)], f"value {data_type}").scalar()


def with_split_state(
    df: DataFrame,
    states: Mapping[int, Any],
    data_type: str,
    column_exprs: Mapping[str, str],
) -> DataFrame:
    """Add or replace columns using SQL where ``_state`` is the fitted state of the row's split."""
    state_by_split = constant_subquery(
        df.sparkSession, list(states.items()), f"map<int, {data_type}>"
    )
    return (
        df.withColumn("_state", try_element_at(state_by_split, "split"))
        .withColumns({name: expr(sql) for name, sql in column_exprs.items()})
        .drop("_state")
    )
