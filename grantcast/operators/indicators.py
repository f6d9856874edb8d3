"""One-hot encode pooled levels as indicator features, dropping each predictor's first level."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from grantcast.functions.state import quoted, sql_literal
from grantcast.operators.pooling import LevelLookup, Pool, apply_pools

# Sentinel index for a baseline level or null code, for which no indicator is set.
NO_INDICATOR = 0


def indicator_names(pools: Mapping[str, Pool]) -> list[str]:
    """Return all indicator names, such as ``dept_id_4100``, in column order."""
    return [
        f"{name}_{level}" for name, pool in pools.items() for level in pool.levels[1:]
    ]


def build_indicator_lookups(pools: Mapping[str, Pool]) -> dict[str, LevelLookup]:
    """Map each level to its 1-based index among all indicators, as a compact model input."""
    lookups, offset = {}, 0
    for name, pool in pools.items():
        indices = range(offset + 1, offset + len(pool.levels))
        lookups[name] = pool.assign([NO_INDICATOR, *indices], NO_INDICATOR)
        offset += len(indices)
    return lookups


def to_indicator_columns(df: DataFrame, pools: Mapping[str, Pool]) -> DataFrame:
    """Replace predictors with 0/1 indicator columns, null where the predictor has no level."""
    passthrough_cols = [quoted(column) for column in df.columns if column not in pools]
    indicator_exprs = [
        f"tinyint({quoted(name)} = {sql_literal(level)}) AS {quoted(f'{name}_{level}')}"
        for name, pool in pools.items()
        for level in pool.levels[1:]
    ]
    return apply_pools(df, pools).selectExpr(*passthrough_cols, *indicator_exprs)


def to_sparse_indicators(df: DataFrame, pools: Mapping[str, Pool]) -> DataFrame:
    """Encode rows as ``width``, active indicators (``ones``) and ``missing`` predictors."""
    passthrough_cols = [quoted(column) for column in df.columns if column not in pools]
    active_exprs, missing_exprs = [], []
    for name, pool in pools.items():
        level = quoted(name)
        baseline = sql_literal(next(iter(pool.levels), ""))
        active_exprs.append(
            f"IF({level} != {baseline}, {sql_literal(f'{name}_')} || {level}, NULL)"
        )
        missing_exprs.append(f"IF({level} IS NULL, {sql_literal(name)}, NULL)")
    return apply_pools(df, pools).selectExpr(
        *passthrough_cols,
        f"{len(indicator_names(pools))} AS width",
        f"array_compact(array({', '.join(active_exprs)})) AS ones",
        f"array_compact(array({', '.join(missing_exprs)})) AS missing",
    )
