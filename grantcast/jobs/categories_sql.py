"""DuckDB reference queries for the pooling and dummy-encoding jobs."""

from grantcast.conventions import (
    COARSE_POOLING_THRESHOLD,
    FINE_POOLING_THRESHOLD,
    PREDICTORS,
)


def unpivot_codes_sql(table: str, columns: str) -> str:
    """Build a subquery that unpivots to one row per input row and predictor, keeping null codes."""
    selects = (
        f"SELECT {columns}, {index} AS place, '{name}' AS predictor, {name} AS code FROM {table}"
        for index, name in enumerate(PREDICTORS)
    )
    return f"({' UNION ALL '.join(selects)})"


def pooling_cte(threshold: float) -> str:
    """Build a WITH clause defining training ``codes``, pooled ``levels`` and ``scored`` codes."""
    return f"""
WITH codes AS (
    SELECT predictor, code, count(*) AS n, sum(outcome)::BIGINT AS granted,
           n / sum(n) OVER (PARTITION BY predictor) AS share,
           share >= {threshold}::DOUBLE
               OR row_number() OVER (PARTITION BY predictor ORDER BY n DESC, code) = 1 AS kept
    FROM {unpivot_codes_sql("access_train", "outcome")}
    WHERE outcome IN (0, 1) AND code IS NOT NULL GROUP BY predictor, code
), levels AS (
    SELECT predictor, coalesce(kept_code::VARCHAR, 'other') AS level,
           (row_number() OVER (PARTITION BY predictor ORDER BY kept_code NULLS LAST))::INT
               AS level_index,
           sum(n)::BIGINT AS n, sum(granted)::BIGINT AS granted, count(*) AS codes
    FROM (SELECT *, CASE WHEN kept THEN code END AS kept_code FROM codes)
    GROUP BY predictor, kept_code
), scored AS (
    SELECT id, place, predictor, code, kept,
           CASE WHEN kept THEN code::VARCHAR WHEN code IS NOT NULL THEN other END AS level
    FROM {unpivot_codes_sql("access_score", "id")}
    LEFT JOIN codes USING (predictor, code)
    LEFT JOIN (SELECT predictor, level AS other FROM levels WHERE level = 'other') USING (predictor)
)"""


POOLED_LEVELS = " UNION ALL ".join(
    f"""({pooling_cte(threshold)}
    SELECT {threshold}::DOUBLE AS threshold, predictor, level, level_index, n, codes FROM levels)"""
    for threshold in (COARSE_POOLING_THRESHOLD, FINE_POOLING_THRESHOLD)
)

POOLED_REQUESTS = f"""{pooling_cte(COARSE_POOLING_THRESHOLD)}
SELECT id, {", ".join(f"max(level) FILTER (predictor = '{name}') AS {name}" for name in PREDICTORS)}
FROM scored GROUP BY id
"""

REQUEST_INDICATORS = f"""{pooling_cte(COARSE_POOLING_THRESHOLD)}
SELECT id, (SELECT count(*) FROM levels WHERE level_index > 1)::INT AS width,
       coalesce(list(predictor || '_' || level ORDER BY place) FILTER (level_index > 1), [])
           AS ones,
       coalesce(list(predictor ORDER BY place) FILTER (level IS NULL), []) AS missing
FROM scored LEFT JOIN levels USING (predictor, level) GROUP BY id
"""
