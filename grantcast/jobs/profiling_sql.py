"""DuckDB reference queries for the profiling jobs."""

from grantcast.conventions import COARSE_POOLING_THRESHOLD, FINE_POOLING_THRESHOLD
from grantcast.jobs.categories_sql import pooling_cte

COVERAGE_COUNTS = """
    count(*) FILTER (code IS NULL) AS null_rows,
    count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept) AS rare_rows,
    count(code) FILTER (kept IS NULL) AS unseen_rows"""

CLASS_BALANCE = f"""{pooling_cte(COARSE_POOLING_THRESHOLD)}
SELECT outcome, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       (SELECT count(*) FROM levels WHERE level_index > 1)::INT AS indicators
FROM access_train WHERE outcome IN (0, 1) GROUP BY outcome
"""

CODE_LEVELS = f"""{pooling_cte(FINE_POOLING_THRESHOLD)}
SELECT predictor, code::VARCHAR AS level,
       row_number() OVER (PARTITION BY predictor ORDER BY code) AS level_index, n, granted, share
FROM codes
"""

SCORING_COVERAGE = f"""{pooling_cte(FINE_POOLING_THRESHOLD)}
SELECT predictor, {COVERAGE_COUNTS}, count(DISTINCT code) FILTER (kept IS NULL) AS unseen_codes
FROM scored GROUP BY predictor
"""
