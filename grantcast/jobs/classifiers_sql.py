"""DuckDB reference query for the categorical naive Bayes classifier, which has a closed form."""

from grantcast.conventions import FINE_POOLING_THRESHOLD
from grantcast.jobs.categories_sql import pooling_cte

NOMINAL_BAYES_PROBABILITIES = f"""{pooling_cte(FINE_POOLING_THRESHOLD)}, likelihoods AS (
    SELECT predictor, level,
           (granted + 0.75) / sum(granted + 0.75) OVER (PARTITION BY predictor) AS if_granted,
           (n - granted + 0.75) / sum(n - granted + 0.75) OVER (PARTITION BY predictor) AS if_denied
    FROM levels
), weights AS (
    SELECT id,
           (SELECT count(*) FROM access_train WHERE outcome = 1)
               * coalesce(product(if_granted), 1) AS granted,
           (SELECT count(*) FROM access_train WHERE outcome = 0)
               * coalesce(product(if_denied), 1) AS denied
    FROM scored LEFT JOIN likelihoods USING (predictor, level) GROUP BY id
)
SELECT id, granted / (granted + denied) AS pred_1 FROM weights
"""
