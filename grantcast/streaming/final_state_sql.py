"""DuckDB SQL for the expected final state of each stream once all input has been processed."""

from grantcast.conventions import FINE_POOLING_THRESHOLD, PREDICTORS
from grantcast.jobs.categories_sql import unpivot_codes_sql, pooling_cte
from grantcast.jobs.profiling_sql import COVERAGE_COUNTS

_REQUESTS = """(
    SELECT DISTINCT *, make_timestamp(epoch_us(coalesce(sent_at, logged_at))) AS utc_time
    FROM request_feed)"""

_DECISIONS = """(
    SELECT DISTINCT *, make_timestamp(epoch_us(coalesce(decided_at, logged_at))) AS utc_time
    FROM decision_feed WHERE outcome IN (0, 1))"""

CODE_COUNTS = f"""{pooling_cte(FINE_POOLING_THRESHOLD)}
SELECT predictor, code, n, granted, share >= {FINE_POOLING_THRESHOLD}::DOUBLE AS frequent FROM codes
"""

DAILY_CLASS_BALANCE = f"""
SELECT utc_time::DATE AS decision_day, count(*) FILTER (outcome = 0) AS denied,
       count(*) FILTER (outcome = 1) AS granted, avg(outcome) AS granted_share
FROM {_DECISIONS} GROUP BY decision_day
"""

DAILY_COVERAGE = f"""{pooling_cte(FINE_POOLING_THRESHOLD)}, requests AS {_REQUESTS}
SELECT request_day, predictor, {COVERAGE_COUNTS}
FROM {unpivot_codes_sql("requests", "utc_time::DATE AS request_day")}
LEFT JOIN codes USING (predictor, code) GROUP BY request_day, predictor
"""

LABELLED_REQUESTS = f"""
SELECT request.message_id AS request_message_id, decision.message_id AS decision_message_id, id,
       outcome, {", ".join(PREDICTORS)}
FROM {_REQUESTS} AS request JOIN {_DECISIONS} AS decision USING (id)
WHERE decision.utc_time BETWEEN request.utc_time AND request.utc_time + INTERVAL 168 HOUR
"""
