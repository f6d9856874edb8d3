"""DuckDB reference query for the merged training table."""

from grantcast.conventions import PREDICTORS

CURRENT_TRAINING_ROWS = f"""
SELECT id, request.message_id AS request_message_id, decision.message_id AS decision_message_id,
       outcome, {", ".join(PREDICTORS)}
FROM (SELECT DISTINCT ON (id) * FROM request_feed
      ORDER BY id, coalesce(sent_at, logged_at) DESC, message_id DESC) AS request
JOIN (SELECT DISTINCT ON (id) * FROM decision_feed
      ORDER BY id, coalesce(decided_at, logged_at) DESC, message_id DESC) AS decision USING (id)
WHERE outcome IN (0, 1)
"""
