"""DuckDB reference queries for the CSV ingestion jobs."""

from grantcast.conventions import PREDICTORS

# Parse each line into fields, join them to their headers, and flag malformed records.
_PARSED_CTE = r"""
WITH content AS (
    SELECT source, file_id, line_no, text,
           row_number() OVER (PARTITION BY source, file_id ORDER BY line_no) - 1 AS record_no,
           regexp_extract_all(',' || text, ',((?:[^,"]|"[^"]*"?)*)', 1) AS raw
    FROM (
        SELECT *, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS text
        FROM (SELECT 'train' AS source, * FROM train_lines
              UNION ALL SELECT 'score', * FROM score_lines))
    WHERE trim(text, ' ') <> ''
), fields AS (
    SELECT source, file_id, line_no, record_no, column_no,
           regexp_replace(trim(field, ' '), '(?s)^"(.*)"$', '\1') AS field
    FROM (SELECT *, unnest(raw) AS field, generate_subscripts(raw, 1) AS column_no FROM content)
), headers AS (
    SELECT source, file_id, column_no, field AS name,
           CASE WHEN column_no = min(column_no) OVER (PARTITION BY source, file_id, lower(field))
                THEN lower(field) END AS known_as
    FROM fields WHERE record_no = 0
), records AS (
    SELECT source, file_id, line.line_no, line.record_no,
           CASE WHEN len(string_split(line.text, '"')) % 2 = 0 THEN 'open_quote'
                WHEN len(line.raw) <> len(header.raw) THEN 'field_count' END AS defect
    FROM content AS line JOIN content AS header USING (source, file_id)
    WHERE header.record_no = 0 AND line.record_no > 0
), cells AS (
    SELECT source, file_id, line_no, column_no, known_as,
           CASE WHEN field NOT IN ('', 'NA') THEN field END AS found,
           CASE WHEN regexp_full_match(field, '[+-]?[0-9]{1,18}(\.0*)?')
                THEN split_part(field, '.', 1)::BIGINT END AS number
    FROM fields JOIN records USING (source, file_id, line_no)
    JOIN headers USING (source, file_id, column_no)
    WHERE defect IS NULL
)"""

_CODES = ", ".join(
    f"max(number) FILTER (known_as = '{name}') AS {name}" for name in PREDICTORS
)

TRAINING_RECORDS = f"""{_PARSED_CTE}
SELECT file_id, line_no,
       (max(number) FILTER (known_as = 'action' AND number IN (0, 1)))::INT AS outcome, {_CODES}
FROM records LEFT JOIN cells USING (source, file_id, line_no)
WHERE source = 'train' GROUP BY file_id, line_no
"""

ACCEPTED_TRAINING_RECORDS = (
    f"SELECT * FROM ({TRAINING_RECORDS}) WHERE outcome IS NOT NULL"
)

SCORING_RECORDS = f"""{_PARSED_CTE}
SELECT file_id, record_no, line_no, max(number) FILTER (known_as = 'id') AS id, {_CODES},
       defect IS NOT NULL AS broken
FROM records LEFT JOIN cells USING (source, file_id, line_no)
WHERE source = 'score' GROUP BY file_id, record_no, line_no, defect
"""

COLUMN_PROFILES = rf"""{_PARSED_CTE}
SELECT source, file_id, column_no::INT AS column_no, name,
       CASE WHEN count(found) = 0 THEN 'empty'
            WHEN count(found) = count(number) THEN 'bigint'
            WHEN bool_and(regexp_full_match(found, '[+-]?[0-9]+(\.[0-9]*)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       CASE WHEN lower(name) = 'action' THEN 'outcome'
            WHEN lower(name) = 'id' THEN 'id'
            WHEN inferred_type IN ('bigint', 'double') THEN 'numeric_predictor'
            ELSE 'nominal_predictor' END AS role,
       count(line_no) - count(found) AS missing
FROM headers LEFT JOIN cells USING (source, file_id, column_no)
GROUP BY source, file_id, column_no, name
"""

PARSING_PROBLEMS = f"""{_PARSED_CTE}
SELECT source, file_id, line_no, '*' AS column_name, defect AS problem, NULL::VARCHAR AS found
FROM records WHERE defect IS NOT NULL
UNION ALL
SELECT source, file_id, line_no, known_as, 'not_integer', found
FROM cells
WHERE found IS NOT NULL AND number IS NULL
  AND (known_as IN {PREDICTORS} OR known_as = 'id' AND source = 'score')
UNION ALL
SELECT source, file_id, line_no, 'action', 'bad_outcome', found
FROM records
LEFT JOIN (SELECT * FROM cells WHERE known_as = 'action') USING (source, file_id, line_no)
WHERE source = 'train' AND defect IS NULL AND (number IN (0, 1)) IS NOT TRUE
"""

BOUND_PREDICTIONS = f"""
SELECT file_id, record_no, id, pred_1 AS action,
       CASE WHEN NOT isnan(pred_1) THEN (pred_1 > 0.5)::INT END AS pred_class
FROM (SELECT *, count(*) OVER (PARTITION BY file_id) AS size FROM ({SCORING_RECORDS}))
JOIN (SELECT *, count(*) OVER (PARTITION BY file_id) AS size,
             row_number() OVER (PARTITION BY file_id ORDER BY seq_no) AS record_no
      FROM outside_probs) USING (file_id, size, record_no)
"""

SUBMISSION_LINES = f"""
SELECT file_id, record_no + 1 AS out_line, id, action FROM ({BOUND_PREDICTIONS})
"""
