"""DuckDB reference queries for the scaling and density jobs."""

from grantcast.conventions import MEASURES

_TRAINING_CTE = f"""
WITH training AS (
    SELECT * FROM access_measures
    WHERE outcome IN (0, 1) AND {" AND ".join(f"isfinite({name})" for name in MEASURES)}
)"""

_Z_SCORE = """
    CASE WHEN isfinite({name}) THEN coalesce(
        ({name} - (SELECT avg({name}) FROM training))
            / (SELECT nullif(stddev_samp({name}), 0) FROM training), 0) END AS {name}"""

STANDARDIZED_MEASURES = f"""{_TRAINING_CTE}
SELECT row_id, {",".join(_Z_SCORE.format(name=name) for name in MEASURES)} FROM access_measures
"""

CLASS_DENSITIES = f"""{_TRAINING_CTE}, observed AS (
    SELECT outcome, unnest({list(MEASURES)}) AS measure, unnest([{", ".join(MEASURES)}]) AS v
    FROM training
), curves AS (
    SELECT measure, outcome, min(v) AS low, max(v) AS high,
           0.9 * pow(count(*), -0.2) * coalesce(
               nullif(least(stddev_samp(v),
                            (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / 1.34), 0),
               nullif(stddev_samp(v), 0), nullif(abs(low), 0), 1) AS bandwidth
    FROM observed GROUP BY measure, outcome HAVING count(*) >= 2
), grid AS (
    SELECT *, low - 3 * bandwidth + (point - 1) * (high - low + 6 * bandwidth) / 511 AS x
    FROM (SELECT *, unnest(range(1, 513))::INT AS point FROM curves)
)
SELECT measure, outcome, point, bandwidth, x,
       CASE WHEN kernel >= 1e-15 THEN kernel / bandwidth ELSE 0 END AS density
FROM (
    SELECT measure, outcome, point, bandwidth, x,
           avg(exp(-pow((x - v) / bandwidth, 2) / 2)) / sqrt(2 * pi()) AS kernel
    FROM grid JOIN observed USING (measure, outcome) GROUP BY ALL)
"""
