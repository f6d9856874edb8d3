"""DuckDB reference queries for the jobs that evaluate logged predictions."""

# Compute AUC with the rank-sum formula, assigning tied scores their mean rank.
FOLD_AUCS = """
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, config, fold ORDER BY pred_1)
              + (count(*) OVER (PARTITION BY run_id, config, fold, pred_1) - 1) / 2 AS mean_rank
    FROM (SELECT DISTINCT * FROM assessment_log) WHERE outcome IN (0, 1) AND NOT isnan(pred_1)
)
SELECT run_id, config, fold,
       count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
       (avg(mean_rank) FILTER (outcome = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc
FROM (SELECT DISTINCT run_id, config, fold FROM assessment_log)
LEFT JOIN ranked USING (run_id, config, fold) GROUP BY run_id, config, fold
"""

CANDIDATE_RANKING = f"""
WITH candidates AS (
    SELECT run_id, config, count(roc_auc)::INT AS folds, avg(roc_auc) AS mean_auc,
           stddev_samp(roc_auc) / sqrt(folds) AS std_err,
           max(avg(roc_auc)) OVER (PARTITION BY run_id) - mean_auc <= 1e-9 AS at_top
    FROM ({FOLD_AUCS}) GROUP BY run_id, config
)
SELECT run_id, config, folds, mean_auc, std_err,
       coalesce(config = min(config) FILTER (at_top) OVER (PARTITION BY run_id), false) AS best
FROM candidates
"""

CONFUSION_COUNTS = """
SELECT run_id, config,
       count(*) FILTER (grants AND outcome = 1) AS true_1,
       count(*) FILTER (grants AND outcome = 0) AS false_1,
       count(*) FILTER (NOT grants AND outcome = 0) AS true_0,
       count(*) FILTER (NOT grants AND outcome = 1) AS false_0,
       count(*) FILTER (grants IS NULL) AS unscored
FROM (SELECT DISTINCT *, CASE WHEN NOT isnan(pred_1) THEN pred_1 > 0.5 END AS grants
      FROM assessment_log WHERE outcome IN (0, 1))
GROUP BY run_id, config
"""
