"""Jobs that evaluate the held-out predictions logged by tuning runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantcast.functions.numeric import all_finite
from grantcast.functions.outcomes import is_labelled
from grantcast.models.calibration import fit_sigmoids
from grantcast.operators import metrics
from grantcast.sources.tables import read_table

CANDIDATE = ("run_id", "config")
CANDIDATE_FOLD = (*CANDIDATE, "fold")


def roc_auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run, candidate and fold."""
    return metrics.roc_auc(
        _read_prediction_log(spark, data_dir, "pred_1"), CANDIDATE_FOLD, "pred_1"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each candidate's per-fold ROC AUC from histograms, without sorting the scores."""
    return metrics.binned_roc_auc(
        _read_prediction_log(spark, data_dir, "pred_1"), CANDIDATE_FOLD, "pred_1"
    )


def select_best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's mean AUC across folds and flag the best candidate in each run."""
    return metrics.rank_candidates(roc_auc_by_fold(spark, data_dir), "run_id")


def threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix, predicting a grant for probabilities above 0.5."""
    return metrics.confusion_counts(
        _read_prediction_log(spark, data_dir, "pred_1"), CANDIDATE, "pred_1"
    )


def margin_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid that calibrates margins to probabilities for each candidate with margins."""
    margins_df = (
        _read_prediction_log(spark, data_dir, "margin")
        .filter(is_labelled())
        .filter(all_finite("margin"))
    )
    return fit_sigmoids(margins_df, CANDIDATE)


def _read_prediction_log(spark: SparkSession, data_dir: str, score: str) -> DataFrame:
    """Read the prediction log with the given score column and drop duplicate rows."""
    log_df = read_table(spark, data_dir, "assessment_log")
    return log_df.select(*CANDIDATE_FOLD, "row_no", "outcome", score).distinct()
