"""Jobs that write a submission: an ``id,Action`` file with a grant probability per request.

Each ``submit_`` job fits its workflow from the catalog on the labelled requests, tuning it first
if it has a parameter grid, and overwrites ``<output_dir>/<job>``. Cross-validation results are
written to ``<output_dir>/<job>_tuning``. The job returns ``id``, ``action`` and the best
hyperparameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from grantcast.conventions import FULL_SPLIT
from grantcast.models.knn import NearestNeighbors
from grantcast.operators.indicators import indicator_names
from grantcast.operators.neighbors import APPROXIMATE
from grantcast.plans.catalog import STANDARDIZED_RECIPE, SUBMISSIONS
from grantcast.plans.delivery_run import SCORING_ORDER, Deliveries, run_submissions
from grantcast.plans.grid import Grid
from grantcast.plans.workflow import FittedWorkflow, Workflow, fit_all
from grantcast.sources.csv_files import read_submission_in_order, write_submission
from grantcast.sources.tables import (
    read_labelled_requests,
    read_scoring_lines,
    read_scoring_requests,
    read_training_lines,
)
from grantcast.storage import checkpoint, resolve_output_folder, write_table


def submit_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run plain logistic regression on indicator features for the frequent codes."""
    return _submit_standard(spark, data_dir, output_dir, "submit_logistic")


def submit_elastic_net(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run tuned elastic-net logistic regression on encoded predictors."""
    return _submit_standard(spark, data_dir, output_dir, "submit_elastic_net")


def submit_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a tuned 500-tree random forest on encoded predictors."""
    return _submit_standard(spark, data_dir, output_dir, "submit_forest")


def submit_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run tuned kernel naive Bayes on encoded predictors."""
    return _submit_standard(spark, data_dir, output_dir, "submit_naive_bayes")


def submit_knn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a tuned k-NN classifier on standardised encodings."""
    return _submit_standard(spark, data_dir, output_dir, "submit_knn")


def submit_naive_bayes_pca(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run tuned kernel naive Bayes on principal components."""
    return _submit_standard(spark, data_dir, output_dir, "submit_naive_bayes_pca")


def submit_knn_pca(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a tuned k-NN classifier on principal components."""
    return _submit_standard(spark, data_dir, output_dir, "submit_knn_pca")


def submit_svm_pca(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a tuned and calibrated linear SVM on principal components."""
    return _submit_standard(spark, data_dir, output_dir, "submit_svm_pca")


def submit_logistic_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run plain logistic regression on encodings of the frequent codes, with SMOTE."""
    return _submit_standard(spark, data_dir, output_dir, "submit_logistic_smote")


def submit_elastic_net_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run tuned elastic-net logistic regression on encoded predictors, with SMOTE."""
    return _submit_standard(spark, data_dir, output_dir, "submit_elastic_net_smote")


def submit_forest_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a tuned 500-tree random forest on encoded predictors, with SMOTE."""
    return _submit_standard(spark, data_dir, output_dir, "submit_forest_smote")


def submit_naive_bayes_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run tuned kernel naive Bayes on encoded predictors, with SMOTE."""
    return _submit_standard(spark, data_dir, output_dir, "submit_naive_bayes_smote")


def submit_knn_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a tuned k-NN classifier on standardised encodings, with SMOTE."""
    return _submit_standard(spark, data_dir, output_dir, "submit_knn_smote")


def submit_naive_bayes_pca_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run tuned kernel naive Bayes on principal components, with SMOTE."""
    return _submit_standard(spark, data_dir, output_dir, "submit_naive_bayes_pca_smote")


def submit_knn_pca_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a tuned k-NN classifier on principal components, with SMOTE."""
    return _submit_standard(spark, data_dir, output_dir, "submit_knn_pca_smote")


def submit_svm_pca_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a tuned and calibrated linear SVM on principal components, with SMOTE."""
    return _submit_standard(spark, data_dir, output_dir, "submit_svm_pca_smote")


def approx_knn_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run untuned approximate k-NN (k=10), for tables too large for exact search."""
    workflow = Workflow(
        STANDARDIZED_RECIPE, Grid.of(NearestNeighbors(10, shrink=APPROXIMATE))
    )
    path = f"{resolve_output_folder(spark, output_dir)}/approx_knn_submission"
    return submit(spark, data_dir, workflow, path)


def run_logistic_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the short pipeline from the input CSVs to class counts and both logistic submissions."""
    workflows = {
        job: SUBMISSIONS[job] for job in ("submit_logistic", "submit_elastic_net")
    }
    predictions_df = _run_workflows(
        spark, data_dir, output_dir, workflows, resume=False
    )
    return _expand_settings(predictions_df, "penalty", "mixture")


def run_all_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from the input CSVs to all sixteen submissions.

    Rerunning with the same ``output_dir`` resumes the pipeline and skips completed jobs.
    """
    predictions_df = _run_workflows(
        spark, data_dir, output_dir, SUBMISSIONS, resume=True
    )
    return _expand_settings(predictions_df, "setting_1", "setting_2")


def run_open_schema_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a logistic submission in scoring order from input CSVs with an arbitrary schema.

    Every column except ``ACTION`` and ``id`` is a categorical predictor, including text columns.
    Return the submission as read back from storage, with the predictor and indicator counts.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = read_training_lines(spark, data_dir), read_scoring_lines(spark, data_dir)
    inputs = Deliveries.with_any_columns(*lines)
    fitted = SUBMISSIONS["submit_logistic"].fit(inputs.training(folder))
    predictions_df = fitted.predict(inputs.scoring()).withColumnRenamed(
        "pred_1", "action"
    )
    write_submission(predictions_df, f"{folder}/submission", SCORING_ORDER)
    num_indicators = len(indicator_names(fitted.recipe.pools[FULL_SPLIT]))
    count_cols = {
        "predictors": lit(len(inputs.predictors)),
        "width": lit(num_indicators),
    }
    return read_submission_in_order(spark, f"{folder}/submission").withColumns(
        count_cols
    )


def report_submission_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all fourteen tuned submissions and return their cross-validation results."""
    folder = resolve_output_folder(spark, output_dir)

    def write_and_report(job: str, fitted: FittedWorkflow) -> DataFrame:
        _write_outputs(
            fitted, read_scoring_requests(spark, data_dir), f"{folder}/{job}"
        )
        tuning_df, (first_param, second_param) = (
            fitted.tuning.table(spark),
            [*fitted.settings, "NULL"][:2],
        )
        setting_exprs = (
            f"double({first_param}) AS setting_1",
            f"double({second_param}) AS setting_2",
        )
        metric_cols = tuning_df.drop("config", "fold", *fitted.settings).columns
        return tuning_df.selectExpr(
            f"'{job}' AS job", "config", "fold", *setting_exprs, *metric_cols
        )

    tuned_workflows = {
        job: workflow for job, workflow in SUBMISSIONS.items() if workflow.is_tuned
    }
    reports = fit_all(
        tuned_workflows, read_labelled_requests(spark, data_dir), write_and_report
    )
    return reduce(DataFrame.union, reports.values())


def submit(
    spark: SparkSession, data_dir: str, workflow: Workflow, path: str
) -> DataFrame:
    """Fit a workflow on the labelled requests and write its submission to ``path``."""
    requests_df = read_scoring_requests(spark, data_dir)
    fitted = workflow.fit(read_labelled_requests(spark, data_dir))
    predictions_df = _write_outputs(fitted, requests_df, path)
    return predictions_df.withColumns(
        {name: lit(value) for name, value in fitted.settings.items()}
    )


def _write_outputs(
    fitted: FittedWorkflow, requests_df: DataFrame, path: str
) -> DataFrame:
    predictions_df = checkpoint(
        fitted.predict(requests_df).selectExpr("id", "pred_1 AS action")
    )
    write_submission(predictions_df, path)
    if fitted.tuning:
        write_table(
            fitted.tuning.table(requests_df.sparkSession).coalesce(1), f"{path}_tuning"
        )
    return predictions_df


def _submit_standard(
    spark: SparkSession, data_dir: str, output_dir: str | None, job: str
) -> DataFrame:
    return submit(
        spark,
        data_dir,
        SUBMISSIONS[job],
        f"{resolve_output_folder(spark, output_dir)}/{job}",
    )


def _run_workflows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    workflows: dict[str, Workflow],
    resume: bool,
) -> DataFrame:
    inputs = Deliveries(
        read_training_lines(spark, data_dir), read_scoring_lines(spark, data_dir)
    )
    return run_submissions(
        inputs, resolve_output_folder(spark, output_dir), workflows, resume
    )


def _expand_settings(predictions_df: DataFrame, *names: str) -> DataFrame:
    setting_cols = {
        name: get("settings", position) for position, name in enumerate(names)
    }
    return predictions_df.withColumns(setting_cols).drop("settings")
