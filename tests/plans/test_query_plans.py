"""Tests for physical plan properties that affect performance on large tables."""

import pytest

from grantcast.jobs import assessment, categories, ingest, measures, profiling


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        categories.dummy_encode,
        categories.mixed_encoding_apply,
    ],
)
def test_applying_fitted_encoders_avoids_shuffles_and_python_udfs(
    spark, tables, capsys, job
):
    plan = get_query_plan(job(spark, tables.folder), capsys)
    for node in ("Exchange", "Python", "InArrow"):
        assert node not in plan


@pytest.mark.parametrize(
    "job",
    [
        ingest.bind_predictions_by_position,
        profiling.factor_levels,
        measures.smote_balance,
        assessment.select_best_config,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_row_udf(spark, tables, capsys, job):
    plan = get_query_plan(job(spark, tables.folder), capsys)
    for node in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert node not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables, capsys):
    plan = get_query_plan(assessment.threshold_confusion(spark, tables.folder), capsys)
    assert "PushedFilters: [In(outcome, [0,1])]" in plan and "margin" not in plan
