"""Compare jobs that can be expressed in SQL against DuckDB reference queries."""

import pytest

from grantcast.jobs import (
    assessment,
    assessment_sql,
    ingest,
    ingest_sql,
    measures,
    measures_sql,
)
from tests.support import assert_same_rows

INGEST_CASES = [
    (ingest.load_training_csv, ingest_sql.ACCEPTED_TRAINING_RECORDS, "file_id line_no"),
    (ingest.load_scoring_csv, ingest_sql.SCORING_RECORDS, "file_id record_no"),
    (ingest.infer_csv_schema, ingest_sql.COLUMN_PROFILES, "source file_id column_no"),
    (
        ingest.csv_problem_report,
        ingest_sql.PARSING_PROBLEMS,
        "source file_id line_no column_name",
    ),
    (
        ingest.bind_predictions_by_position,
        ingest_sql.BOUND_PREDICTIONS,
        "file_id record_no",
    ),
    (ingest.export_submission_files, ingest_sql.SUBMISSION_LINES, "file_id out_line"),
]
ASSESSMENT_CASES = [
    (assessment.roc_auc_by_fold, assessment_sql.FOLD_AUCS, "run_id config fold"),
    (assessment.select_best_config, assessment_sql.CANDIDATE_RANKING, "run_id config"),
    (assessment.threshold_confusion, assessment_sql.CONFUSION_COUNTS, "run_id config"),
]
MEASURE_CASES = [
    (measures.normalize_measures, measures_sql.STANDARDIZED_MEASURES, "row_id"),
    (
        measures.naive_bayes_densities,
        measures_sql.CLASS_DENSITIES,
        "measure outcome point",
    ),
]


def parametrize_cases(*groups):
    params = [
        pytest.param(case, id=case[0].__name__) for group in groups for case in group
    ]
    return pytest.mark.parametrize("case", params)


def assert_matches_sql(tables, case):
    job, query, key_columns = case
    # Use only relative tolerance for densities so that tiny values are still checked.
    atol = 0 if job is measures.naive_bayes_densities else 1e-9
    assert_same_rows(tables.run(job), tables.sql(query), key_columns.split(), atol)


@parametrize_cases(INGEST_CASES)
def test_malformed_csv_files(own_tables, case):
    # Synthetic, deliberately malformed CSV lines.
    files = {
        1: [
            "  ",
            '\N{BYTE ORDER MARK}"Job_Code", Action ,NOTE,job_code,ID,NA\r',
            '7,1,"a, ""b""",8,+5,1.\r',
            ' "12.00" ,"0",,x,-999999999999999999,2.5',
            '" 3",1.0,NA,,1234567890123456789,"NA"',
            "１２,01,é,1,5,",
            '1e3,-0,"' + "long, " * 5000 + '",1,5,3',
            "5,2,,,,",
            "5,NA,,,na,",
            '5,1,"open,1,1,1',
            "5;1;;;;",
            "\r",
            "Job_Code,Action,NOTE,job_code,ID,NA",
        ],
        2: ["id,ACTION"],
        -3: ["dept_id", "4", "4", '""'],
        4: ["", " "],
    }
    lines = [
        {"file_id": file_id, "line_no": 10**12 * position, "line_text": text}
        for file_id, texts in files.items()
        for position, text in enumerate(texts, 1)
    ]
    own_tables.add("train_lines", lines[::-1])
    own_tables.add("score_lines", lines)
    probabilities = [
        0.5,
        0.0,
        1.0,
        None,
        float("nan"),
        5e-324,
        0.1 + 0.2,
        0.5000001,
        1e-7,
        0.9,
    ]
    own_tables.add(
        "outside_probs",
        [
            {"file_id": 1, "seq_no": -7 * i, "pred_1": p}
            for i, p in enumerate(probabilities)
        ]
        + [{"file_id": file_id, "seq_no": 1, "pred_1": 0.3} for file_id in (-3, 9)],
    )
    assert_matches_sql(own_tables, case)


@parametrize_cases(ASSESSMENT_CASES)
def test_degenerate_folds(own_tables, case):
    """Cover ties, signed zeros, folds with one class or none, and a run with no best config."""
    folds = {
        (1, 1, 1): [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.5), (0, 0.5), (0, 0.1)],
        (1, 1, 2): [(1, 0.0), (0, -0.0), (1, float("nan")), (None, 0.4), (2, 0.4)],
        (1, 2, 1): [(1, 0.9), (0, 0.1), (0, None)],
        (1, 3, 1): [(1, float("inf")), (0, 0.5)],
        (1, 3, 2): [(1, 0.7), (1, 0.2)],
        (2, 1, 1): [(None, None), (1, None)],
    }
    rows = [
        {
            "run_id": run,
            "config": config,
            "fold": fold,
            "row_no": i,
            "outcome": y,
            "pred_1": p,
        }
        for (run, config, fold), predictions in folds.items()
        for i, (y, p) in enumerate(predictions)
    ]
    own_tables.add("assessment_log", rows + rows[::2])
    assert_matches_sql(own_tables, case)
