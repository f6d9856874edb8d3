"""Tests for the pipeline from CSV deliveries to submissions, and for its CLI."""

from dataclasses import dataclass

import pytest

from grantcast import cli
from grantcast.jobs import ingest_sql, submissions
from grantcast.models.logistic import Logistic
from grantcast.plans import catalog
from grantcast.sources.csv_files import read_submission
from tests import brute_force
from tests.jobs.direct_fits import CASES, assert_matches_direct_fit
from tests.support import Tables, assert_same_rows, to_pandas

SOURCE_ORDER = "file_id", "line_no"


def test_run_logistic_submissions(spark, tables, tmp_path):
    result = submissions.run_logistic_submissions(spark, tables.folder, str(tmp_path))
    records = tables.sql(ingest_sql.SCORING_RECORDS)
    keys = ["file_id", "record_no", "id"]
    for job in ("submit_logistic", "submit_elastic_net"):
        rows = result.where(f"job = '{job}'").toArrow()
        assert_same_rows(rows.select(keys), records.select(keys), keys)
        written = read_submission(spark, f"{tmp_path}/submissions/{job}").toArrow()
        assert_same_rows(written, rows.select(["id", "action"]), ["id", "action"])
        assert rows["penalty"].null_count == (
            len(rows) if job == "submit_logistic" else 0
        )

    training = to_pandas(tables.sql(ingest_sql.ACCEPTED_TRAINING_RECORDS))
    scoring = to_pandas(records, *keys)
    tuned = to_pandas(rows, *keys)
    encoders = brute_force.fit_encoders(training, 0.001)
    x_train = brute_force.encode(training, encoders)
    x_score = brute_force.encode(scoring, encoders)
    best_params = tuned.penalty[0], tuned.mixture[0]
    expected = brute_force.logistic(
        x_train, training.outcome.to_numpy(), x_score, *best_params
    )
    assert list(tuned.action) == pytest.approx(expected, abs=1e-5)

    balance = to_pandas(spark.read.parquet(f"{tmp_path}/class_balance"), "outcome")
    assert list(balance.n) == list(training.outcome.value_counts().sort_index())
    rejected_count = len(tables.sql(ingest_sql.TRAINING_RECORDS)) - len(training)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == rejected_count


def test_run_all_submissions(spark, tables):
    keys = ["file_id", "record_no", "id"]
    result = tables.result(submissions.run_all_submissions, *keys)
    records = to_pandas(tables.sql(ingest_sql.SCORING_RECORDS), *keys)
    assert (
        set(result.job) == set(catalog.SUBMISSIONS)
        and result.action.between(0, 1).all()
    )
    ingested = Tables(spark, tables.folder)
    cases = {case[0]: case for case in CASES}
    ingested.training = to_pandas(
        tables.sql(ingest_sql.ACCEPTED_TRAINING_RECORDS), *SOURCE_ORDER
    )
    ingested.scoring = records
    for job, rows in result.groupby("job"):
        grid = catalog.SUBMISSIONS[job].grid
        assert rows[keys].values.tolist() == records[keys].values.tolist()
        (best_params,) = (
            rows[["setting_1", "setting_2"]].drop_duplicates().dropna(axis=1).values
        )
        assert tuple(best_params) in [row[1:] for row in grid.rows()]
        if job in cases:
            param_maps = map(grid.settings, grid.candidates)
            settings = next(
                params
                for params in param_maps
                if list(params.values()) == list(best_params)
            )
            assert_matches_direct_fit(ingested, cases[job], settings, rows.action)


@pytest.fixture
def files(tmp_path):
    records = [f"{int(i % 7 > i % 3)},{i % 7},{i % 3}" for i in range(84)]
    (tmp_path / "train.csv").write_text("\n".join(["ACTION,A,B", *records]))
    (tmp_path / "score.csv").write_text("id,B,A\n1,0,6\n1,2,0\nNA,9,9\nbroken\n")
    return tmp_path


@dataclass(frozen=True)
class InterruptedModel(Logistic):
    def fit(self, training):
        raise InterruptedError


def test_cli_submit_writes_submission_and_predictions(spark, files):
    paths = [str(files / name) for name in ("train.csv", "score.csv", "out")]
    cli.main(["submit", *paths, "--jobs", "submit_logistic", "--predictors", "A", "B"])
    (part_file,) = (files / "out/submissions/submit_logistic").glob("part-*")
    header, *lines = part_file.read_text().splitlines()
    assert header == "id,Action"
    assert [line.split(",")[0] for line in lines] == ["1", "1", "NA", "NA"]
    predictions_df = spark.read.parquet(f"{files}/out/predictions/submit_logistic")
    lineage_df = predictions_df.join(
        spark.read.parquet(f"{files}/out/input_files"), "file_id"
    )
    assert [row.path.endswith("score.csv") for row in lineage_df.collect()] == [
        True
    ] * 4


def test_cli_infers_predictors_from_header(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("train.csv", "score.csv", "out")]
    records = ["1,red"] * 3 + ["0,red", "1,blue"] + ["0,blue"] * 3
    (tmp_path / "train.csv").write_text("\n".join(["ACTION,role family", *records]))
    (tmp_path / "score.csv").write_text("id,role\n7,red\n")
    with pytest.raises(SystemExit, match="no scoring file has the columns role family"):
        cli.main(["submit", *paths])
    (tmp_path / "score.csv").write_text("Role Family,id\nred,7\nblue,5\n")
    cli.main(["submit", *paths, "--jobs", "submit_logistic"])
    written = read_submission(
        spark, f"{tmp_path}/out/submissions/submit_logistic"
    ).collect()
    assert dict(written) == pytest.approx({7: 0.75, 5: 0.25}, abs=1e-3)


@pytest.mark.usefixtures("many_partitions")
def test_open_schema_submission_preserves_input_order(own_tables):
    def add_files(name, files):
        numbered = (
            (key, *line) for key, texts in files.items() for line in enumerate(texts, 1)
        )
        own_tables.add(
            name, [dict(zip([*SOURCE_ORDER, "line_text"], line)) for line in numbered]
        )

    # Missing values map to the first level, -3, because integer levels sort first, by value.
    grant_counts = {"12": 1, "12.0": 3, "other": 1, "9": 3, "-3": 1, "NA": 1}
    records = [
        f"{int(n < k)},{value},,x"
        for value, k in grant_counts.items()
        for n in range(4)
    ]
    invalid_file = ["ACTION,never", "7,1"]
    add_files(
        "train_lines", {1: ["Action,a.b `c`,outcome,", *records], 2: invalid_file}
    )
    values = ["+12", "other", "9", "-3", "unseen"] * 20
    score_lines = [f"{value},,{i % 7}" for i, value in enumerate(values)]
    header = "A.B `C`,outcome,id"
    add_files(
        "score_lines",
        {10: [header, *score_lines[50:], "broken"], 9: [header, *score_lines[:50]]},
    )
    result = own_tables.result(submissions.run_open_schema_submission, "position")
    assert list(result.position) == list(range(1, 102))
    assert list(result.id) == [i % 7 for i in range(100)] + [None]
    expected = [0.5, 0.25, 0.75, 0.25, 0.25] * 20 + [0.25]
    assert list(result.action) == pytest.approx(expected, abs=1e-3)
    assert set(zip(result.predictors, result.width)) == {(2, 3)}


def test_cli_requires_output_dir_for_jobs_that_write(tables):
    with pytest.raises(SystemExit, match="--output"):
        cli.main(["run", "submit_logistic", tables.folder])


def test_rerunning_job_overwrites_output(spark, tables, tmp_path, capsys):
    for _ in range(2):
        cli.main(["run", "submit_logistic", tables.folder, "--output", str(tmp_path)])
    result = spark.read.parquet(f"{tmp_path}/results/submit_logistic").toArrow()
    written = read_submission(spark, f"{tmp_path}/submit_logistic").toArrow()
    assert_same_rows(written, result, ["id"])
    cli.main(["list"])
    assert set(catalog.SUBMISSIONS) <= set(capsys.readouterr().out.split())
