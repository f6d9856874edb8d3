"""Tests for table storage: overwrites, upserts, idempotent replays and recovery."""

from itertools import permutations
from math import nan
from types import SimpleNamespace

import pytest

from grantcast.conventions import UnfitDataError
from grantcast.functions.state import create_small_df
from grantcast.jobs import ingest, profiling
from grantcast.sources.change_tables import KeyedTable
from grantcast.sources.csv_files import read_lines
from grantcast.sources.delivery_store import DeliveryStore
from grantcast.sources.tables import SCHEMAS, read_table
from grantcast.storage import get_shared_folder


def make_train_lines(spark, files):
    rows = [
        (file_id, *line)
        for file_id, texts in files.items()
        for line in enumerate(texts, 1)
    ]
    return create_small_df(spark, rows, SCHEMAS["train_lines"])


def test_keyed_table_handles_snapshots_replays_and_incomplete_commits(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "k int, v int", ["k"], ["v"], commits_per_snapshot=2
    )

    def merge(commit, *rows):
        table.merge(
            create_small_df(spark, rows, "k int, v int, deleted boolean"), commit
        )

    assert table.read().count() == 0
    merge(0, (1, 5, False), (2, 5, False), (3, 5, False))
    for _ in range(2):
        merge(1, (1, 6, False), (2, 6, True))
    merge(2, (1, 4, False), (2, 4, False), (4, 1, False))
    assert sorted(table.read().collect()) == [(1, 6), (3, 5), (4, 1)]
    (tmp_path / "changes/commit=2/_SUCCESS").unlink()
    assert sorted(table.read().collect()) == [(1, 6), (3, 5)]


def test_lookup_pushes_down_key_range_filters(spark, tmp_path, capsys):
    table = KeyedTable(
        spark, str(tmp_path), "k bigint, v int", ["k"], commits_per_snapshot=2
    )
    for commit, start in enumerate([0, 500, 998]):
        table.merge(
            spark.range(start, 1000).selectExpr("id AS k", f"{commit} AS v"), commit
        )

    def look_up(*keys):
        return table.look_up(create_small_df(spark, zip(keys), "k bigint"))

    matched_df = look_up(3, 997, 999, 999, None)
    matched_df.explain("formatted")
    assert (
        "And(GreaterThanOrEqual(k,997),LessThanOrEqual(k,999))"
        in capsys.readouterr().out
    )
    assert sorted(matched_df.collect()) == [(3, 0), (997, 1), (999, 2)]
    assert look_up(-(2**63), 7, 2**63 - 1).collect() == [(7, 0)]
    assert look_up().collect() == []


def test_reloading_file_overwrites_its_rows(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    # The invalid records are synthetic test data.
    initial_files = {
        1: ["ACTION", "1", "7"],
        2: ["ACTION", "0", '"1', "1,2"],
        3: ["ACTION", "1"],
    }
    store.load(make_train_lines(spark, initial_files))
    store.load(make_train_lines(spark, {1: ["ACTION", "0"], 3: ["ACTION"]}))
    assert sorted(store.training().select("file_id", "outcome").collect()) == [
        (1, 0),
        (2, 0),
    ]
    quarantined = sorted(store.quarantine().collect())
    assert quarantined == [(2, 3, "open_quote", '"1'), (2, 4, "field_count", "1,2")]


@pytest.mark.usefixtures("many_partitions")
def test_line_numbers_are_preserved_when_file_spans_partitions(spark, tmp_path):
    lines = [f"{n},{'x' * (n % 50)}\r" if n % 9 else "" for n in range(1, 3000)]
    (tmp_path / "long.csv").write_bytes("\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        actual = sorted(
            read_lines(spark, str(tmp_path)).select("line_no", "line_text").collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == list(enumerate(lines, 1))


def test_submission_files_are_written_as_ordered_csv(spark, own_tables, tmp_path):
    files = {1: ["id", "9", "NA", "-3"], 2: ["id", "4"]}
    scores = {8: nan, 2: 0.25, 5: None}
    own_tables.add("score_lines", make_train_lines(spark, files).toArrow())
    external_probs = [
        {"file_id": 1, "seq_no": seq_no, "pred_1": scores[seq_no]} for seq_no in scores
    ]
    own_tables.add("outside_probs", external_probs)
    for _ in range(2):
        own_tables.run(ingest.export_submission_files, output_dir=f"{tmp_path}/out")
    (output_file,) = tmp_path.glob("out/submission_files/*/*.csv")
    assert output_file.read_text() == "id,Action\n9,0.25\nNA,NA\n-3,NaN\n"
    assert spark.read.parquet(f"{tmp_path}/out/refused_files").collect() == [(2, 1, 0)]


@pytest.mark.parametrize(
    "lacking, whole", [*permutations(["access_train", "access_score"])]
)
def test_missing_predictor_column_raises(tables, own_tables, lacking, whole):
    own_tables.add(lacking, tables.arrow(lacking).drop_columns("manager_id"))
    own_tables.add(whole, tables.arrow(whole))
    with pytest.raises(UnfitDataError, match=f"{lacking} lacks the columns manager_id"):
        own_tables.run(profiling.scoring_level_coverage)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
