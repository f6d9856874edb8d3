"""Tests that streams reach the same final state regardless of input order, batching or restarts."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from grantcast.streaming import final_state_sql, monitoring, requests, runner
from grantcast.streaming.loading import stream_load_training_csv
from tests import brute_force
from tests.support import assert_same_rows, to_pandas


def remove_last_commit(output_dir):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_incrementally(job, feeds, tables, own_tables, output_dir, random):
    """Process a third of each feed, simulate a crash, then process the rest one file per batch."""
    if "access_train" not in feeds:
        own_tables.add("access_train", tables.arrow("access_train"))
    shuffled_indices = {
        name: random.permutation(len(tables.arrow(name))) for name in feeds
    }

    def append_and_run(*offsets):
        for name in feeds:
            for offset in offsets:
                own_tables.add(
                    name, tables.arrow(name).take(shuffled_indices[name][offset::3])
                )
        return own_tables.run(job, output_dir=str(output_dir), files_per_batch=1)

    append_and_run(0)
    remove_last_commit(output_dir)
    return append_and_run(1, 2)


CASES = [
    (monitoring.stream_level_counts, ["access_train"], final_state_sql.CODE_COUNTS),
    (
        monitoring.stream_daily_class_balance,
        ["decision_feed"],
        final_state_sql.DAILY_CLASS_BALANCE,
    ),
    (
        monitoring.stream_level_coverage,
        ["request_feed"],
        final_state_sql.DAILY_COVERAGE,
    ),
    (
        requests.stream_label_requests,
        ["request_feed", "decision_feed"],
        final_state_sql.LABELLED_REQUESTS,
    ),
]


@pytest.mark.parametrize(
    "job, feeds, statement", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_final_state_matches_batch_query(
    tables, own_tables, tmp_path, random, job, feeds, statement
):
    result = run_incrementally(job, feeds, tables, own_tables, tmp_path / "out", random)
    assert_same_rows(result, tables.sql(statement), result.column_names[:2])


def test_labelling_spreads_skewed_join_key_across_partitions(own_tables, tmp_path):
    message = {"id": 1, "logged_at": datetime(2024, 1, 1, tzinfo=UTC), "outcome": 1}
    for feed, count in ("request_feed", 400), ("decision_feed", 2):
        own_tables.add(feed, [{**message, "message_id": i} for i in range(count)])
    result = own_tables.run(
        requests.stream_label_requests, output_dir=f"{tmp_path}/out", state_partitions=4
    )
    expected = own_tables.sql(final_state_sql.LABELLED_REQUESTS)
    assert_same_rows(result, expected, result.column_names[:2])
    rows_per_task = [
        len(pq.read_table(part)) for part in tmp_path.glob("out/*/pairs/part-*")
    ]
    assert len(rows_per_task) <= 4 and max(rows_per_task) < 0.7 * 800


def test_state_partition_count_scales_with_backlog(own_tables, tmp_path, monkeypatch):
    def append_and_run(feeds):
        for feed, ids in feeds.items():
            own_tables.add(feed, [{**message, "id": i, "message_id": i} for i in ids])
        return own_tables.run(
            requests.stream_label_requests, output_dir=f"{tmp_path}/out"
        )

    message = {"logged_at": datetime(2024, 1, 1, tzinfo=UTC), "outcome": 1}
    monkeypatch.setattr(runner, "BACKLOG_BYTES_PER_PARTITION", 700, raising=False)
    assert (
        len(append_and_run({"request_feed": range(60), "decision_feed": range(30)}))
        == 30
    )
    backlog_bytes = sum(
        part.stat().st_size for part in tmp_path.glob("tables/*/*.parquet")
    )
    partitions = list(tmp_path.glob("out/*/checkpoint/state/0/[0-9]*"))
    assert len(partitions) == -(-backlog_bytes // 700) > 8
    resumed = append_and_run({"decision_feed": range(20, 60)})
    assert_same_rows(resumed, own_tables.sql(final_state_sql.LABELLED_REQUESTS), ["id"])


def test_scores_use_latest_message_per_request(tables, own_tables, tmp_path, random):
    job = requests.stream_score_requests
    output_dir = tmp_path / "out"
    final_state = run_incrementally(
        job, ["request_feed"], tables, own_tables, output_dir, random
    )
    result = to_pandas(final_state, "id")
    latest = to_pandas(
        tables.sql(
            """SELECT DISTINCT ON (id) * FROM request_feed
                      ORDER BY id, coalesce(sent_at, logged_at) DESC, message_id DESC"""
        )
    )
    assert_array_equal(result[["id", "message_id"]], latest[["id", "message_id"]])
    assert_allclose(
        result.action, brute_force.live_scores(tables.training, latest), atol=1e-5
    )


def test_each_landing_file_is_loaded_exactly_once(spark, tmp_path):
    def write_landing_file(file_id, text):
        folder = tmp_path / f"landing/file_id={file_id}"
        folder.mkdir(parents=True)
        (folder / "delivery.csv").write_bytes(text.encode())

    def load():
        counts_df = stream_load_training_csv(
            spark, f"{tmp_path}/landing", f"{tmp_path}/out", 1
        )
        return sorted(counts_df.collect())

    # The malformed records are synthetic test data.
    write_landing_file(
        1, '\N{BYTE ORDER MARK}\r\naction,dept_id\r\n1,5\r\n1,5\r\n0,"5\r\n'
    )
    assert load() == [(1, 2, 2, 2, 1)]
    remove_last_commit(tmp_path / "out")
    write_landing_file(2, "ACTION\n")
    write_landing_file(3, "note,ACTION\nx,0\n\ny,NA")
    assert load() == load() == [(1, 2, 2, 2, 1), (3, 1, 0, 1, 1)]
