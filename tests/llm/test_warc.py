"""Test that WARC records round-trip through archives. All pages are synthetic."""

import gzip

import pytest
from pyspark.errors import PythonException

from grantcast.llm import jobs, jobs_sql
from grantcast.llm.warc import (
    extract_archived_pages,
    build_page_records,
    read_archives,
    write_archives,
)
from tests.llm.support import sha256, table
from tests.support import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"


def record(block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: a\r\n b\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def collect_payloads(records):
    return [
        bytes(row["payload"])
        for row in sorted(records.collect(), key=lambda row: row[:2])
    ]


def test_archive_pages_job_matches_sql(tables):
    expected = tables.sql(jobs_sql.ARCHIVED_PAGES)
    assert_same_rows(tables.run(jobs.archive_pages), expected, ["page_id"])


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, random, compress):
    nested = record(b"decoy").decode() * 40
    large = random.bytes(20_000).hex()
    htmls = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        nested,
        nested[:-4],
        large,
        nested,
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        (-1, "http://a.example/\r\n\r\nWARC/1.1", "a"),
        (None, None, large),
        rows[3],
    ]
    archive_dir = str(tmp_path / "my archives")
    assert write_archives(
        build_page_records(table(spark, rows, SCHEMA)), archive_dir, compress
    ) == len(rows)
    actual = (
        extract_archived_pages(read_archives(spark, archive_dir, split_bytes=3_000))
        .drop("url")
        .collect()
    )
    original_ids = {3: 2, 9: 6}
    expected = []
    for page_id, _, html in rows:
        body = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        expected.append(
            (page_id, len(body), sha256(body), record_type, original_ids.get(page_id))
        )
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    with pytest.raises(FileExistsError):
        write_archives(spark.sql("SELECT binary('') AS record"), archive_dir)


def test_records_nested_in_payloads_are_not_parsed(spark, tmp_path):
    nested = record(b"decoy")
    blocks = [
        nested * 9,
        b"",
        gzip.compress(nested) * 9,
        (nested * 3)[:-4],
        b"WARC/1.0\r\n" * 30,
    ] * 2
    gzipped = b"".join(
        gzip.compress(record(block), compresslevel=0) for block in blocks
    )
    (tmp_path / "a.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "b.warc.gz").write_bytes(gzipped)
    (tmp_path / "c.warc").write_bytes(b"")
    assert (
        collect_payloads(read_archives(spark, str(tmp_path), split_bytes=333))
        == blocks * 2
    )


def test_corrupt_record_raises_only_in_strict_mode(spark, tmp_path):
    # The second record is deliberately truncated.
    first, second = (gzip.compress(record(block)) for block in (b"one", b"two"))
    (tmp_path / "a.warc.gz").write_bytes(first + second[:-9])
    with pytest.raises(PythonException, match="no well-formed WARC record"):
        read_archives(spark, str(tmp_path)).collect()
    assert collect_payloads(read_archives(spark, str(tmp_path), strict=False)) == [
        b"one"
    ]


def test_empty_input(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    assert (
        write_archives(build_page_records(table(spark, [], SCHEMA)), archive_dir) == 0
    )
    assert read_archives(spark, archive_dir).collect() == []
