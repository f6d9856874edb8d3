"""Test that pipeline stages are applied in order and that native stages run entirely in the JVM."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from grantcast.llm import jobs
from grantcast.llm.__main__ import main
from tests.llm.support import by_id, generate_prose, sha256, table

SCHEMA = "text string, doc_id bigint, lang string, source string, n_chars int"


def test_pipeline_applies_all_stages(spark, own_tables, random, tmp_path):
    clean_texts = [" ".join(generate_prose(random, 200)) for _ in range(12)]
    # The email address is fake, and the last three texts are deliberately low quality.
    texts = [
        *clean_texts,
        clean_texts[0],
        clean_texts[1] + " end",
        " ".join(generate_prose(random, 80)) + " a@b.example",
    ]
    texts += [None, "too short", "spam " * 100]
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["a" if doc_id in (0, 14) else None for doc_id in range(len(texts))],
        "n_chars": [text and len(text) for text in texts],
    }
    own_tables.add("documents", pa.table(columns))
    output_dir = tmp_path / "stages"
    result = corpus_pipeline.run(spark, own_tables.folder, str(output_dir)).collect()

    stages = [
        pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.column_names == list(columns) for stage in stages)
    filtered, deduplicated, redacted = map(by_id, stages[:3])
    assert sorted(filtered) == list(range(15))
    assert sorted(deduplicated) == sorted(redacted) == [*range(12), 14]
    assert [redacted[doc_id]["text"] for doc_id in range(12)] == clean_texts
    assert redacted[14]["text"] == texts[14].replace("a@b.example", "[EMAIL]")
    assert redacted[14]["n_chars"] == len(redacted[14]["text"])
    copy_counts = Counter(stages[3]["doc_id"].to_pylist())
    assert copy_counts[0] == copy_counts[14] == 3 and len(copy_counts) < len(redacted)
    doc_positions = sorted((row.position, row.doc_id) for row in result)
    assert doc_positions == list(enumerate(stages[3]["doc_id"].to_pylist()))
    assert all(
        row.decoded_sha256 == sha256(redacted[row.doc_id]["text"]) for row in result
    )

    output_paths = sorted(output_dir.rglob("*"))
    resumed_df = corpus_pipeline.run(
        spark, own_tables.folder, str(output_dir), resume=True
    )
    assert resumed_df.count() == len(result)
    assert sorted(output_dir.rglob("*")) == output_paths


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.filter_quality, [1, 1, 2, 3, None]),
        (corpus_pipeline.deduplicate, [1, 3, 4, None]),
        (corpus_pipeline.redact_personal_data, [1, 1, 2, 3, 4, 5, None]),
        (corpus_pipeline.mix_sources, [1, 1, 2] * 3 + [3]),
        (corpus_pipeline.tokenize, [1, 1, 2, 3, 4, 5, None]),
    ],
)
def test_stage_handles_edge_case_rows(spark, random, stage, ids):
    text, long_text = (" ".join(generate_prose(random, size)) for size in (50, 40_000))
    rows = [(text, doc_id, "en", None, len(text)) for doc_id in (1, 1, 2, None)]
    rows += [
        (long_text, 3, None, "a", len(long_text)),
        (None, 4, None, None, None),
        ("", 5, "", "", 0),
    ]
    docs = table(spark, rows, SCHEMA).selectExpr("*", "1 AS `a.b`")
    result = stage(spark, docs, "")
    actual = result.collect()
    assert Counter(row.doc_id for row in actual) == Counter(ids)
    if stage is corpus_pipeline.tokenize:
        assert {row.decoded_sha256 for row in actual} == set(
            map(sha256, [text, long_text, ""])
        )
    else:
        assert result.dtypes == docs.dtypes and set(actual) <= set(docs.collect())


def test_pipeline_handles_empty_input(spark, own_tables, tmp_path):
    own_tables.add("documents", table(spark, [], SCHEMA).toArrow())
    assert (
        corpus_pipeline.run(
            spark, own_tables.folder, str(tmp_path / "stages")
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (jobs.quality_verdicts, 0),
        (jobs.personal_data_report, 0),
        (jobs.formatted_chats, 1),
    ],
)
def test_native_jobs_use_no_python_udfs(spark, tables, capsys, job, shuffles):
    job(spark, tables.folder).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow", plan)
    assert plan.count("Exchange") == shuffles


def test_cli_writes_output(tables, tmp_path):
    main(["token_counts", tables.folder, str(tmp_path)])
    assert len(pq.read_table(tmp_path / "token_counts")) == len(
        tables.arrow("documents")
    )
