"""Test quality rules against reference counts and the compression classifier on held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from grantcast.llm import jobs
from grantcast.llm.compression_quality import fit_classifier
from grantcast.llm.quality_rules import (
    Rule,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from tests.llm.support import (
    by_id,
    documents,
    generate_random_strings,
    generate_prose,
    sample_texts,
    split_words,
    table,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def test_quality_rules_match_reference_counts_and_labels(tables):
    result = by_id(tables.run(jobs.quality_verdicts))
    labels = by_id(tables.arrow("labels"))
    for doc_id, text in sample_texts(tables).items():
        row = result[doc_id]
        counts = reference_counts(text)
        assert counts.items() <= row.items()
        too_repetitive = 2 * counts["n_repeat_words"] > counts["n_words"]
        assert row["base_failed"] == (counts["n_words"] < 50 or too_repetitive)
        assert not (row["base_failed"] and row["kept"])
    eligible_ids = [doc_id for doc_id in labels if not result[doc_id]["base_failed"]]
    assert (
        np.mean(
            [
                result[doc_id]["kept"] == labels[doc_id]["quality"]
                for doc_id in eligible_ids
            ]
        )
        > 0.95
    )


def test_counts_match_reference_on_edge_cases(spark, random):
    texts = generate_random_strings(
        random, ["a", "b ", "😀 ", " ", "\n", "\r\n", "\x0b", "\xa0", "#", "<"], 300, 60
    )
    texts += [None, "", "a a a", "a a a a", "x\nx\n \n \nx\r\n"]
    texts += [" ".join(generate_prose(random, 50_000) * 2)]
    result = by_id(evaluate_quality_rules(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= result[doc_id].items(), text


def test_each_rule_rejects_its_target_defect(spark, random):
    # Deliberately corrupted versions of one synthetic text.
    words = generate_prose(random, 100)
    cases = {
        " ".join(words): [],
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["too_short"],
        " ".join(words * 2): ["repeated_phrases"],
        " ".join(word if word == "the" else word * 3 for word in words): [
            "word_length"
        ],
        " ".join(word if word == "the" else word + "#" for word in words): ["symbols"],
        " ".join(word + "x" for word in words): ["stop_words"],
        " ".join(words).upper(): ["shouting"],
        " ".join(words) + "\nmenu" * 4: ["repeated_lines"],
        "\n".join(words): ["line_length"],
        None: ["too_short"],
    }
    docs = documents(spark, cases)
    result = by_id(evaluate_quality_rules(docs))
    assert [result[doc_id]["failed_rules"] for doc_id in range(len(cases))] == list(
        cases.values()
    )
    filtered_df = filter_by_quality_rules(docs.union(docs))
    assert filtered_df.columns == docs.columns
    assert sorted(row["doc_id"] for row in filtered_df.collect()) == [0, 0, 1, 1]


def test_custom_rules_and_empty_input(spark):
    rules = [Rule("wordy", "n_words", maximum=1)]
    (row,) = filter_by_quality_rules(documents(spark, ["a", "a b"]), rules).collect()
    assert row.text == "a"
    assert evaluate_quality_rules(documents(spark, [])).collect() == []


def test_held_out_labels_do_not_leak_into_training(tables, own_tables):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = tables.arrow("labels")
    rows = labels.to_pylist()
    relabelled = [
        {**row, "quality": 0} if is_held_out(row["doc_id"]) else row for row in rows
    ]
    own_tables.add("labels", pa.Table.from_pylist(relabelled, labels.schema))
    own_tables.add("documents", tables.arrow("documents").select(["doc_id", "text"]))
    result, relabelled_result = (
        by_id(dataset.run(jobs.quality_scores)) for dataset in (tables, own_tables)
    )
    assert result.keys() == sample_texts(tables).keys()
    for doc_id, row in result.items():
        assert row["held_out"] == is_held_out(doc_id)
        assert row["predicted"] == (row["score"] >= 0.3)
        assert row["score"] == pytest.approx(relabelled_result[doc_id]["score"])


def test_classifier_is_accurate_on_unseen_texts(spark, random):
    # Every third synthetic text is deliberately corrupted with symbols.
    clean_flags = [i % 3 > 0 for i in range(300)]
    texts = [
        (" " if is_clean else "$$$ | ").join(generate_prose(random, 150))
        for is_clean in clean_flags
    ]
    texts += [None, "", texts[298], " ".join(generate_prose(random, 50_000))]
    labels = [
        *enumerate(map(int, clean_flags[:200])),
        (0, 1),
        (1, 1),
        (200, None),
        (None, 1),
        (999, 0),
    ]
    docs = documents(spark, texts)
    result = by_id(fit_classifier(docs, table(spark, labels, LABEL_SCHEMA)).score(docs))
    assert (
        np.mean(
            [
                (result[doc_id]["score"] >= 0.5) == clean_flags[doc_id]
                for doc_id in range(200, 300)
            ]
        )
        > 0.95
    )
    assert result[300]["margin"] == result[301]["margin"] == 0
    assert result[302]["score"] == result[298]["score"]
    assert all(0 <= row["score"] <= 1 for row in result.values())


@pytest.mark.parametrize("labelled", [0, 20])
def test_score_is_constant_without_both_classes(spark, random, labelled):
    docs = documents(
        spark, [" ".join(generate_prose(random, 3 + size)) for size in range(20)]
    )
    classifier = fit_classifier(
        docs, table(spark, [(doc_id, 1) for doc_id in range(labelled)], LABEL_SCHEMA)
    )
    scores = [row["score"] for row in classifier.score(docs).collect()]
    assert scores == pytest.approx([scores[0]] * 20)
    assert scores[0] > 0.5 if labelled else scores[0] == 0.5
    assert classifier.score(documents(spark, [])).collect() == []
