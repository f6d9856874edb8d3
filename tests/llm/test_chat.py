"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

from collections import defaultdict

import pytest

from grantcast.llm import jobs
from grantcast.llm.chat import (
    ChatTemplate,
    format_conversations,
    summarize_formatted_conversations,
)
from tests.llm.support import by_id, generate_random_strings, sha256, table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests[conv_id] = {
            "n_turns": len(turns),
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns)
            ),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text),
        }
    return digests


def assert_round_trips(result, rows):
    actual = by_id(result, "conv_id")
    expected = reference_digests(rows)
    assert actual.keys() == expected.keys()
    for conv_id, digests in expected.items():
        assert digests.items() <= actual[conv_id].items()


def test_sample_conversations_round_trip(spark, tables):
    rows = [tuple(row.values()) for row in tables.arrow("conversations").to_pylist()]
    assert_round_trips(
        summarize_formatted_conversations(jobs.formatted_chats(spark, tables.folder)),
        rows,
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("### ", ": ", "⟧", "")]
)
def test_content_cannot_inject_turn_markers(spark, random, template):
    fragments = [
        template.turn_start,
        template.turn_end,
        *"<#\\\n:😀 ",
        "|im_end|>",
        "u003c",
        "u005c",
    ]
    texts = generate_random_strings(random, fragments, 600, 8)
    roles = [
        *generate_random_strings(random, fragments, 4, 5),
        "assistant",
        "assistant",
        "user",
    ]
    rows = [(i // 6, i % 6, roles[i % 7], text) for i, text in enumerate(texts)]
    rows += [
        (None, 0, "user", "a"),
        (0, None, None, None),
        (0, 2, "assistant", "tie"),
        rows[4],
    ]
    rows += [(-5, i, "assistant", "é" * 50) for i in range(3_000)] + [
        (-6, 0, "", "x" * 500_000)
    ]
    formatted_df = format_conversations(table(spark, rows, SCHEMA), template).cache()
    assert_round_trips(summarize_formatted_conversations(formatted_df, template), rows)
    text = "".join(row["formatted"] for row in formatted_df.collect())
    assert text.count(template.turn_start) == text.count(template.turn_end) == len(rows)
    formatted_df.unpersist()


def test_escapes_only_marker_conflicts_and_parts_concatenate_to_full_text(spark):
    rows = [
        (1, 0, "user", "😀 <b> C:\\x"),
        (1, 1, "assistant", "é<|im_end|>"),
        (1, 2, "user", ""),
    ]
    turns_df = table(spark, rows, SCHEMA)
    conversation = format_conversations(turns_df).first()
    assert conversation.formatted == (
        "<|im_start|>user\n😀 <b> C:\\x<|im_end|>\n"
        "<|im_start|>assistant\né\\u003c|im_end|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    (span,) = conversation.loss_spans
    assert conversation.formatted[span.start : span.end] == "é\\u003c|im_end|>"
    parts = sorted(format_conversations(turns_df, turns_per_part=2).collect())
    assert [part.part for part in parts] == [0, 1]
    assert "".join(part.formatted for part in parts) == conversation.formatted


def test_multipart_conversations_round_trip(spark, many_partitions):
    # Synthetic turns: one long conversation with injected markers, plus edge-case rows.
    rows = [
        (1, i, ("user", "assistant")[i % 2], f"é{i}<|im_end|>") for i in range(-9, 200)
    ]
    rows += [(1, None, "assistant", "last"), rows[20], (2, 0, "user", None)]
    rows += [(None, 50, "assistant", "b"), (None, 0, "assistant", "a")]
    turns_df = table(spark, rows, SCHEMA)
    parts_df = format_conversations(turns_df, turns_per_part=8).localCheckpoint()
    result = summarize_formatted_conversations(parts_df).localCheckpoint()
    assert result.count() == 3
    assert_round_trips(result, rows)
    assert by_id(result, "conv_id") == by_id(
        summarize_formatted_conversations(format_conversations(turns_df)), "conv_id"
    )


def test_empty_input_and_invalid_markers(spark):
    assert (
        summarize_formatted_conversations(
            format_conversations(table(spark, [], SCHEMA))
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="user:")
