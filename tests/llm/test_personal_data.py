"""Compare detected personal data (PII) spans against a reference regex search.

All addresses, numbers and credentials in these tests are fake.
"""

import re

import pyarrow as pa

from grantcast.llm import jobs
from grantcast.llm.personal_data import find_personal_data, redact
from tests.llm.support import (
    by_id,
    documents,
    generate_random_strings,
    sample_texts,
    sha256,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


BASE_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(BASE_KINDS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(matches)]


def test_base_spans_match_reference_on_sample_and_edge_case_texts(
    tables, own_tables, random
):
    fragments = [
        *"a_.@+- (1😀\n",
        "a@b.c",
        "1.2",
        ".255",
        ".256",
        ".0007",
        CARD_NUMBER,
        "0000",
        "+49 30 ",
    ]
    texts = [
        *sample_texts(tables).values(),
        *generate_random_strings(random, fragments, 2_000, 25),
    ]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "é a@b.c " * 5_000,
    ]
    own_tables.add("documents", pa.table({"doc_id": range(len(texts)), "text": texts}))
    result = by_id(own_tables.run(jobs.personal_data_report))
    for doc_id, text in enumerate(texts):
        row, expected_spans = result[doc_id], reference_spans(text)
        assert row["base_sha256"] == sha256(",".join(expected_spans)), text
        actual_spans = row["spans"].split(",")
        assert [
            span for span in actual_spans if span.split(":")[0] in BASE_KINDS
        ] == expected_spans
        for kind in BASE_KINDS:
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )


def test_redaction_depends_on_checksums_and_context(spark):
    redactions = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "DE89370400440532013000": "[IBAN]",
        "routing 011000015": "routing [ROUTING]",
        "SSN: 219-09-9999": "SSN: [SSN]",
        "call (555) 010-4477": "call [LOCAL_PHONE]",
        'token = "0a1b2c3d4e5f0a1b2c3d4e5f"': 'token = "[SECRET]"',
        f"é example {CARD_NUMBER}, a@b.c 😀": "é example [CARD], [EMAIL] 😀",
        "x 1.2.3.4-5.6.7.8@b.c y 1.2.3.4": "x [EMAIL] y [IP]",
    }
    unchanged = [
        "GB83 WEST 1234 5698 7654 32",
        "routing 011000016",
        "about 011000015 grains",
        "part 219-09-9999",
        "SSN 000-12-3456",
        "555 010 4477",
        "0a1b2c3d4e5f0a1b2c3d4e5f",
        "x" * 300_000 + " 1",
        "",
        None,
    ]
    docs = documents(spark, [*redactions, *unchanged])
    result = redact(docs.union(docs))
    assert result.columns == docs.columns
    expected = [text for text in (*redactions.values(), *unchanged) for _ in range(2)]
    assert [
        row.text for row in sorted(result.collect(), key=lambda row: row.doc_id)
    ] == expected


def test_context_adjusts_confidence_score(spark):
    result = by_id(
        find_personal_data(
            documents(
                spark, [f"order {CARD_NUMBER}", CARD_NUMBER, f"Visa {CARD_NUMBER}"]
            )
        )
    )
    assert [result[doc_id]["spans"][0]["score"] for doc_id in range(3)] == [
        0.35,
        0.6,
        0.95,
    ]


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
