"""Personal data in texts, found with built-in functions alone.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words
next to a span raise or lower its score. All patterns take linear time and constant stack, however
long the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    ifnull,
    inline,
    isnotnull,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from grantcast.llm import validators
from grantcast.llm.expressions import byte_range, let, piece_ends, text_or_empty


class PiiRecognizer(NamedTuple):
    """How to recognise one kind of personal data.

    A confirmed match starts with ``score``, and ``context`` lists the words that raise it. Matches
    of a ``base`` kind are reported whatever their score. Every match must hold a digit or an ``@``,
    because texts with neither are not searched.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    base: bool = False


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PHONE_CONTEXT = "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"

PII_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.8,
        "mail|email|contact|write|courriel|correo",
        base=True,
    ),
    PiiRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        validators.is_ip_address,
        0.6,
        "ip|address|host|server|client|login",
        base=True,
    ),
    PiiRecognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        validators.is_card_number,
        0.6,
        "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
        base=True,
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        validators.is_phone_number,
        0.6,
        _PHONE_CONTEXT,
        base=True,
    ),
    PiiRecognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        validators.is_iban,
        0.8,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    PiiRecognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        validators.is_social_security_number,
        0.5,
        "ssn|social|security|taxpayer",
    ),
    PiiRecognizer(
        "routing",
        r"\b[0-9]{9}\b",
        validators.is_routing_number,
        0.3,
        "routing|aba|bank|wire",
    ),
    PiiRecognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        validators.is_phone_number,
        0.3,
        _PHONE_CONTEXT,
    ),
    PiiRecognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        validators.looks_random,
        0.3,
        "token|secret|password|key|apikey|bearer",
    ),
)

# Words that suggest that a number next to them is not about a person.
NEGATIVE_CONTEXT = (
    "example|sample|dummy|version|isbn|order|invoice|part|commit|checksum"
)

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25
MIN_SCORE = 0.5


def find_personal_data(
    docs: DataFrame,
    kinds: Sequence[PiiRecognizer] = PII_RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``doc_id`` and the ``spans`` found in its whole ``text``, one row per input row.

    A span has ``kind``, ``score``, ``start`` and ``end`` in code points (from 0, end exclusive),
    and ``byte_start`` and ``byte_end`` in UTF-8. Spans are ordered by start and then by ``rank``,
    the place of their kind in ``kinds``. Those of one kind never overlap, and a match that fails
    its validator is dropped without a retry. A null or empty text has no spans. Other columns are
    ignored, and nothing is shuffled.
    """
    found = struct(_find_spans(text_or_empty(), kinds, min_score).alias("spans"))
    return docs.select("doc_id", inline(array(found)))


def redact(
    docs: DataFrame,
    kinds: Sequence[PiiRecognizer] = PII_RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace every span in ``text`` by its kind, such as ``[EMAIL]``.

    Overlapping spans become one, named after the first. A null text stays null, and all rows and
    other columns stay as they are.
    """
    text = col("text")

    def mask(spans: Column) -> Column:
        parts = struct(
            text.cast("binary").alias("bytes"),
            sort_array(spans["byte_end"]).alias("ends"),
        )
        masked = let(
            parts, lambda part: _mask_spans(part["bytes"], spans, part["ends"])
        )
        return when(size(spans) > 0, masked).otherwise(text)

    return docs.withColumn(
        "text", let(_find_spans(text_or_empty(), kinds, min_score), mask)
    )


def _mask_spans(encoded: Column, spans: Column, ends: Column) -> Column:
    # A span overlaps no earlier one exactly if all earlier spans have ended by its start.
    def up_to(span: Column, at: Column) -> Column:
        clear = ifnull(get(ends, at - 1), lit(0))
        kept = byte_range(encoded, clear, span["byte_start"])
        piece = concat(kept, lit("["), upper(span["kind"]), lit("]"))
        return when(clear <= span["byte_start"], piece)

    tail = byte_range(encoded, array_max(ends), length(encoded))
    return concat_ws("", transform(spans, up_to), tail)


def _find_spans(
    text: Column, kinds: Sequence[PiiRecognizer], min_score: float
) -> Column:
    by_kind = [
        _find_recognizer_spans(text, kind, rank, 0.0 if kind.base else min_score)
        for rank, kind in enumerate(kinds)
    ]
    return when(text.rlike("[0-9@]"), sort_array(concat(*by_kind))).otherwise(array())


def _find_recognizer_spans(
    text: Column, kind: PiiRecognizer, rank: int, min_score: float
) -> Column:
    """The text is gaps and matches in turn, so their running lengths place every match."""

    def describe(matches: Column, gaps: Column, ends: Column) -> Column:
        def span(match: Column, at: Column) -> Column:
            fields = struct(
                (ends["chars"][at] - length(match)).alias("start"),
                lit(rank).alias("rank"),
                ends["chars"][at].alias("end"),
                lit(kind.name).alias("kind"),
                _score_match(kind, gaps[at], gaps[at + 1]).alias("score"),
                (ends["bytes"][at] - octet_length(match)).alias("byte_start"),
                ends["bytes"][at].alias("byte_end"),
            )
            return when(kind.confirm(match), fields)

        return F.filter(
            transform(matches, span), lambda found: found["score"] >= min_score
        )

    def place(matches: Column) -> Column:
        def between(gaps: Column) -> Column:
            steps = transform(matches, lambda match, at: concat(gaps[at], match))
            return let(
                let(steps, piece_ends), lambda ends: describe(matches, gaps, ends)
            )

        placed = let(split(text, kind.pattern), between)
        return when(size(matches) > 0, placed).otherwise(array())

    return let(regexp_extract_all(text, lit(kind.pattern), 0), place)


def _score_match(kind: PiiRecognizer, before: Column, after: Column) -> Column:
    reach = lit(CONTEXT_CHARS)
    nearby = concat_ws(
        " ", substring(before, -reach, reach), substring(after, 1, reach)
    )

    def mentions(listed: str) -> Column:
        return nearby.rlike(rf"(?iu)(?<!\p{{L}})(?:{listed})(?!\p{{L}})").cast("int")

    change = CONTEXT_BONUS * mentions(kind.context) - CONTEXT_PENALTY * mentions(
        NEGATIVE_CONTEXT
    )
    return F.round(greatest(lit(0.0), least(lit(1.0), kind.score + change)), 2)
