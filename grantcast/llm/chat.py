"""Chat formatting that is proven by a round trip, with built-in functions alone.

Each turn is rendered, parsed again and compared with its source. Where the two differ, the content
conflicts with the template, and it is escaped more and more thoroughly until they agree. So no
text can forge a turn, and a text without conflicts stays exactly as it was.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from grantcast.llm.expressions import byte_range, let, piece_ends, text_or_empty

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar ``(turn_start role role_end text turn_end separator)*``.

    An escaped character is written like ``\\u003c``, so a marker must not begin with a letter, a
    digit or a backslash.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"

    def __post_init__(self) -> None:
        if not all(
            re.match(r"[^A-Za-z0-9\\]", marker) for marker in self._role_markers
        ):
            raise ValueError(
                "markers must begin with neither a letter, a digit nor a backslash"
            )

    def render(self, turn: Column) -> Column:
        """The text of a struct of an escaped ``role`` and ``text``."""
        head = concat(lit(self.turn_start), turn["role"], lit(self.role_end))
        return concat(head, turn["text"], lit(self.turn_end + self.separator))

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as unescaped structs of ``role`` and ``text``."""

        def turn(body: Column) -> Column:
            role = substring_index(body, self.role_end, 1)
            text = substr(body, length(role) + len(self.role_end) + 1)
            return _turn_struct(self.unescape(role), self.unescape(text))

        pieces = split(formatted, re.escape(self.turn_start))
        return transform(
            F.filter(pieces, lambda _, at: at > 0),
            lambda piece: let(substring_index(piece, self.turn_end, 1), turn),
        )

    def protect(self, role: Column, text: Column) -> Column:
        """The least escaped form of a turn that parses back to exactly that turn."""
        in_role = self._role_markers
        in_text = (self.turn_start, self.turn_end)
        attempts = (
            _turn_struct(role, text),
            _turn_struct(_escape(role, in_role), _escape(text, in_text)),
            _turn_struct(
                _escape(role, _chars_to_escape(in_role)),
                _escape(text, _chars_to_escape(in_text)),
            ),
        )

        def if_faithful(attempt: Column) -> Column:
            return when(
                self.parse(self.render(attempt)) == array(_turn_struct(role, text)),
                attempt,
            )

        failure = raise_error(
            lit("the markers of the chat template overlap each other")
        )
        return coalesce(*(let(attempt, if_faithful) for attempt in attempts), failure)

    def unescape(self, content: Column) -> Column:
        """The source of an escaped role or text."""
        for character in reversed(_chars_to_escape(self._role_markers)):
            content = replace(content, lit(_escape_char(character)), lit(character))
        return content

    @property
    def _role_markers(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, self.role_end


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """``conv_id``, ``part``, the ``formatted`` text and its ``loss_spans``.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by number with nulls last, then by role and text. Repeated rows are repeated turns, a
    null role or text is empty, and null ids form one conversation. There is one span for the text
    of each turn in a trained role, with ``start`` and ``end`` in code points (from 0, end
    exclusive) and ``byte_start`` and ``byte_end`` in UTF-8.

    Turns are escaped where they lie, and then shuffled once. An output row has to fit in memory, so
    give ``turns_per_part`` if a conversation may not: part p then holds the turns numbered from
    ``p * turns_per_part``, and the parts, null last, add up to the whole text. Otherwise it is 0.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("bigint")
    )
    entry = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        template.protect(text_or_empty("role"), text_or_empty()).alias("content"),
        text_or_empty("role").isin(list(trained_roles)).alias("trained"),
    )
    gathered = (
        turns.select("conv_id", part.alias("part"), entry.alias("entry"))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    entries = col("entries")

    def assemble(rendered: Column) -> Column:
        spans = let(
            piece_ends(rendered), lambda ends: _loss_spans(template, entries, ends)
        )
        return struct(
            concat_ws("", rendered).alias("formatted"), spans.alias("loss_spans")
        )

    assembled = let(transform(entries["content"], template.render), assemble)
    return gathered.select("conv_id", "part", inline(array(assembled)))


def summarize_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Summarise formatted conversations from nothing but their text and loss spans.

    ``turns_sha256`` digests role, line feed, text, line feed of every parsed turn. ``loss_chars``
    and ``loss_sha256`` describe the unescaped text under the spans, joined with nothing between.

    Each part is parsed and counted by itself, and the result has one row per conversation. SHA-256
    cannot be combined from parts, so the recovered strings of a conversation must fit in one task.
    """

    def under_mask(encoded: Column) -> Column:
        def source(span: Column) -> Column:
            return template.unescape(
                byte_range(encoded, span["byte_start"], span["byte_end"])
            )

        return concat_ws("", transform("loss_spans", source))

    def lines(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def digest(column: str) -> Column:
        piece = struct(col("part").isNull().alias("unnumbered"), "part", column)
        return sha2(concat_ws("", sort_array(collect_list(piece))[column]), 256)

    parsed = formatted.select(
        "conv_id",
        "part",
        template.parse(col("formatted")).alias("turns"),
        let(col("formatted").cast("binary"), under_mask).alias("loss_text"),
        length("formatted").alias("formatted_chars"),
    )
    recovered = parsed.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        concat_ws("", transform("turns", lines)).alias("turns_text"),
        "loss_text",
        "formatted_chars",
    )
    return recovered.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        digest("turns_text").alias("turns_sha256"),
        F.sum(length("loss_text")).alias("loss_chars"),
        digest("loss_text").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def _loss_spans(template: ChatTemplate, entries: Column, ends: Column) -> Column:
    closing = template.turn_end + template.separator

    def span(entry: Column, at: Column) -> Column:
        text = entry["content"]["text"]
        end = ends["chars"][at] - len(closing)
        byte_end = ends["bytes"][at] - len(closing.encode())
        fields = struct(
            (end - length(text)).alias("start"),
            end.alias("end"),
            (byte_end - octet_length(text)).alias("byte_start"),
            byte_end.alias("byte_end"),
        )
        return when(entry["trained"], fields)

    return F.filter(transform(entries, span), isnotnull)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _chars_to_escape(markers: Iterable[str]) -> list[str]:
    """The escape character, and after it the first character of each marker."""
    return [_ESCAPE, *dict.fromkeys(marker[0] for marker in markers)]


def _escape(content: Column, markers: Iterable[str]) -> Column:
    for marker in markers:
        content = replace(
            content, lit(marker), lit(_escape_char(marker[0]) + marker[1:])
        )
    return content


def _escape_char(character: str) -> str:
    code = ord(character)
    return f"{_ESCAPE}u{code:04x}" if code <= 0xFFFF else f"{_ESCAPE}U{code:08x}"
