"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    get,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from grantcast.llm.expressions import (
    WORD_PATTERN,
    let,
    text_or_empty,
    total,
    split_words,
)


class Rule(NamedTuple):
    """Bounds on a count of ``text_counts``, or on its ratio to another. The bounds still pass."""

    name: str
    count: str
    per: str | None = None
    minimum: float = float("-inf")
    maximum: float = float("inf")


RULES = (
    Rule("too_short", "n_words", minimum=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", maximum=0.5),
    Rule("word_length", "word_chars", per="n_words", minimum=3, maximum=12),
    Rule("symbols", "n_symbols", per="n_words", maximum=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", minimum=0.03),
    Rule("shouting", "n_capital_runs", per="n_words", maximum=0.5),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", maximum=0.5),
    Rule("line_length", "n_words", per="n_lines", minimum=3),
)

# The commonest function words of English, German, French and Spanish, a line each.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not or an
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que pour est dans qui par au sur pas avec
    de la que el en y los se las del un por con no una su para al es lo
    """.split())

PHRASE_WORDS = 3


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """``doc_id``, the counts of its whole ``text``, its ``failed_rules``, and ``kept`` if none.

    There is one row per input row, and other columns are ignored. A null text is empty: all its
    counts are zero, and a ratio to zero fails no rule. A text of n words takes O(n log n) steps.
    """
    return docs.select("doc_id", inline(array(_evaluate_rules(rules, stop_words))))


def filter_by_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``judge_documents`` keeps, with all their columns unchanged."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])


def text_counts(
    text: Column, tokens: Column, stop_words: Collection[str]
) -> dict[str, Column]:
    """The counts that rules may name, for a text and the array of its words."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    listed = sorted(stop_words)
    return {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_stop_words": size(F.filter(tokens, lambda word: lower(word).isin(listed))),
        "n_capital_runs": regexp_count(text, lit(r"\p{Lu}{2,}")),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, lambda all_: size(all_) - size(array_distinct(all_))),
        "n_repeat_words": _count_repeated_phrase_words(tokens),
    }


def _evaluate_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    text = text_or_empty()

    def judge(tokens: Column) -> Column:
        named = text_counts(text, tokens, stop_words)

        def report(counts: Column) -> Column:
            names = array(
                *(when(_violates_rule(rule, counts), rule.name) for rule in rules)
            )
            failed = F.filter(names.cast("array<string>"), isnotnull)
            return struct(
                *(counts[name].alias(name) for name in named),
                failed.alias("failed_rules"),
                (size(failed) == 0).alias("kept"),
            )

        fields = (count.cast("bigint").alias(name) for name, count in named.items())
        return let(struct(*fields), report)

    return let(split_words(text), judge)


def _violates_rule(rule: Rule, counts: Column) -> Column:
    value = try_divide(counts[rule.count], counts[rule.per] if rule.per else lit(1))
    return ~value.between(rule.minimum, rule.maximum)


def _count_repeated_phrase_words(tokens: Column) -> Column:
    """How many words lie in a window of ``PHRASE_WORDS`` words that occurs more than once.

    Sorting plain numbers, a window's hash above its position, finds the few windows that may
    repeat. Only those are then compared word by word.
    """

    def phrase(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(PHRASE_WORDS)]

    def hashed(start: Column) -> Column:
        return shiftleft(xxhash64(*phrase(start)), 32).bitwiseOR(start)

    def spelled(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *phrase(start)).alias("phrase"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        def new_words(start: Column, at: Column) -> Column:
            return least(start - get(starts, at - 1), lit(PHRASE_WORDS))

        return total(transform(starts, new_words))

    windows = sequence(lit(0), size(tokens) - PHRASE_WORDS)
    suspects = _find_duplicates_by_key(
        transform(windows, hashed), lambda key: shiftright(key, 32)
    )
    repeats = _find_duplicates_by_key(
        transform(suspects, spelled), lambda window: window["phrase"]
    )
    count = let(sort_array(repeats["start"]), covered)
    return when(size(tokens) > PHRASE_WORDS, count).otherwise(0)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key, which leads their sort order, with another item."""

    def among(ordered: Column) -> Column:
        def like_a_neighbour(item: Column, at: Column) -> Column:
            return key(item).isin(key(get(ordered, at - 1)), key(get(ordered, at + 1)))

        return F.filter(ordered, like_a_neighbour)

    return let(sort_array(items), among)
