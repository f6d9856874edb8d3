"""Checksum and format validators for candidate PII matches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    conv,
    forall,
    ifnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from grantcast.llm.expressions import let, total


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255. Leading zeros are allowed."""
    return forall(
        split(match, r"\."),
        lambda octet: ifnull(octet.try_cast("int") <= 255, lit(False)),
    )


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""
    return let(
        _extract_digits(match),
        lambda digits: length(digits).between(12, 19)
        & call_function("luhn_check", digits),
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return length(_extract_digits(match)).between(9, 15)


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters and a mod-97 checksum of 1.

    The checksum moves the first four characters to the end and maps letters to numbers (A = 10).
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    def is_valid(iban: Column) -> Column:
        rotated = concat(substring(iban, 5, 30), substring(iban, 1, 4))
        remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
        return length(iban).between(15, 34) & (remainder == 1)

    return let(replace(match, lit(" ")), is_valid)


def is_social_security_number(match: Column) -> Column:
    """Check that none of the three SSN groups is in a range the United States never issues."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def is_routing_number(match: Column) -> Column:
    """Check the ABA checksum: digits weighted 3, 7, 1 must sum to a positive multiple of ten."""
    weights = lit([3, 7, 1])
    terms = transform(
        split(match, ""), lambda digit, i: digit.cast("int") * weights[i % 3]
    )
    return let(total(terms), lambda checksum: (checksum > 0) & (checksum % 10 == 0))


def looks_random(match: Column) -> Column:
    """Check for at least two digit-to-letter transitions, typical of secret keys but not words."""
    return size(regexp_extract_all(match, lit("[0-9][A-Za-z]"), 0)) >= 2


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")
