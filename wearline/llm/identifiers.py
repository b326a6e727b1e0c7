"""Patterns and validators for identifiers with a known format, and for candidate identifiers.

The patterns use possessive quantifiers and match only at the start of a character run. They find the same matches as
their backtracking equivalents, but in linear time and without recursion, so that a megabyte of digits or letters cannot
stall or crash a task.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.llm.matching import bind_once

_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_TOKEN_PATTERN = r"[\p{L}./+-]*+[0-9_@](?:[./+-]?+[\p{L}\w@])*+"


class IdentifierFormat(NamedTuple):
    """A regex `pattern` whose matches must pass `is_valid`. `clue` is a prefilter: texts without it can be skipped."""

    pattern: str
    clue: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def passes_luhn_check(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
        )
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind_once(_extract_digits(value), passes_luhn_check)


IDENTIFIER_FORMATS = {
    "email": IdentifierFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": IdentifierFormat(
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_valid_ipv4
    ),
    "card": IdentifierFormat(r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_valid_card_number),
    "phone": IdentifierFormat(
        _PHONE_PATTERN,
        r"\+",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}

# Matches a phone number, digit groups separated by spaces or hyphens, or a token containing a digit, underscore or @.
# Candidates are limited to the maximum length of an email address.
CANDIDATE_FORMAT = IdentifierFormat(
    rf"{_PHONE_PATTERN}|(?<![\p{{L}}\w@./+-])"
    rf"(?:[0-9]++(?:[ -][0-9]++)++(?![\p{{L}}_@]|\.[0-9])|{_TOKEN_PATTERN})",
    "[0-9_@]",
    lambda value: F.length(value).between(5, 254),
)


def extract_labelled_values(
    text: Column | str, labels: Sequence[str], min_chars: int
) -> Column:
    """Extract tokens of at least `min_chars` that follow one of `labels` (ignoring case) and a colon or equals sign.

    Both label and token may be quoted. A space in a label also matches a hyphen, an underscore or no separator.
    """
    label_pattern = (
        "|".join(
            "[ _-]?".join(rf"\Q{word}\E" for word in label.split()) for label in labels
        )
        or "(?!)"
    )
    pattern = rf"""[:=](?<=(?i:{label_pattern})["']? ?[:=]) ?["']?({_TOKEN_PATTERN})"""
    return F.filter(
        F.regexp_extract_all(text, F.lit(pattern), 1),
        lambda value: F.length(value) >= min_chars,
    )
