"""Detection of personal identifiers (PII) by format alone, without surrounding context."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratinglab.llm.spans import SPANS_TYPE, sort_spans, matches, span


@dataclass(frozen=True)
class IdentifierFormat:
    """An identifier type with its regex, match validator and cheaper prefilter regex (``hint``).

    Patterns limit backtracking and use possessive quantifiers on groups, because Java's regex
    engine otherwise takes quadratic time on a long word and overflows the stack on a long number.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    hint: str


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), passes_luhn
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


IDENTIFIER_FORMATS = (
    IdentifierFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        hint="@",
    ),
    IdentifierFormat(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        hint=r"[0-9]\.[0-9]",
    ),
    IdentifierFormat("card", r"[0-9](?:[ -]?[0-9])++", _is_card, hint="[0-9]"),
    IdentifierFormat("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, hint=r"\+[0-9]"),
)


def may_hold_identifier(text: Column) -> Column:
    """Check whether a text contains a digit or an at sign, as every supported format requires."""
    return text.rlike("[0-9@]")


def formal_spans(text: Column) -> Column:
    """Return all valid matches, sorted by start offset and then by ``IDENTIFIER_FORMATS`` order.

    Each format is matched independently, so spans of different kinds may overlap. A match that
    fails validation is dropped, and its substrings are not retried.
    """
    empty_spans = F.array().cast(SPANS_TYPE)

    def find_format_spans(fmt: IdentifierFormat) -> Column:
        valid_matches = F.filter(
            matches(text, fmt.pattern), lambda match: fmt.is_valid(match["value"])
        )
        spans = F.transform(valid_matches, lambda match: span(F.lit(fmt.kind), match))
        return F.when(text.rlike(fmt.hint), spans).otherwise(empty_spans)

    all_spans = sort_spans(F.concat(*map(find_format_spans, IDENTIFIER_FORMATS)))
    return F.when(may_hold_identifier(text), all_spans).otherwise(empty_spans)


def identifier_kind(value: Column) -> Column:
    """Return the kind of the first format that matches and validates the whole value, or null."""
    return F.coalesce(
        *(
            F.when(
                value.rlike(rf"\A(?:{fmt.pattern})\z") & fmt.is_valid(value), fmt.kind
            )
            for fmt in IDENTIFIER_FORMATS
        )
    )
