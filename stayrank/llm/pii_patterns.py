"""Detect PII with regular expressions and validation checks. Every scan is linear in the text length."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Each pattern matches only at the start of a run of its leading characters; if that fails, so would a later start.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_EMAIL_AT_RUN_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]+")

# Luhn lookup table: entry d is the digit sum of 2 * d.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A labelled text range in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return _NON_DIGITS.sub("", text)


def is_card_number(digits: str) -> bool:
    """Return whether the string has 12 to 19 digits and passes the Luhn check."""
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::-2]))
        + sum(_LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def is_ip_address(text: str) -> bool:
    """Return whether the text is an IPv4 address: four dot-separated numbers from 0 to 255."""
    return bool(_IP.fullmatch(text)) and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split(".")
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _EMAIL_AT_RUN_START.search(
        text, position
    ):
        yield match
        position = match.end()


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not retried."""
    matches_by_kind = (
        _find_emails(text),
        (match for match in _IP.finditer(text) if is_ip_address(match[0])),
        (
            match
            for match in _CARD.finditer(text)
            if is_card_number(extract_digits(match[0]))
        ),
        (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(extract_digits(match[0])) <= 15
        ),
    )
    return [
        Span(kind, *match.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind)
        for match in matches
    ]
