"""Strict regex patterns and validators for detecting PII without a model."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A PII span of one of the ``KINDS``, covering code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int


_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# A match that fails at the start of a run of these characters fails throughout it. Retrying would take quadratic time.
_RUN_START_LOOKBEHINDS = {"email": r"(?<![A-Za-z0-9._%+-])", "ip": r"(?<![0-9])"}

_UNANCHORED_REGEXES = {
    kind: re.compile(pattern) for kind, pattern in _PII_PATTERNS.items()
}
_RUN_START_REGEXES = {
    kind: re.compile(_RUN_START_LOOKBEHINDS.get(kind, "") + pattern)
    for kind, pattern in _PII_PATTERNS.items()
}


def strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping those that fail validation."""
    return in_order(
        span
        for span in matches(text)
        if is_valid(span.kind, text[span.start : span.end])
    )


def matches(text: str) -> Iterator[Span]:
    """Yield the regex matches for each PII kind, without validating them."""
    has_digit = any(digit in text for digit in "0123456789")
    for kind in KINDS:
        if "@" in text if kind == "email" else has_digit:
            end = 0
            while match := _UNANCHORED_REGEXES[kind].match(
                text, end
            ) or _RUN_START_REGEXES[kind].search(text, end):
                yield Span(kind, *match.span())
                end = match.end()


def is_valid(kind: str, value: str) -> bool:
    """Check that IP octets are at most 255, cards have 12-19 digits and pass Luhn, and phones have 9-15 digits."""
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = extract_digits(value)
    if kind == "card":
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def has_word_boundaries(span: Span, text: str) -> bool:
    """Check that the span is not part of a longer word or number."""
    return not any(
        map(
            str.isalnum,
            text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1],
        )
    )


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if "0" <= char <= "9"]


def in_order(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of ``KINDS``."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))
