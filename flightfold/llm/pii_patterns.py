"""Regex patterns for standard PII formats, and validators that filter out false positives."""

import ipaddress
import re
from collections.abc import Sequence
from typing import NamedTuple

import regex

# The lookbehinds do not affect what matches. They prevent a long non-matching run from being
# rescanned from each of its characters.
_PII_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PII_TYPES = tuple(_PII_PATTERNS)
# Prefilter: a pattern runs only if the text contains one of its trigger characters.
_TRIGGER_CHARS = {"email": "@", "ip": "0123456789", "card": "0123456789", "phone": "+"}
_EMAIL_HINT_PATTERN = re.compile(
    r"\w ?(?:@|[\[({]at[\])}]) ?\w|\w at \S+ dot \w", re.IGNORECASE
)


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def luhn_sum(digits: Sequence[int]) -> int:
    return sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )


def _is_valid_ipv4(text: str) -> bool:
    if ":" in text:
        try:
            return not ipaddress.IPv6Address(text).is_unspecified
        except ValueError:
            return False
    octets = [
        re.fullmatch("0*([0-9]{1,3})", part)
        for part in text.replace("[.]", ".").split(".")
    ]
    return len(octets) == 4 and all(octet and int(octet[1]) <= 255 for octet in octets)


def is_valid(kind: str, text: str) -> bool:
    """Check whether ``text``, in any format, is plausible for ``kind``. Unknown kinds pass."""
    digits = extract_digits(text)
    match kind:
        case "email":
            return "@" in text or bool(_EMAIL_HINT_PATTERN.search(text))
        case "ip":
            return _is_valid_ipv4(text)
        case "card":
            return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone":
            return 10 <= len(digits) <= 15
    return True


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid, leftmost non-overlapping matches, ordered by start, then kind."""
    spans = [
        Span(kind, *match.span())
        for kind, pattern in _PII_PATTERNS.items()
        if any(char in text for char in _TRIGGER_CHARS[kind])
        for match in pattern.finditer(text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
