"""Personal data (PII) detection using regular expressions and checksums."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII span of type ``kind``, from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


# A match that fails after its leading run of characters also fails from any later start in that
# run. (*SKIP) skips those start positions, which keeps the search linear on long runs.
_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+", _is_ip_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
_COMPILED = [
    (kind, regex.compile(pattern), check)
    for kind, (pattern, check) in _PATTERNS.items()
]

PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost matches that pass validation, ordered by kind, then start."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in _COMPILED
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
