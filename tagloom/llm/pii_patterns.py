"""Detect fixed-format PII with regexes: email and IPv4 addresses, card and phone numbers."""

from __future__ import annotations

import string

import regex

from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


# Maps each kind to (prefilter characters, regex, validator). Every match contains at least one
# prefilter character. (*SKIP) resumes a failed search after the consumed run, which keeps matching
# linear on long runs.
_PII_PATTERNS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (string.digits, r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip_address),
    "card": (string.digits, r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
PATTERN_KINDS = tuple(_PII_PATTERNS)


def pattern_spans(text: str) -> list[dict]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind, then start."""
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (prefilter_chars, pattern, is_valid) in _PII_PATTERNS.items()
        if any(char in text for char in prefilter_chars)
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]
