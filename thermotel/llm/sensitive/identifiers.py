"""Pattern-based detection of personal identifiers: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator

from thermotel.llm.sensitive.spans import Span

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Any text that contains an identifier matches this pattern.
PREFILTER_PATTERN = r"@|[0-9]\.[0-9]|[0-9]([ -]?[0-9]){13}|\+[0-9]"

# The optional domain and the lookbehind keep matching linear: a failed run is not retried from positions inside it.
_EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_RE = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD_RE = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_RE = re.compile(r"[^0-9]+")


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind. Matches that fail validation are dropped, not shortened."""
    if "@" in text:
        yield from (
            Span("email", *match.span())
            for match in _EMAIL_RE.finditer(text)
            if match[1]
        )
    yield from (
        Span("ip", *match.span())
        for match in _IP_RE.finditer(text)
        if all(map(_is_octet, match.groups()))
    )
    yield from (
        Span("card", *match.span())
        for match in _CARD_RE.finditer(text)
        if _is_luhn_valid(_extract_digits(match[0]))
    )
    yield from (
        Span("phone", *match.span())
        for match in _PHONE_RE.finditer(text)
        if 10 <= len(_extract_digits(match[0])) <= 15
    )


def normalize_identifier(span: Span, text: str) -> str:
    """Return a canonical ``kind:value`` key for the identifier, ignoring case and digit grouping."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _extract_digits(text: str) -> str:
    return _NON_DIGIT_RE.sub("", text)


def _is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_luhn_valid(digits: str) -> bool:
    """Check the length and Luhn checksum: with every second digit from the right doubled, the digit sum is a multiple of 10."""
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
