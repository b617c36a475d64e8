"""Secret detection using known patterns and, for long strings that match no pattern, entropy.

A candidate is a run of characters from one character class. It is reported if the Shannon entropy of any sliding
window reaches the class's threshold. This detects a random key even inside a long low-entropy string, where the
overall entropy would hide it. A run shorter than the window is scored as a whole, against a threshold scaled down
to the maximum entropy possible for its length.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from thermotel.llm.sensitive.spans import (
    SPANS_TYPE,
    Span,
    prefilter_rows,
    sort_and_mask_spans,
)
from thermotel.llm.texts import to_valid_utf8, with_arrow_columns

CREDENTIAL_KINDS = ("assign", "access", "hex")
REDACTED = "[SECRET]"

_SECRET_ASSIGNMENT_RE = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_AWS_ACCESS_KEY_RE = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_SECRET_RE = re.compile(r"[0-9a-f]{24,}")
_PREFILTER_PATTERN = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}"
# Matches one path segment or one side of an assignment, including trailing delimiters.
_SEGMENT_RE = re.compile(r"[^/=]*[/=]*")


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags runs of ``characters`` (a regex set) containing ``mixed`` and reaching ``min_bits`` per character."""

    kind: str
    characters: str
    mixed: str
    window: int
    min_bits: float
    # Shorter strings rarely repeat a character, random or not, so entropy cannot distinguish a key from a name.
    min_length: int = 16

    @property
    def run(self) -> str:
        return f"[{self.characters}]{{{min(self.min_length, self.window)},}}"

    def looks_random(self, candidate: str) -> bool:
        window = min(self.window, len(candidate))
        threshold = self.min_bits * (
            math.log(window, self.window) if window < self.window else 1
        )
        return any(
            entropy >= threshold - 1e-9
            for entropy in sliding_window_entropies(candidate, window)
        )


# Over 24 characters, random hex has about 3.4 bits per character and random Base64 about 4.2; long words stay below 3.8.
# Base32 and single-case alphanumerics have about 4.0. Ordinary words can reach their thresholds, so these classes also
# require a digit between letters.
CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", r"[0-9][A-Fa-f]|[A-Fa-f][0-9]", 24, 3.0),
    CharacterClass(
        "entropy_base64",
        "A-Za-z0-9+/_=-",
        r"[0-9][G-Zg-z]|[G-Zg-z][0-9]|(?:[a-z]{1,2}[A-Z]+){4}",
        24,
        4.0,
    ),
    CharacterClass("entropy_base32", "A-Z2-7", r"[A-Z][2-7]+[A-Z]", 24, 3.5),
    CharacterClass("entropy_upper", "A-Z0-9", r"[A-Z][0-9]+[A-Z]", 24, 3.6),
    CharacterClass("entropy_lower", "a-z0-9", r"[a-z][0-9]+[a-z]", 24, 3.6),
)
# High-entropy strings that are not secrets: UUIDs, integrity hashes, placeholders and alphabet sequences.
ALLOW_LIST = (
    r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-.*",
    r"example|placeholder|changeme",
    r"abcdefghijkl|0123456789abcdef",
)


@dataclass(frozen=True)
class SecretScanner:
    """Scans a batch of texts for secrets. Used by operators that mask secrets along with other sensitive data."""

    classes: Sequence[CharacterClass] = CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    @property
    def kinds(self) -> tuple[str, ...]:
        return (*CREDENTIAL_KINDS, *(char_class.kind for char_class in self.classes))

    def spans(self, strings: pa.Array) -> dict[int, list[Span]]:
        prefilter = "|".join(
            [_PREFILTER_PATTERN, *(char_class.run for char_class in self.classes)]
        )
        allow_patterns = [re.compile(pattern, re.I) for pattern in self.allow_list]
        texts = (
            (row, strings[row].as_py()) for row in prefilter_rows(strings, prefilter)
        )
        return {
            row: [
                *find_pattern_secrets(text),
                *find_high_entropy_spans(text, self.classes, allow_patterns),
            ]
            for row, text in texts
        }


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``spans`` of detected secrets, sorted by start and then kind, and the ``redacted`` text, without a shuffle.

    A case-insensitive ``allow_list`` match within a run exempts the segments it overlaps (delimited by ``/`` and ``=``).
    The rest of the run is scanned as usual, and known patterns are always reported. Null text yields no spans and an
    empty string. Texts of any length are scanned in full, in linear time.
    """
    scanner = SecretScanner(classes, allow_list)

    def redact_batch(strings: pa.Array) -> list:
        return sort_and_mask_spans(
            strings, scanner.spans(strings), scanner.kinds, lambda kind, value: REDACTED
        )

    return with_arrow_columns(
        docs,
        [to_valid_utf8(text)],
        redact_batch,
        f"spans {SPANS_TYPE}, redacted STRING",
        keep,
    )


def find_pattern_secrets(text: str) -> Iterator[Span]:
    """Yield spans for credential assignments (from the name through the value), AWS access key IDs and long hex strings."""
    yield from (
        Span("assign", *match.span())
        for match in _SECRET_ASSIGNMENT_RE.finditer(text)
        if len(match[2]) >= 6
    )
    yield from (
        Span("access", *match.span()) for match in _AWS_ACCESS_KEY_RE.finditer(text)
    )
    yield from (Span("hex", *match.span()) for match in _HEX_SECRET_RE.finditer(text))


def find_high_entropy_spans(
    text: str, classes: Sequence[CharacterClass], allow_patterns: Sequence[re.Pattern]
) -> Iterator[Span]:
    """Yield high-entropy runs for each class in order, skipping runs fully covered by earlier reported or allowed spans."""
    covered = bytearray(len(text))
    for char_class in classes:
        for match in re.finditer(char_class.run, text):
            if covered.find(0, *match.span()) < 0:
                continue
            masked_run = _mask_allowed_segments(match[0], allow_patterns)
            offset = match.start()
            for submatch in re.finditer(f"(\0+)|{char_class.run}", masked_run):
                is_secret = (
                    not submatch[1]
                    and re.search(char_class.mixed, submatch[0])
                    and char_class.looks_random(submatch[0])
                )
                if is_secret:
                    yield Span(
                        char_class.kind,
                        offset + submatch.start(),
                        offset + submatch.end(),
                    )
                if is_secret or submatch[1]:
                    covered[offset + submatch.start() : offset + submatch.end()] = (
                        b"\1" * len(submatch[0])
                    )


def _mask_allowed_segments(candidate: str, allow_patterns: Sequence[re.Pattern]) -> str:
    """Replace each segment that overlaps an allow-list match with NUL characters."""
    allowed_mask = bytearray(len(candidate))
    for match in (
        match for pattern in allow_patterns for match in pattern.finditer(candidate)
    ):
        allowed_mask[match.start() : match.end()] = b"\1" * len(match[0])
    if 1 not in allowed_mask:
        return candidate
    return _SEGMENT_RE.sub(
        lambda segment: (
            segment[0]
            if allowed_mask.find(1, *segment.span()) < 0
            else "\0" * len(segment[0])
        ),
        candidate,
    )


def sliding_window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the entropy in bits of each window. Each step changes two counts, so only two terms of the sum are updated."""
    entropy_terms = [
        0.0,
        *(
            -count / window * math.log2(count / window)
            for count in range(1, window + 1)
        ),
    ]
    counts = Counter(candidate[:window])
    entropy = sum(entropy_terms[count] for count in counts.values())
    yield entropy
    for outgoing, incoming in zip(candidate, candidate[window:]):
        for character, delta in ((outgoing, -1), (incoming, 1)):
            entropy += (
                entropy_terms[counts[character] + delta]
                - entropy_terms[counts[character]]
            )
            counts[character] += delta
        yield entropy
