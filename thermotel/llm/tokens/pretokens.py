"""Split a chunk of texts into pre-tokens, the spans within which byte pairs may merge.

The split points match those of ``SPLIT_PATTERN``. They are derived from the classes of adjacent characters, so
a few vectorized operations find them for a whole chunk.
"""

import re
from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, normalizers

from thermotel.llm.texts import NUM_CODE_POINTS, Texts, classify_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _NUMBER, _BLANK = 1, 2, 3


def build_character_classes() -> np.ndarray:
    """Classify every code point with the tokenizer's own regex engine, as Unicode versions differ between engines."""
    code_points = np.r_[0:0xD800, 0xE000:NUM_CODE_POINTS].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.zeros(NUM_CODE_POINTS, np.uint8)
    for label, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_BLANK, r"\s")):
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = label
    return classes


def pretokenize(
    texts: Texts, classes: np.ndarray, special_tokens: Sequence[bytes] = ()
) -> tuple[Texts, np.ndarray]:
    """Return all pre-tokens and each text's offset into them. A special token is always a single pre-token."""
    data = texts.data
    special_spans = _find_special_token_spans(texts, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[special_spans.ravel()] = True

    byte_classes = classify_bytes(data, classes)
    is_start = is_boundary.copy()
    is_start[1:-1] |= (byte_classes[1:] != byte_classes[:-1]) & (data[:-1] != ord(" "))
    # When non-whitespace follows a whitespace run, the run's last character starts a new pre-token.
    is_last_whitespace = (
        (byte_classes[:-1] == _BLANK)
        & (byte_classes[1:] != _BLANK)
        & ~is_boundary[1:-1]
    )
    is_start[:-2] |= is_last_whitespace & (data[:-1] < 0x80)
    multibyte_positions = np.flatnonzero(is_last_whitespace & (data[:-1] >= 0x80))
    for _ in range(2):
        multibyte_positions -= (data[multibyte_positions] & 0xC0 == 0x80) & (
            multibyte_positions > 0
        )
    is_start[multibyte_positions] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(contraction, 1):
            matches = matches[~is_boundary[matches + i]]
            matches = matches[data[matches + i] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(contraction)] = True

    for start, end in special_spans:
        is_start[start + 1 : end] = False
    split_points = np.flatnonzero(is_start)
    return Texts(data, split_points), np.searchsorted(split_points, texts.offsets)


def _find_special_token_spans(
    texts: Texts, special_tokens: Sequence[bytes]
) -> np.ndarray:
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
            spans += (
                match.span() for match in pattern.finditer(texts.data.data, start, end)
            )
    return np.array(spans, np.int64).reshape(-1, 2)
