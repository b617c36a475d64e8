"""Utilities for masking and formatting text spans. Offsets are in code points, with an exclusive end."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def prefilter_rows(strings: pa.Array, pattern: str) -> list[int]:
    """Return the indices of rows matching the RE2 ``pattern``, so that most texts can skip the slower exact search."""
    return pc.indices_nonzero(pc.match_substring_regex(strings, pattern)).to_pylist()


def sort_and_mask_spans(
    strings: pa.Array,
    spans_by_row: Mapping[int, Iterable[Span]],
    kinds: Sequence[str],
    get_replacement: Callable[[str, str], str],
) -> list:
    """Return each row's spans, sorted by start and then in ``kinds`` order, and its text with those spans masked."""
    spans: list[list[Span]] = [[] for _ in range(len(strings))]
    for row, row_spans in spans_by_row.items():
        spans[row] = sorted(
            row_spans, key=lambda span: (span.start, kinds.index(span.kind))
        )
    has_spans = np.array([bool(row_spans) for row_spans in spans], bool)
    masked_texts = [
        _mask_spans(strings[row].as_py(), spans[row], get_replacement)
        for row in np.flatnonzero(has_spans)
    ]
    return [
        spans,
        pc.replace_with_mask(strings, has_spans, pa.array(masked_texts, strings.type)),
    ]


def _mask_spans(
    text: str, spans: Sequence[Span], get_replacement: Callable[[str, str], str]
) -> str:
    """Replace each span in ``text``. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], get_replacement(kind, text[start:end])
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
