"""Tokenize batches of texts into terms: maximal runs of letters, marks and numbers, lowercased."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.llm.texts import (
    NUM_CODE_POINTS,
    Texts,
    classify_bytes,
    lengths_to_offsets,
    find_true_runs,
    with_arrow_columns,
)


@cache
def word_characters() -> np.ndarray:
    """Return a lookup table indexed by code point: 1 for word characters, 0 otherwise."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in range(NUM_CODE_POINTS)
        ],
        np.uint8,
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens for a batch of texts.

    Word ``i`` is ``dictionary[terms[i]]`` and spans bytes ``starts[i]:ends[i]``. ``firsts[d]`` is the index of
    the first word of text ``d``.
    """

    dictionary: pa.Array
    terms: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: Texts, word_char_table: np.ndarray) -> "Words":
        is_word_byte = classify_bytes(texts.data, word_char_table).view(bool)
        starts, ends = find_true_runs(is_word_byte, texts.offsets)
        raw_tokens = (
            Texts(texts.data[is_word_byte], lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        lowercased = pc.utf8_lower(
            raw_tokens.dictionary.cast(pa.string())
        ).dictionary_encode()
        term_ids = lowercased.indices.to_numpy()[raw_tokens.indices.to_numpy()]
        return cls(
            lowercased.dictionary,
            term_ids,
            starts,
            ends,
            starts.searchsorted(texts.offsets),
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return arrays of text indices, term ids and term frequencies, sorted by text and then term."""
        doc_indices = np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))
        packed_pairs, counts = np.unique(
            doc_indices << 32 | self.terms, return_counts=True
        )
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts

    def among(self, terms: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that occur in ``terms``."""
        return pc.is_in(self.dictionary, terms).to_numpy(zero_copy_only=False)[
            self.terms
        ]


def with_distinct_terms(docs: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Add a ``terms`` column with the distinct terms in ``text``, which must be non-null, valid UTF-8."""
    word_char_table = word_characters()

    def extract_terms(strings: pa.Array) -> list[pa.Array]:
        words = Words.of(Texts.of(strings), word_char_table)
        doc_indices, term_ids, _ = words.counts()
        offsets = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(strings))
        ).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, words.dictionary.take(term_ids))]

    return with_arrow_columns(
        docs, [F.col("text")], extract_terms, "terms ARRAY<STRING>", keep_columns
    )
