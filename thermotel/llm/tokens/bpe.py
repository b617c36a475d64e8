"""Token encoding, decoding and counting. None of these operations requires a shuffle.

Pre-tokens are deduplicated within each chunk of texts. Those known to be a single token skip merging; the rest go
through :mod:`thermotel.llm.tokens.merges`, and the results are cached per task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from thermotel.llm.texts import (
    Texts,
    named,
    lengths_to_offsets,
    to_utf8_bytes,
    with_arrow_columns,
)
from thermotel.llm.tokens.pretokens import pretokenize
from thermotel.llm.tokens.vocabulary import Vocabulary

# A task evicts its merged pre-tokens once the cached pre-tokens and their ids exceed this size.
MAX_CACHE_BYTES = 24 << 20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each text's token ``ids``. A null or empty text yields an empty array."""
    encoder = Encoder(vocabulary)
    return with_arrow_columns(
        docs,
        [to_utf8_bytes(text_col)],
        lambda strings: [encoder.ids(Texts.of(strings))],
        "ids ARRAY<INT>",
        keep,
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which may be invalid UTF-8 if the ids cover a partial text.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    token_bytes = vocabulary.strings
    input_col = named(ids_col).cast("array<int>")
    return with_arrow_columns(
        df,
        [input_col],
        lambda id_lists: [_decode_token_ids(id_lists, token_bytes)],
        "decoded BINARY",
        keep,
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    encoder = Encoder(vocabulary)

    def encode_and_decode(strings: pa.Array) -> list[pa.Array]:
        ids = encoder.ids(Texts.of(strings))
        return [ids, _decode_token_ids(ids, encoder.vocabulary.strings)]

    return with_arrow_columns(
        docs,
        [to_utf8_bytes(text_col)],
        encode_and_decode,
        "ids ARRAY<INT>, decoded BINARY",
        keep,
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each text's ``n_bytes`` and ``n_tokens`` without building its id array. Both are 0 for a null text."""
    encoder = Encoder(vocabulary)

    def compute_counts(strings: pa.Array) -> list[np.ndarray]:
        texts = Texts.of(strings)
        return [texts.lengths, encoder.counts(texts)]

    return with_arrow_columns(
        docs,
        [to_utf8_bytes(text_col)],
        compute_counts,
        "n_bytes BIGINT, n_tokens BIGINT",
        keep,
    )


class Encoder:
    """BPE encoder with a per-task cache of pre-token ids, seeded with whole tokens and extended with merge results."""

    def __init__(self, vocabulary: Vocabulary, max_cache_bytes: int = MAX_CACHE_BYTES):
        self.vocabulary = vocabulary
        self.remembered_bytes = max_cache_bytes
        self._forget()

    def ids(self, texts: Texts) -> pa.ListArray:
        cache_indices, text_offsets = self._entries(texts)
        pretoken_ids = self._ids.take(cache_indices)
        return pa.ListArray.from_arrays(
            pretoken_ids.offsets.take(text_offsets), pretoken_ids.values
        )

    def counts(self, texts: Texts) -> np.ndarray:
        cache_indices, text_offsets = self._entries(texts)
        return np.diff(
            lengths_to_offsets(np.diff(self._ids.offsets.to_numpy())[cache_indices])[
                text_offsets
            ]
        )

    def _entries(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's cache index and each text's offset into those indices, caching any misses."""
        if self._pretokens.nbytes + self._ids.nbytes > self.remembered_bytes:
            self._forget()
        pretokens, text_offsets = pretokenize(
            texts, self.vocabulary.classes, self.vocabulary.specials
        )
        dict_encoded = pretokens.to_arrow().dictionary_encode()
        # Probe with the cache entries, so the hash table is built from the chunk's pre-tokens only.
        matches = (
            pc.index_in(self._pretokens, dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        hits = np.flatnonzero(matches >= 0)
        cache_indices[matches[hits]] = hits

        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        merged_ids, offsets = self.vocabulary.merges.apply(Texts.of(misses))
        cache_indices[cache_indices < 0] = len(self._pretokens) + np.arange(len(misses))
        self._pretokens = pa.concat_arrays([self._pretokens, misses])
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(offsets.astype(np.int32), merged_ids)]
        )
        return cache_indices[dict_encoded.indices.to_numpy()], text_offsets

    def _forget(self) -> None:
        self._pretokens, ids = self.vocabulary.whole, self.vocabulary.whole_ids
        self._ids = pa.ListArray.from_arrays(
            np.arange(len(ids) + 1, dtype=np.int32), ids
        )


def _decode_token_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = token_bytes.take(pc.if_else(in_range, ids, None))
    offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    ).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )
