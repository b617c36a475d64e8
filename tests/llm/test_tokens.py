import base64
import os
import random
import tracemalloc
import zlib
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_text, table
from thermotel.llm.queries import RANK_FILE, TOKENIZER_FILE, boundary_records
from thermotel.llm.texts import Texts
from thermotel.llm.tokens.bpe import Encoder, count_tokens, decode, encode, round_trip
from thermotel.llm.tokens.merges import Merges
from thermotel.llm.tokens.packing import pack, assemble_sequences
from thermotel.llm.tokens.pretokens import SPLIT_PATTERN
from thermotel.llm.tokens.vocabulary import load_vocabulary, find_whole_tokens

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(seed, 40 * seed) for seed in range(12))]
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(list("'stremvld SA19.,-\n\t 　é漢🙂"))
    | st.characters(codec="utf-8"),
    max_size=40,
)


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, (TOKENIZER_DIR / name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


TIKTOKEN_ENCODING = load_tiktoken_encoding(RANK_FILE)
HF_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE))


def encode_with_hf(text: str | None) -> list[int]:
    return HF_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_texts(texts: list[str], name: str) -> list[list[int]]:
    return (
        Encoder(load_vocabulary(name))
        .ids(Texts.of(pa.array(texts, pa.string())))
        .to_pylist()
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
def test_encoding_matches_tiktoken_and_hf(texts):
    assert encode_texts(texts, RANK_FILE) == [
        TIKTOKEN_ENCODING.encode_ordinary(text) for text in texts
    ]
    assert encode_texts(texts, TOKENIZER_FILE) == [
        encode_with_hf(text) for text in texts
    ]


def test_merge_ties_resolve_to_leftmost_pair_for_all_tree_sizes():
    rng = random.Random(1)
    words = [
        "".join(rng.choices("aab", k=length))
        for length in range(1, 140)
        for _ in range(20)
    ]
    texts = [" ".join(words), "=" * 70_001]
    assert encode_texts(texts, RANK_FILE) == [
        TIKTOKEN_ENCODING.encode_ordinary(text) for text in texts
    ]


def test_long_word_encoding_matches_hf_with_bounded_memory_per_byte():
    # tracemalloc slows down every merge, so most of the word repeats a letter pair that never merges.
    word = "qj" * 300_000 + "".join(random.Random(2).choices("etaoinshrdlu", k=5_001))
    encoder = Encoder(load_vocabulary(TOKENIZER_FILE))
    texts = Texts.of(pa.array([word]))
    tracemalloc.start()
    ids = encoder.ids(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids.to_pylist() == [encode_with_hf(word)] and peak < 60 * len(word)


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 30])
def test_encoder_cache_does_not_change_output(remembered_bytes):
    encoder = Encoder(load_vocabulary(TOKENIZER_FILE), remembered_bytes)
    for text in TEXTS * 2:
        assert encoder.ids(Texts.of(pa.array([text or ""]))).to_pylist() == [
            encode_with_hf(text)
        ]


def test_encoding_matches_tiktoken_with_alternate_rank_file():
    name = "byte_bpe_multi_50k.tiktoken"
    texts = [text or "" for text in TEXTS]
    assert encode_texts(texts, name) == load_tiktoken_encoding(
        name
    ).encode_ordinary_batch(texts)


def test_whole_tokens_exclude_tokens_unreachable_by_merges():
    ids = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"abc": 258,
    }
    merges = Merges.of(
        list(range(256)), {(98, 99): 0, (97, 98): 1, (257, 99): 2}, [256, 257, 258]
    )
    assert set(ids) - set(find_whole_tokens(ids, merges)) == {b"abc"}


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_encode_matches_tiktoken_and_decode_round_trips(spark):
    vocabulary = load_vocabulary(RANK_FILE)
    rows = collect_sorted_by_id(
        decode(encode(table(spark, TEXTS), vocabulary), vocabulary)
    )
    assert [row.ids for row in rows] == [
        TIKTOKEN_ENCODING.encode_ordinary(text or "") for text in TEXTS
    ]
    assert [bytes(row.decoded) for row in rows] == [
        (text or "").encode() for text in TEXTS
    ]
    assert collect_sorted_by_id(round_trip(table(spark, TEXTS), vocabulary)) == rows


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        enumerate([None, [], [0, None], [-1], [99_999], [0]]),
        "doc_id INT, ids ARRAY<INT>",
    )
    assert [
        row.decoded
        for row in collect_sorted_by_id(decode(ids_df, load_vocabulary(RANK_FILE)))
    ] == [None, b"", None, None, None, b"!"]


def test_token_counts_match_hf(spark):
    rows = collect_sorted_by_id(
        count_tokens(table(spark, TEXTS), load_vocabulary(TOKENIZER_FILE))
    )
    assert [(row.n_bytes, row.n_tokens) for row in rows] == [
        (len((text or "").encode()), len(encode_with_hf(text))) for text in TEXTS
    ]


def test_packed_segments_cover_documents_and_fill_sequences(spark):
    segments_df = pack(table(spark, TEXTS), load_vocabulary(TOKENIZER_FILE), length=100)
    rows = sorted(segments_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    assert [row.sequence_id * 100 + row.offset for row in rows] == [
        0,
        *np.cumsum([row.length for row in rows])[:-1],
    ]
    assert all(0 < row.length <= 100 - row.offset for row in rows)
    rows_by_doc = {
        doc_id: list(group) for doc_id, group in groupby(rows, lambda row: row.doc_id)
    }
    for doc_id, text in enumerate(TEXTS):
        ids = [*encode_with_hf(text), 0]
        assert (
            sum(row.length for row in rows_by_doc[doc_id])
            == len(ids)
            == rows_by_doc[doc_id][0].doc_tokens
        )
        for row in rows_by_doc[doc_id]:
            assert (
                np.frombuffer(row.ids, "<u4").tolist()
                == ids[row.start : row.start + row.length]
            )
    assert sorted(
        row.ids_crc32 for row in boundary_records(segments_df).collect()
    ) == sorted(zlib.crc32(row.ids) for row in rows)


@pytest.mark.parametrize(
    ("documents", "last"), [(11, [0, 0, 0, 7, 7, 7, 7, 7]), (12, [0, 0, 0, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, documents, last):
    segments_df = pack(
        table(spark, [None] * documents, [None] * documents),
        load_vocabulary(TOKENIZER_FILE),
        length=8,
    )
    full_sequence, partial_sequence = (
        assemble_sequences(segments_df, length=8, padding=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert (
        full_sequence.n_tokens,
        full_sequence.boundaries,
        len(full_sequence.ids),
    ) == (8, list(range(8)), 32)
    assert np.frombuffer(partial_sequence.ids, "<u4").tolist() == last
