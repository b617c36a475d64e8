import random
import re
import tracemalloc
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_text, table
from thermotel.llm.dedup import repeats
from thermotel.llm.dedup.induced_sort import PADDING, build_suffix_array
from thermotel.llm.dedup.repeats import find_repeats, remove_repeats
from thermotel.llm.dedup.workspace import Workspace

REPEATED_WORD = st.builds(
    list.__mul__, st.lists(st.integers(1, 3), min_size=1, max_size=5), st.integers(1, 9)
)


def brute_force_remove_repeats(texts, length):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def found(result_df):
    return [
        (row.n_bytes, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in collect_sorted_by_id(result_df)
    ]


def pad_symbols(symbols):
    return np.array([*symbols, *[0] * (1 + PADDING)], np.uint16)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(REPEATED_WORD, min_size=1, max_size=8),
    st.integers(1, 4),
    st.integers(1, 60),
    st.integers(1, 200),
)
def test_suffix_and_lcp_arrays_match_naive_sort(segments, copies, max_lcp, block_size):
    text = [*sum(segments, []) * copies, 0]
    suffix_array, lcp = build_suffix_array(
        pad_symbols(text[:-1]), 4, max_lcp, Workspace(memory_bytes=64, block=block_size)
    )
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    prefix_lengths = (
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    )
    assert lcp.tolist() == [0, *(min(length, max_lcp) for length in prefix_lengths)]


def test_suffix_sort_peak_memory_is_far_below_shard_size():
    data = generate_text(0, 40_000).encode() * 2
    text = pad_symbols(data)
    tracemalloc.start()
    suffix_array, lcp = build_suffix_array(
        text, 256, 200, Workspace(memory_bytes=8_192, block=1_024)
    )
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < (text.nbytes + suffix_array.nbytes + lcp.nbytes) / 5
    assert all(
        data[a : a + 300] <= data[b : b + 300]
        for a, b in zip(suffix_array[::7].tolist(), suffix_array[7::7].tolist())
    )


def test_find_repeats_matches_brute_force(spark):
    passage = generate_text(1, 70)
    page = generate_text(2, 400)
    edited = page[:700] + "é" + page[700:1500] + page[1510:]
    at_threshold = generate_text(3, 90)[:200]
    below_threshold = generate_text(4, 90)[:199]
    texts = [
        *EDGE_CASE_TEXTS,
        page,
        page,
        edited,
        generate_text(5, 300),
        passage[:150],
        passage[150:],
        f"{generate_text(6, 60)} " * 2,
    ]
    texts += [
        f"{generate_text(seed, seed)} {passage} {generate_text(-seed - 99, 30)}"
        for seed in range(10, 25)
    ]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        "z" * 200,
        "q" * 201,
        "xyz" * 68,
    ]
    assert found(find_repeats(table(spark, texts))) == list(
        brute_force_remove_repeats(texts, 200)
    )


@pytest.mark.parametrize(
    ("length", "stretches_per_anchor"), [(12, 100_000), (12, 3), (26, 1)]
)
def test_dense_repeats_match_brute_force_with_disk_spill_and_skewed_anchors(
    spark, length, stretches_per_anchor
):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(["a", "b", "abab", "é"], k=rng.randint(0, 150)))
        for _ in range(40)
    ]
    workspace = Workspace(memory_bytes=256, block=500)
    result_df = find_repeats(
        table(spark, texts),
        length,
        stretches_per_anchor=stretches_per_anchor,
        space=workspace,
    )
    assert found(result_df) == list(brute_force_remove_repeats(texts, length))


def test_passage_repeated_in_many_contexts_does_not_skew_shards(spark, monkeypatch):
    max_group_sizes = {}
    original_unique_windows = repeats._unique_windows

    def spy_unique_windows(snippets_df, *args):
        max_group_sizes.update(
            snippets_df.groupBy("crowded", "anchor")
            .count()
            .groupBy("crowded")
            .max("count")
            .collect()
        )
        return original_unique_windows(snippets_df, *args)

    monkeypatch.setattr(repeats, "_unique_windows", spy_unique_windows)
    passage = generate_text(1, 70)
    texts = [
        f"{generate_text(seed, 12)} {passage} {generate_text(seed + 5_000, 12)}"
        for seed in range(2, 1_500)
    ]
    texts += texts[:5]
    assert found(find_repeats(table(spark, texts))) == list(
        brute_force_remove_repeats(texts, 200)
    )
    assert (
        max_group_sizes.get(False, 0)
        <= repeats.SPANS_PER_ANCHOR
        < max_group_sizes[True]
    )


def test_joins_do_not_shuffle_text_column(spark, written, capsys):
    passage = generate_text(1, 70)
    result_df = find_repeats(
        table(spark, [f"{generate_text(seed, 30)} {passage}" for seed in range(2, 9)])
    )
    for df in (*written, result_df):
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


def test_remove_repeats_respects_utf8_boundaries_and_treats_duplicate_rows_as_repeats(
    spark,
):
    passage = generate_text(1, 70)
    page = generate_text(2, 70)
    docs_df = table(
        spark,
        [f"1é{passage}é2", f"3ũ{passage}è4", page, page, None],
        [1, 2, None, None, 3],
    )
    rows = sorted(map(tuple, remove_repeats(docs_df).collect()), key=repr)
    assert rows == [(1, "12"), (2, "34"), (3, ""), (None, ""), (None, "")]
