import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.llm.test_tokens import encode_with_hf
from tests.support import data_dir
from thermotel.llm.queries import TOKENIZER_FILE, best_fit_packing, read_documents
from thermotel.llm.tokens.best_fit import pack_best_fit, place
from thermotel.llm.tokens.packing import assemble_sequences
from thermotel.llm.tokens.swaps import best_fit_decreasing, improve_packing
from thermotel.llm.tokens.vocabulary import load_vocabulary


def validate_sequence_sizes(pieces, capacity):
    """Assert that the (sequence, offset, length) pieces are contiguous and within capacity; return the sequence sizes."""
    by_sequence = defaultdict(list)
    for sequence, offset, length in sorted(pieces):
        by_sequence[sequence].append((offset, length))
    for offsets, lengths in (zip(*spans) for spans in by_sequence.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return [sum(spans[-1]) for spans in by_sequence.values()]


def reference_split(text, length):
    ids = [*encode_with_hf(text), 0]
    stops = range(len(ids) % length or length, len(ids) + 1, length)
    return [
        (piece, max(stop - length, 0), ids[max(stop - length, 0) : stop])
        for piece, stop in enumerate(stops)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=30), st.booleans())
def test_local_search_preserves_pieces_and_leaves_no_improving_swap(
    lengths, from_best_fit
):
    initial_bins = (
        best_fit_decreasing(lengths, 40)
        if from_best_fit
        else [[length] for length in lengths]
    )
    bins = improve_packing(initial_bins, 40)
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        0 < sum(items) <= 40 for items in bins
    )
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )
    for fuller_bin, emptier_bin in (
        pair for pair in permutations(bins, 2) if sum(pair[0]) > sum(pair[1])
    ):
        for n_removed, n_added in ((0, 1), (1, 1), (2, 1), (1, 2)):
            gains = {
                sum(b) - sum(a)
                for a in combinations(fuller_bin, n_removed)
                for b in combinations(emptier_bin, n_added)
            }
            assert not gains & set(range(1, 41 - sum(fuller_bin)))


def test_swaps_reduce_bin_count_after_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert (len(initial_bins), list(map(sum, improve_packing(initial_bins, 10)))) == (
        3,
        [10, 10],
    )


def test_free_capacity_is_consolidated_across_groups(spark):
    rng = random.Random(2)
    lengths = sorted(rng.randint(1, 45) for _ in range(3_000)) + [100] * 5
    pieces = spark.createDataFrame(
        enumerate(lengths), "row BIGINT, length BIGINT"
    ).cache()
    placements = place(pieces, 100, group_pieces=100).collect()
    assert sorted(row.row for row in placements) == list(range(len(lengths)))
    sizes = validate_sequence_sizes(
        ((row.sequence_id, row.offset, lengths[row.row]) for row in placements), 100
    )
    assert len(sizes) == -(-sum(lengths) // 100)


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 * seed) for seed in range(20)),
        *(" a" * n for n in (98, 99, 100, 199, 200)),
    ]
    pieces = pack_best_fit(
        table(spark, texts), load_vocabulary(TOKENIZER_FILE), length=100
    )
    rows = sorted(pieces.collect())
    actual = [
        (row.doc_id, row.piece, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]
    assert actual == [
        (doc_id, *piece)
        for doc_id, text in enumerate(texts)
        for piece in reference_split(text, 100)
    ]
    sizes = validate_sequence_sizes(
        ((row.sequence_id, row.offset, row.length) for row in rows), 100
    )
    assert sorted(
        row.n_tokens for row in assemble_sequences(pieces, 100).collect()
    ) == sorted(sizes)


def test_sample_documents_pack_into_near_optimal_sequence_count(spark):
    sf_dir = data_dir("sf0.01")
    rows = sorted(best_fit_packing(spark, sf_dir).collect())
    assert [row[:5] for row in rows] == [
        (doc.doc_id, piece, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc in sorted(read_documents(spark, sf_dir).collect())
        for piece, start, ids in reference_split(doc.text, 2048)
    ]
    sizes = validate_sequence_sizes(
        ((row.sequence_id, row.offset, row.length) for row in rows), 2048
    )
    assert len(sizes) <= sum(sizes) / 2048 + 2
