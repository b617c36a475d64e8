"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.chats import (
    group_by_conversation,
    make_turns_df,
    reference_trie,
    sha256_hex,
)
from tests.support import sort_rows, rows
from thermotel.llm.conversations import centroids
from thermotel.llm.conversations.trie import build_prefix_trie, trie_report
from thermotel.llm.conversations.turns import renumber_turns


@given(
    st.lists(
        st.tuples(st.integers(1, 6), st.integers(1, 9), st.integers(-5, 5)),
        min_size=1,
        max_size=60,
    )
)
def test_local_subtree_aggregation_matches_bottom_up_sums(nodes):
    parent_offsets, weights, values = map(np.array, zip(*nodes))
    parents = np.maximum(np.arange(len(nodes)) - parent_offsets, -1)
    sums = np.column_stack([weights, values])
    for node in np.flatnonzero(parents >= 0)[::-1]:
        sums[parents[node]] += sums[node]
    assert (
        centroids.aggregate_subtrees_local(
            parents, sums[:, 0], values[:, None]
        ).tolist()
        == sums[:, 1:].tolist()
    )


def test_long_chain_has_logarithmic_decomposition_depth(monkeypatch):
    calls = []
    original_tops = centroids._tops
    n_nodes = 50_000
    monkeypatch.setattr(
        centroids, "_tops", lambda parents: calls.append(1) or original_tops(parents)
    )
    subtree_sizes = np.arange(n_nodes, 0, -1)
    assert (
        centroids.aggregate_subtrees_local(
            np.arange(n_nodes) - 1, subtree_sizes, np.ones((n_nodes, 1), int)
        )[:, 0].tolist()
        == subtree_sizes.tolist()
    )
    assert len(calls) / 2 <= n_nodes.bit_length()


def make_branching_rows():
    rng = random.Random(5)
    messages = [("user", "Hi  there")] * 2 + [
        ("assistant", "Hi  there"),
        (None, None),
        ("user", "a\tb é"),
    ]
    rows = []
    for conv_id in rng.sample(range(-200_000, 200_000), 80):
        turn_numbers = [None, *range(0, 3 * rng.choice([0, 1, 2, 4, 7, 14]), 3)]
        rows += [(conv_id, turn, *rng.choice(messages)) for turn in turn_numbers]
    return (
        rows
        + [(7, 1, "user", "Hi  there")] * 25
        + [(8, 1, "use", "rHi  there"), (9, 1, "", "")]
    )


@pytest.mark.parametrize(("part_turns", "task_mass"), [(4_096, None), (4, 40)])
def test_report_matches_reference_regardless_of_partitioning(
    spark, part_turns, task_mass
):
    turns = make_branching_rows()
    conv_ids_df = spark.createDataFrame(
        [(-300_000,), (7,), (10,), (10,)], "conv_id BIGINT"
    )
    trie = build_prefix_trie(
        make_turns_df(spark, turns),
        conv_ids_df,
        part_turns=part_turns,
        task_mass=task_mass,
    )
    conversations = {
        key: [turn[1:] for turn in group]
        for key, group in group_by_conversation(turns).items()
    } | {-300_000: [], 10: []}
    assert rows(trie_report(trie)) == sort_rows(reference_trie(conversations))


def test_trie_handles_null_id_tied_turns_long_text_and_conflicting_columns(spark):
    long_text = "word " * 1_000_000
    turns = [(conv_id, 0, "user", long_text) for conv_id in (None, 4, 5)] + [
        (None, 2, "user", "c")
    ]
    turns += [
        (4, 1, "user", "a"),
        (4, 1, "user", "b"),
        (5, 7, "user", "b"),
        (5, 7, "user", "a"),
    ]
    conflicting_columns = {
        name: F.lit("own")
        for name in ("conv", "node", "depth", "words", "digest", "turns")
    }
    trie = build_prefix_trie(
        make_turns_df(spark, turns).withColumns(conflicting_columns)
    )
    assert rows(trie_report(trie)) == [
        (4, 0, None, 3, 1, 2, 2_000_002, sha256_hex("")),
        (4, 1, 4, 3, 2, 2, 2_000_002, sha256_hex("")),
        (4, 2, 4, 2, 1, 1, 2, sha256_hex("")),
        (4, 3, 4, 2, 0, 1, 1, sha256_hex("4,5")),
        (None, 2, 4, 1, 0, 1, 0, sha256_hex("")),
    ]


def test_empty_turns_yield_root_only_when_conversations_exist(spark):
    assert rows(trie_report(build_prefix_trie(make_turns_df(spark, [])))) == []
    trie = build_prefix_trie(
        make_turns_df(spark, []), spark.range(9, 11).toDF("conv_id")
    )
    assert rows(trie_report(trie)) == [(9, 0, None, 2, 0, 1, 0, sha256_hex("9,10"))]


def test_renumbers_turns_consecutively_across_parts(spark):
    turns = make_branching_rows()
    expected = [
        (key, i, *turn[1:])
        for key, group in group_by_conversation(turns).items()
        for i, turn in enumerate(group)
    ]
    assert rows(
        renumber_turns(make_turns_df(spark, turns), part_bytes=500)
    ) == sort_rows(expected)
