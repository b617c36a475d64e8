"""Tests for conversation repair. All chat turns are synthetic, and many are deliberately malformed."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.chats import group_by_conversation, make_turns_df, reference_repair
from thermotel.llm.conversations.edits import START, EditCosts, EditPlanner
from thermotel.llm.conversations.repair import (
    COUNT_COLUMNS,
    repair_conversations,
    repair_report,
)
from thermotel.llm.conversations.turns import TurnColumns
from thermotel.llm.conversations.viterbi import SurvivorPaths
from thermotel.llm.texts import CHUNK_BYTES

CHEAP_INSERTIONS = EditCosts(rerole=2, delete=3, insert=1, truncated=1)


def brute_force_repair(symbols, costs):
    insertions = [
        (0, "", ""),
        *(
            (costs.insert * len(roles), "I" * len(roles), roles)
            for roles in ("u", "a", "ua")
        ),
    ]
    edit_choices = [insertions]
    for symbol in symbols:
        penalty = costs.truncated * symbol.isupper()
        keep_or_relabel = [
            (penalty, "K", symbol.lower()),
            *((penalty + costs.rerole, "R", role) for role in "ua"),
        ]
        edit_choices += [
            [(costs.delete, "D", ""), *(keep_or_relabel if symbol not in "bd" else [])],
            insertions,
        ]
    edit_scripts = (tuple(zip(*script)) for script in product(*edit_choices))
    is_valid = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(op_costs), "".join(op_codes))
        for op_costs, op_codes, roles in edit_scripts
        if is_valid("".join(roles))
    )


@settings(max_examples=60, deadline=None)
@given(
    st.text("suaxSUAXbd", max_size=3),
    st.sampled_from([EditCosts(), CHEAP_INSERTIONS, EditCosts(1, 1, 1, 0)]),
)
def test_repair_minimizes_cost_and_breaks_ties_lexicographically(symbols, costs):
    assert EditPlanner(costs).repair(symbols)[:2] == brute_force_repair(symbols, costs)


@settings(max_examples=300, deadline=None)
@given(
    st.text("suuaaxSUAXb", max_size=60),
    st.sampled_from([EditCosts(), CHEAP_INSERTIONS, EditCosts(1, 1, 1, 0)]),
)
def test_pruning_survivor_paths_does_not_change_repair(symbols, costs):
    texts = (
        "" if symbol == "b" else f"{i}{'.' * symbol.islower()}"
        for i, symbol in enumerate(symbols)
    )
    turns = [(0, symbol.lower(), text) for symbol, text in zip(symbols, texts)]
    assert EditPlanner(costs).repair(symbols)[:2] == reference_repair(turns, costs)[5:7]


def test_decoder_emits_edits_incrementally_with_bounded_memory():
    steps = EditPlanner(EditCosts()).steps
    symbols = "".join(
        random.Random(0).choices(["ua", "ua", "u", "b", "A", "x"], k=10_000)
    )
    survivors = SurvivorPaths(START, EditCosts().margin)
    link_counts = [survivors.links for _ in survivors.decode(map(steps.get, symbols))]
    assert len(link_counts) > len(symbols) - 100 and max(link_counts) < 300


def test_long_running_tie_is_broken_by_first_edit():
    assert EditPlanner(EditCosts()).repair("u" * 20_001).audit == "D" + "KR" * 10_000


def make_malformed_rows():
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    endings = [".", ".", "!", "? \n", "", " "]
    rows = []
    for conv_id in [*range(60), None]:
        for turn in range(rng.choice([1, 2, 3, 5, 8, 13, 70])):
            text = rng.choice(
                [
                    None,
                    "",
                    " \t",
                    "Again.",
                    *(f"é {rng.random()}{end}" for end in endings * 2),
                ]
            )
            turn_number = rng.choice([2 * turn] * 8 + [2 * turn - 2, None])
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 12 + [2, 9]
            )
    return (
        rows
        + [(70, 0, "user", "Copied?")] * 90
        + [(70, 1, "assistant", "x" * 3_000 + ".")] * 2
    )


@pytest.mark.parametrize(
    ("part_bytes", "costs"),
    [(CHUNK_BYTES, EditCosts()), (700, EditCosts()), (400, CHEAP_INSERTIONS)],
)
def test_report_matches_reference_regardless_of_part_size(spark, part_bytes, costs):
    rows = make_malformed_rows()
    repaired_df = repair_conversations(
        make_turns_df(spark, rows), costs, part_bytes=part_bytes
    ).cache()
    report = repair_report(repaired_df).collect()
    expected = {
        conv_id: reference_repair(turns, costs)
        for conv_id, turns in group_by_conversation(rows).items()
    }
    assert (
        len(report) == len(expected)
        and {row.conv_id: row[1:] for row in report} == expected
    )
    max_part_turns = repaired_df.agg(
        F.max(F.length(F.replace("audit", F.lit("I"))))
    ).first()[0]
    assert max_part_turns <= part_bytes // 128 + 1


def test_repair_handles_long_text_and_conflicting_column_names(spark):
    long_text = "word " * 1_000_000 + "end."
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", long_text),
        (1, 5, "user", "And th"),
        (1, 6, "assistant", None),
    ]
    turns_df = (
        make_turns_df(spark, rows)
        .toDF("a.b", "text", "conv", "turns")
        .withColumn("conv_id", F.lit("other"))
    )
    repaired_df = repair_conversations(
        turns_df, layout=TurnColumns("a.b", "text", "conv", "turns")
    )
    first, second = sorted(repaired_df.collect(), key=lambda row: row.part)
    assert first.messages == [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (4, "assistant", long_text),
    ]
    assert (
        first.conv_id,
        first.is_whole,
        first.audit,
        second.audit,
        second.messages,
    ) == (1, False, "KKDR", "DD", [])
    assert [first[name] + second[name] for name in COUNT_COLUMNS] == [2, 1, 1, 1, 3, 7]


def test_empty_input_returns_no_rows(spark):
    assert repair_report(repair_conversations(make_turns_df(spark, []))).collect() == []
