"""Pure-Python reference implementations of the conversation operators. All chat turns in the tests are synthetic."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df
from thermotel.llm.conversations.edits import EditCosts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# State machine for valid role sequences: state -> {initial of an allowed next role -> next state}.
ROLE_TRANSITIONS = {
    "": {"s": "s", "u": "u"},
    "s": {"u": "u"},
    "u": {"a": "ua"},
    "ua": {"u": "u"},
}
ROLES = {"u": "user", "a": "assistant"}


def make_turns_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        for key, turns in grouped.items()
    }


def reference_repair(turns: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return the expected report columns after the ID. Backward DP over full audit strings needs no backpointers."""
    defects = []
    for i, (_, role, text) in enumerate(turns):
        words = re.findall(WORD_PATTERN, text)
        is_duplicate = (role, text) in [prev[1:] for prev in turns[:i]]
        defects.append(
            "blank"
            if not words
            else (
                "duplicate"
                if is_duplicate
                else "" if words[-1][-1] in ".!?" else "truncated"
            )
        )

    def relax_insertions(best: dict) -> dict:
        for _ in range(2):
            for state in ROLE_TRANSITIONS:
                for initial, next_state in ROLE_TRANSITIONS[state].items():
                    if initial in ROLES:
                        best[state] = min(
                            best[state],
                            prepend_edit(
                                costs.insert,
                                "I",
                                [f"{ROLES[initial]}:"],
                                best[next_state],
                            ),
                        )
        return best

    def prepend_edit(cost: int, op_code: str, lines: list[str], suffix: tuple) -> tuple:
        return cost + suffix[0], op_code + suffix[1], lines + suffix[2]

    best = relax_insertions(
        {
            state: (0 if state in ("", "ua") else 10**9, "", [])
            for state in ROLE_TRANSITIONS
        }
    )
    for (_, role, text), defect in zip(turns[::-1], defects[::-1]):
        candidates = {
            state: [prepend_edit(costs.delete, "D", [], best[state])]
            for state in ROLE_TRANSITIONS
        }
        penalty = costs.truncated * (defect == "truncated")
        for state in ROLE_TRANSITIONS if defect in ("", "truncated") else ():
            for initial, next_state in ROLE_TRANSITIONS[state].items():
                if role[:1] == initial:
                    candidates[state].append(
                        prepend_edit(penalty, "K", [f"{role}:{text}"], best[next_state])
                    )
                elif initial in ROLES:
                    candidates[state].append(
                        prepend_edit(
                            penalty + costs.rerole,
                            "R",
                            [f"{ROLES[initial]}:{text}"],
                            best[next_state],
                        )
                    )
        best = relax_insertions(
            {state: min(paths) for state, paths in candidates.items()}
        )

    cost, audit, lines = best[""]
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    return (
        n_gaps,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        cost,
        audit,
        sha256_hex("\n".join(lines)),
    )


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the expected trie report rows, computed from a dictionary of all prefixes."""
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        terminal_ids[tuple(turns)].append(str(conv_id))
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    words_saved = defaultdict(int)
    rows = []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[node] = leaf_counts[node] or 1
        if node:
            words_saved[node] += (len(ids_by_prefix[node]) - 1) * len(
                re.findall(WORD_PATTERN, node[-1][1])
            )
            for totals, increment in (
                (child_counts, 1),
                (leaf_counts, leaf_counts[node]),
                (words_saved, words_saved[node]),
            ):
                totals[node[:-1]] += increment
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        counts = (
            len(ids_by_prefix[node]),
            child_counts[node],
            leaf_counts[node],
            words_saved[node],
        )
        rows.append(
            (
                ids_by_prefix[node][0],
                len(node),
                parent_id,
                *counts,
                sha256_hex(",".join(terminal_ids[node])),
            )
        )
    return rows
