"""Minimum-cost repair of conversation structure using survivor-coalescence Viterbi decoding.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. Spark sorts and
classifies the turns and applies the edits; the decoder receives only a symbol and a digest per turn, never the text.

The parts of a long conversation are decoded in parallel. Each part is first reduced to the costs between its entry
and exit states. The same decoder then selects the boundary states, and each part is repaired between its two states.
"""

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from thermotel.llm.conversations.edits import (
    BLANK,
    DUPLICATE,
    ROLE_INITIALS,
    VALID_ROLE_PAIRS,
    OTHER_ROLE,
    START,
    EditCosts,
    EditPlanner,
)
from thermotel.llm.conversations.turns import (
    TurnColumns,
    split_into_parts_by_bytes,
    scan_sorted_groups,
    turn_digest,
)
from thermotel.llm.conversations.viterbi import Transition, SurvivorPaths
from thermotel.llm.texts import CHUNK_BYTES
from thermotel.operators.skew import repartition_without_coalescing
from thermotel.sources.scratch import materialize

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_BLANKS = " \t\n\v\f\r"
_FULL_STOPS = (".", "!", "?")
_PART_KEYS = ["conv", "part"]
_TRANSITIONS_TYPE = pa.list_(
    pa.list_(pa.struct({"target": pa.int32(), "cost": pa.int64()}))
)
_MESSAGES = pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()}))
_PLAN_TYPE = pa.struct(
    {
        "symbols": pa.string(),
        "cost": pa.int64(),
        "audit": pa.string(),
        "messages": _MESSAGES,
    }
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    layout: TurnColumns = TurnColumns(),
    part_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each ``conv_id`` with repaired ``messages`` (``turn``, ``role``, ``text``), ``audit`` and ``COUNT_COLUMNS``.

    Turns with the same number are ordered by role and text, and roles are identified by their initial. A turn is counted
    under the first defect that applies: ``blank`` (including null text), ``duplicate`` of an earlier role and text
    (including repeated rows), or ``truncated`` if it doesn't end in one of ``.!?``. Blank and duplicate turns are always
    deleted. ``gaps`` counts missing turn numbers, and ``illegal`` counts adjacent turns with an invalid role sequence.

    The audit has one letter per edit: Keep, Rerole, Delete, or Insert (an empty turn with a null number). Cost ties are
    broken by the ASCII order of the audit. Empty input produces no rows.

    A conversation of up to ``part_bytes`` produces one row with ``is_whole`` set. A longer one produces one row per
    ``part``; concatenate the messages and audits and sum the counts to combine them. Texts are never split.
    """
    single_part, multi_part = split_into_parts_by_bytes(turns, layout, part_bytes)
    default_context = {
        "seen": F.array().cast("array<binary>"),
        "previous": F.lit(None),
        "entry": F.lit(START),
        "leaving": F.lit(None).cast("int"),
    }
    repaired = _apply_edits(
        _classify_turns(single_part).withColumns(default_context), costs
    ).withColumn("is_whole", F.lit(True))
    if multi_part is None:
        return repaired
    with_context = _classify_turns(multi_part).join(
        _compute_part_contexts(_classify_turns(multi_part), costs), _PART_KEYS
    )
    return repaired.unionByName(
        _apply_edits(with_context, costs).withColumn("is_whole", F.lit(False))
    )


def repair_report(repaired: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, audit, and the SHA-256 of its repaired ``role:text`` lines."""
    lines = F.array_join(
        F.transform(
            "messages", lambda msg: F.concat(msg["role"], F.lit(":"), msg["text"])
        ),
        "\n",
    )
    parts = repaired.select(
        "conv_id", "part", "is_whole", *COUNT_COLUMNS, "audit", lines.alias("lines")
    )
    single_part = parts.where("is_whole").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("lines", 256).alias("repaired_sha256"),
    )
    schema = ", ".join(
        [
            *(f"{name} BIGINT" for name in COUNT_COLUMNS),
            "audit STRING",
            "repaired_sha256 STRING",
        ]
    )
    return single_part.unionByName(
        scan_sorted_groups(
            parts.where(~F.col("is_whole")), "conv_id", "part", _summarize_parts, schema
        )
    )


def _classify_turns(parts: DataFrame) -> DataFrame:
    """Add per-turn features: ``kinds`` (symbols before duplicate detection), ``digests`` and ``heads`` (metadata)."""

    def extract_head(turn: Column) -> Column:
        last_char = F.right(F.rtrim(turn["text"], F.lit(_BLANKS)), F.lit(1))
        return F.struct(
            turn["turn"].alias("turn"),
            F.left(turn["role"], F.lit(1)).alias("initial"),
            last_char.alias("last"),
        )

    def classify(head: Column) -> Column:
        role = F.when(head["initial"].isin(*ROLE_INITIALS), head["initial"]).otherwise(
            OTHER_ROLE
        )
        return (
            F.when(head["last"] == "", BLANK)
            .when(head["last"].isin(*_FULL_STOPS), role)
            .otherwise(F.upper(role))
        )

    digests = F.transform("turns", lambda turn: turn_digest(turn["role"], turn["text"]))
    with_heads = parts.withColumns(
        {"heads": F.transform("turns", extract_head), "digests": digests}
    )
    return with_heads.withColumn(
        "kinds", F.array_join(F.transform("heads", classify), "")
    )


def _resolve_symbols(part: dict) -> str:
    seen, symbols = set(part["seen"]), []
    for kind, digest in zip(part["kinds"], part["digests"]):
        symbols.append(DUPLICATE if kind != BLANK and digest in seen else kind)
        seen.add(digest)
    return "".join(symbols)


def _compute_part_contexts(multi_part: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each part's digests already ``seen`` in earlier parts, its ``previous`` turn, and its boundary states."""
    parts = materialize(
        multi_part.select(
            *_PART_KEYS,
            "kinds",
            "digests",
            F.element_at("heads", -1).alias("last_head"),
        )
    )
    first_occurrences = (
        parts.select(*_PART_KEYS, F.explode("digests").alias("digest"))
        .groupBy("conv", "digest")
        .agg(F.min("part").alias("part"))
        .groupBy(*_PART_KEYS)
        .agg(F.collect_list(F.hex("digest")).alias("new"))
    )
    # Use hex strings, because array_except falls back to pairwise comparison for binary elements.
    seen_hex = F.array_except(
        F.transform("digests", lambda digest: F.hex(digest)), F.ifnull("new", F.array())
    )
    parts = parts.join(first_occurrences, _PART_KEYS, "left").withColumn(
        "seen", F.transform(seen_hex, lambda digest: F.unhex(digest))
    )

    @F.arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def compute_transitions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        planner = EditPlanner(costs)
        for batch in batches:
            yield pa.array(
                [planner.passages(_resolve_symbols(part.as_py())) for part in batch],
                _TRANSITIONS_TYPE,
            )

    def decode_entry_states(conversation: Iterator[dict]) -> Iterator[dict]:
        steps = chain(map(_to_viterbi_step, conversation), [EditPlanner(costs).closing])
        return (
            label
            for label in SurvivorPaths(START, costs.margin).decode(steps)
            if isinstance(label, dict)
        )

    transitions = compute_transitions(F.struct("kinds", "digests", "seen")).alias(
        "passages"
    )
    parts = materialize(
        repartition_without_coalescing(parts, *_PART_KEYS).select(
            *_PART_KEYS, "seen", "last_head", transitions
        )
    )
    entry_states = scan_sorted_groups(
        parts.select(*_PART_KEYS, "passages"),
        "conv",
        "part",
        decode_entry_states,
        "part BIGINT, entry INT",
    )
    part_window = Window.partitionBy("conv").orderBy("part")
    boundaries = entry_states.join(
        parts.select(*_PART_KEYS, "last_head"), _PART_KEYS
    ).select(
        *_PART_KEYS,
        "entry",
        F.lead("entry").over(part_window).alias("leaving"),
        F.lag("last_head").over(part_window).alias("previous"),
    )
    return materialize(boundaries.join(parts.select(*_PART_KEYS, "seen"), _PART_KEYS))


def _to_viterbi_step(part: dict) -> list[list[Transition]]:
    return [
        [
            Transition(
                transition["target"],
                transition["cost"],
                {"part": part["part"], "entry": entry_state},
            )
            for transition in transitions
        ]
        for entry_state, transitions in enumerate(part["passages"])
    ]


def _apply_edits(parts: DataFrame, costs: EditCosts) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_PLAN_TYPE))
    def plan_edits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        planner = EditPlanner(costs)

        def plan_part(part: dict) -> tuple:
            symbols = _resolve_symbols(part)
            return symbols, *planner.repair(symbols, part["entry"], part["leaving"])

        for batch in batches:
            yield pa.array([plan_part(part.as_py()) for part in batch], _PLAN_TYPE)

    def build_message(planned: Column) -> Column:
        source_turn = F.get("turns", planned["place"])
        role = F.coalesce(planned["role"], source_turn["role"])
        text = F.coalesce(source_turn["text"], F.lit(""))
        return F.struct(
            source_turn["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    def count_missing(prev: Column, curr: Column) -> Column:
        return F.greatest(F.try_subtract(curr["turn"], prev["turn"]) - 1, F.lit(0))

    prev_heads = F.concat(
        F.array(F.col("previous").cast(parts.schema["heads"].dataType.elementType)),
        "heads",
    )
    role_pairs = F.zip_with(
        prev_heads,
        "heads",
        lambda prev, curr: F.concat(prev["initial"], curr["initial"]),
    )
    counts = {
        "gaps": F.aggregate(
            F.zip_with(prev_heads, "heads", count_missing),
            F.lit(0).cast("long"),
            lambda acc, x: F.try_add(acc, x),
        ),
        "blank": F.regexp_count("plan.symbols", F.lit(BLANK)),
        "duplicate": F.regexp_count("plan.symbols", F.lit(DUPLICATE)),
        "truncated": F.regexp_count("plan.symbols", F.lit("[A-Z]")),
        "illegal": F.size(
            F.filter(role_pairs, lambda pair: ~pair.isin(*VALID_ROLE_PAIRS))
        ),
        "cost": F.col("plan.cost"),
    }
    return parts.withColumn(
        "plan", plan_edits(F.struct("kinds", "digests", "seen", "entry", "leaving"))
    ).select(
        F.col("conv.id").alias("conv_id"),
        "part",
        F.transform("plan.messages", build_message).alias("messages"),
        "plan.audit",
        *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
    )


def _summarize_parts(parts: Iterator[dict]) -> Iterator[dict]:
    counts, audits, hasher, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        counts = {name: count + part[name] for name, count in counts.items()}
        audits.append(part["audit"])
        if part["lines"]:
            hasher.update(separator + part["lines"].encode())
            separator = b"\n"
    yield {**counts, "audit": "".join(audits), "repaired_sha256": hasher.hexdigest()}
