"""A trie of conversation prefixes, with the number of words that prefix caching would save.

A node's id is a hash chain over its turns, so a single aggregation groups equal prefixes at every depth. Texts are
reduced to a digest and a word count before the first shuffle. Subtree sums are computed by
:mod:`thermotel.llm.conversations.centroids`.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotel.llm.conversations.centroids import aggregate_subtrees
from thermotel.llm.conversations.turns import (
    DIGEST_BYTES,
    TurnColumns,
    split_into_parts,
    scan_sorted_groups,
    turn_digest,
)
from thermotel.llm.texts import named
from thermotel.sources.scratch import (
    materialize,
    materialize_step,
    shuffle_cleanup_enabled,
)

ROOT_ID = b""
TURNS_PER_PART = 4_096

_SUM_COLUMNS = ("n_leaves", "saved_tokens")
_REPORT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    *_SUM_COLUMNS,
)
# Ids that differ only in this many low bits are concatenated into one string before being hashed in order.
_ID_RANGE_BITS = 16


@dataclass(frozen=True)
class Trie:
    """A prefix trie. ``ends`` maps each ``conv_id`` to its terminal ``node``. ``nodes`` has one row per distinct prefix:

    - ``node`` and ``parent`` (binary ids) and ``depth``; the root has depth 0, no text and a null parent;
    - ``n_convs``, the number of conversations that share the prefix;
    - ``conv_id``, the smallest of their ids, and ``turn``, the number of the prefix's last turn in that conversation;
    - ``parent_conv_id`` and ``n_children``;
    - ``n_leaves`` and ``saved_tokens``, summed over the subtree including the node itself. Each node saves the word
      count of its last turn times ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    layout: TurnColumns = TurnColumns(),
    part_turns: int = TURNS_PER_PART,
    task_mass: int | None = None,
) -> Trie:
    """Build the trie over (role, text). Ids in ``conversations`` that have no turns belong only to the root.

    A duplicate row counts as an additional turn, and an empty text as a turn with zero words. Turns with the same number
    are ordered by digest, which is consistent across conversations. Null ids sort last. If there are no conversations,
    the trie has no root. Texts and conversations may be of any length.
    """
    spark = turns.sparkSession
    with shuffle_cleanup_enabled(spark):
        paths = materialize_step(
            spark, lambda: _paths(layout.select(turns), part_turns)
        )
        nodes = materialize(_build_nodes(paths))

    ends = paths.filter(F.col("remaining") == 1).select("node", "conv_id")
    if conversations is not None:
        conv_ids = conversations.select(named(layout.key).alias("conv_id"))
        empty_convs = materialize(conv_ids.subtract(ends.select("conv_id")))
        ends = ends.unionByName(empty_convs.withColumn("node", F.lit(ROOT_ID)))
    root = materialize(_build_root(nodes, ends))

    # Only a node shared by several conversations can have several children, or a smaller conv_id than its child.
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    shared_nodes = (
        nodes.filter(F.col("n_convs") > 1)
        .join(child_counts, "node")
        .unionByName(root, allowMissingColumns=True)
    )
    shared_nodes = materialize(shared_nodes.select("node", "conv_id", "n_children"))
    parent_lookup = shared_nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    defaults = {
        "n_children": F.coalesce("n_children", (~F.col("is_leaf")).cast("long")),
        "parent_conv_id": F.coalesce("parent_conv_id", "conv_id"),
    }

    path = F.struct("conv_id")
    edges = paths.select(path.alias("path"), "parent", "node")
    aggregated = aggregate_subtrees(
        nodes.withColumn("path", path), edges, _SUM_COLUMNS, task_mass
    )
    # These joins don't fan out, so Spark's built-in skew join handling covers parents with very many children.
    joined = aggregated.join(shared_nodes.drop("conv_id"), "node", "left").join(
        parent_lookup, "parent", "left"
    )
    all_nodes = joined.withColumns(defaults).unionByName(root, allowMissingColumns=True)
    return Trie(all_nodes.select("node", "parent", "turn", *_REPORT_COLUMNS), ends)


def trie_report(trie: Trie) -> DataFrame:
    """Return one row per node, keyed by ``conv_id`` and ``depth``.

    ``ends_sha256`` hashes the ids of the conversations that end at the node, sorted ascending and comma-separated.
    The ids must be integers; null ids are excluded from the hash.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    id_range = F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")
    ranges = (
        trie.ends.filter(F.col("conv_id").isNotNull())
        .groupBy("node", id_range)
        .agg(joined_ids)
    )
    digests = scan_sorted_groups(
        ranges, "node", "range", _hash_id_ranges, "ends_sha256 STRING"
    )
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(digests, "node", "left").select(*_REPORT_COLUMNS, digest)


def _paths(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return each turn's ``node``, ``parent``, tree (``component``) and ``remaining`` turn count, including itself."""
    word_count = (
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    )
    hashed_turns = materialize(
        turns.select(
            "conv",
            "turn",
            turn_digest(F.col("role"), F.col("text")).alias("digest"),
            word_count,
        )
    )
    single_part, multi_part = split_into_parts(
        hashed_turns, F.lit(1), part_turns, ["turn", "digest"]
    )

    parts = _with_node_ids(
        single_part.withColumns(
            {"base": F.lit(ROOT_ID), "length": F.size("turns").cast("long")}
        )
    )
    parts = parts.withColumn("component", F.col("nodes")[0])
    if multi_part is not None:
        parts = parts.unionByName(
            _with_node_ids(
                multi_part.join(_compute_part_bases(multi_part), ["conv", "part"])
            )
        )

    def build_edge(turn: Column, index: Column) -> Column:
        return F.struct(
            F.get("nodes", index).alias("node"),
            F.coalesce(F.get("nodes", index - 1), F.col("base")).alias("parent"),
            (F.col("before") + index + 1).alias("depth"),
            (F.col("length") - F.col("before") - index).alias("remaining"),
            turn["turn"].alias("turn"),
            turn["words"].alias("words"),
        )

    return parts.select(
        F.col("conv.id").alias("conv_id"),
        "component",
        F.inline(F.transform("turns", build_edge)),
    )


def _with_node_ids(parts: DataFrame) -> DataFrame:
    """Add node ids by computing a hash chain within each part and combining it with ``base``, the preceding node.

    This lets the parts of a long conversation be hashed in parallel. Parts start at the same depths in every
    conversation, so equal prefixes get equal ids.
    """

    @F.arrow_udf("ARRAY<BINARY>")
    def compute_node_ids(bases: pa.Array, digests: pa.Array) -> pa.Array:
        chains = (
            accumulate(part_digests.as_py(), _chain_hash) for part_digests in digests
        )
        node_ids = [
            [_combine_with_base(base, prefix_hash) for prefix_hash in chain]
            for base, chain in zip(bases.to_pylist(), chains)
        ]
        return pa.array(node_ids, pa.list_(pa.binary()))

    return parts.withColumn("nodes", compute_node_ids("base", "turns.digest"))


def _chain_hash(before: bytes, digest: bytes) -> bytes:
    return hashlib.blake2b(
        before + digest, digest_size=DIGEST_BYTES, person=b"turn"
    ).digest()


def _combine_with_base(base: bytes, prefix_hash: bytes) -> bytes:
    return (
        prefix_hash
        if base == ROOT_ID
        else hashlib.blake2b(
            base + prefix_hash, digest_size=DIGEST_BYTES, person=b"part"
        ).digest()
    )


def _compute_part_bases(multi_part: DataFrame) -> DataFrame:
    """Return each part's ``base`` node, along with its conversation's ``component`` and ``length``."""

    def scan_bases(parts: Iterator[dict]) -> Iterator[dict]:
        base, component = ROOT_ID, None
        for part in parts:
            component = component or part["first"]
            yield {
                "part": part["part"],
                "base": base,
                "component": component,
                "length": part["length"],
            }
            base = _combine_with_base(base, part["last"])

    summary_cols = {
        "first": F.element_at("nodes", 1),
        "last": F.element_at("nodes", -1),
        "size": F.size("turns"),
    }
    summaries = (
        _with_node_ids(multi_part.withColumn("base", F.lit(ROOT_ID)))
        .withColumns(summary_cols)
        .select("conv", "part", *summary_cols)
    )
    with_length = summaries.withColumn(
        "length", F.sum("size").over(Window.partitionBy("conv"))
    )
    schema = "part BIGINT, base BINARY, component BINARY, length BIGINT"
    return materialize(
        scan_sorted_groups(with_length, "conv", "part", scan_bases, schema)
    )


def _build_nodes(paths: DataFrame) -> DataFrame:
    """Return each node with its own contribution to the subtree sums. ``mass`` is the number of turns in its subtree."""
    nodes = paths.groupBy("node", "parent", "component", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"),
        F.min_by("turn", "conv_id").alias("turn"),
        F.count("*").alias("n_convs"),
        F.sum("remaining").alias("mass"),
    )
    is_leaf = F.col("mass") == F.col("n_convs")
    saved_tokens = (F.col("n_convs") - 1) * F.col("words")
    node_metrics = {
        "is_leaf": is_leaf,
        "n_leaves": is_leaf.cast("long"),
        "saved_tokens": saved_tokens,
    }
    return nodes.withColumns(node_metrics).drop("words")


def _build_root(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Build the root row, which holds the totals of all the trees below it."""
    descendants = nodes.select((F.col("depth") == 1).alias("is_child"), *_SUM_COLUMNS)
    members = ends.select("conv_id", F.lit(True).alias("is_member"))
    root = descendants.unionByName(members, allowMissingColumns=True).agg(
        F.lit(ROOT_ID).alias("node"),
        F.lit(0).cast("long").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.count("is_member").alias("n_convs"),
        F.count_if("is_child").alias("n_children"),
        F.ifnull(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.ifnull(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    )
    return root.filter(F.col("n_convs") > 0)


def _hash_id_ranges(ranges: Iterator[dict]) -> Iterator[dict]:
    hasher = hashlib.sha256(next(ranges)["ids"].encode())
    for id_range in ranges:
        hasher.update(f",{id_range['ids']}".encode())
    yield {"ends_sha256": hasher.hexdigest()}
