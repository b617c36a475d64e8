"""Collects each conversation's turns in order, split into parts of bounded size.

Nearly every conversation fits in one part, which takes a single shuffle. Longer ones are range-partitioned across
tasks and split by prefix sums. This avoids skew even if a third of all rows share one id or are copies of one row.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermotel.functions.columns import ColumnOrName
from thermotel.llm.texts import CHUNK_BYTES, named, to_valid_utf8
from thermotel.operators.ordering import with_prefix_sums
from thermotel.sources.scratch import materialize

DIGEST_BYTES = 16
# Fixed size added to each turn's string lengths, so that a part made of empty turns is also bounded.
_TURN_OVERHEAD_BYTES = 128
_ROWS_PER_BATCH = 1_000


@dataclass(frozen=True)
class TurnColumns:
    """The names of the four input columns."""

    key: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"

    def select(self, turns: DataFrame) -> DataFrame:
        """Select ``conv``, ``turn``, ``role`` and ``text``. The id is wrapped in a struct to make joins null-safe."""
        return turns.select(
            F.struct(named(self.key).alias("id")).alias("conv"),
            named(self.turn).cast("long").alias("turn"),
            to_valid_utf8(self.role).alias("role"),
            to_valid_utf8(self.text).alias("text"),
        )


class ConversationParts(NamedTuple):
    """Rows of ``conv``, an increasing ``part`` number, the part's sorted ``turns``, and their offset (``before``).

    ``whole`` holds the single-part conversations. ``cut`` holds the materialized parts of all longer conversations, or
    None if there are none.
    """

    whole: DataFrame
    cut: DataFrame | None


def split_into_parts(
    turns: DataFrame, weight: Column, part_size: int, range_keys: Sequence[ColumnOrName]
) -> ConversationParts:
    """Sort each ``conv`` by all other columns and assign turns to parts by the total ``weight`` that precedes them.

    ``range_keys`` must be consistent with that sort order and small, since Spark samples them for range partitioning.
    """
    sizes = turns.groupBy("conv").agg(F.sum(weight).alias("size"))
    long_convs = materialize(sizes.where(F.col("size") > part_size).select("conv"))
    if long_convs.isEmpty():
        return ConversationParts(_collect_single_part(turns), None)
    multi_part = _split_long_conversations(
        turns.join(long_convs, "conv", "left_semi"), weight, part_size, range_keys
    )
    return ConversationParts(
        _collect_single_part(turns.join(long_convs, "conv", "left_anti")),
        materialize(multi_part, "zstd"),
    )


def split_into_parts_by_bytes(
    turns: DataFrame, layout: TurnColumns = TurnColumns(), part_bytes: int = CHUNK_BYTES
) -> ConversationParts:
    """Sort turns by number, role and text, and split them into parts of at most ``part_bytes`` plus one turn."""
    weight = (
        F.octet_length("role").cast("long")
        + F.octet_length("text")
        + _TURN_OVERHEAD_BYTES
    )
    return split_into_parts(
        layout.select(turns),
        weight,
        part_bytes,
        ["turn", "role", F.left("text", F.lit(64))],
    )


def renumber_turns(
    turns: DataFrame, layout: TurnColumns = TurnColumns(), part_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``conv_id``, ``role`` and ``text`` with ``turn`` renumbered from 0, without gaps or ties."""
    single_part, multi_part = split_into_parts_by_bytes(turns, layout, part_bytes)
    parts = single_part if multi_part is None else single_part.unionByName(multi_part)
    exploded = parts.select(
        F.col("conv.id").alias("conv_id"),
        "before",
        F.posexplode("turns").alias("at", "own"),
    )
    return exploded.select(
        "conv_id", (F.col("before") + F.col("at")).alias("turn"), "own.role", "own.text"
    )


def turn_digest(role: Column, text: Column) -> Column:
    """Return the SHA-256 digest of a role and text, truncated to 128 bits."""
    return F.substring(
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)),
        1,
        DIGEST_BYTES,
    )


def scan_sorted_groups(
    df: DataFrame,
    key_col: str,
    order_col: str,
    scan_fn: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Stream each key's sorted rows through ``scan_fn``, and return the key with each row of ``schema`` it yields.

    Intended for inherently sequential steps over per-part summary rows. Groups are never held in memory.
    """
    output_schema = StructType([df.schema[key_col], *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(key_col)
        )
        output_rows = (
            {key_col: key, **row} for key, group in groups for row in scan_fn(group)
        )
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        df.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .mapInArrow(scan_partition, output_schema)
    )


def _collect_single_part(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*turns.drop("conv").columns))
    ).alias("turns")
    zero = F.lit(0).cast("long")
    return (
        turns.groupBy("conv")
        .agg(sorted_turns)
        .withColumns({"part": zero, "before": zero})
    )


def _split_long_conversations(
    turns: DataFrame, weight: Column, part_size: int, range_keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Split conversations into parts. Duplicate rows are shuffled as one row with a count, then expanded per part."""
    fields = turns.drop("conv").columns
    copies = F.col("copies")
    start = F.col("start")
    part = F.col("part")
    counted = turns.groupBy("conv", *fields).agg(F.count("*").alias("copies"))
    partitioned = materialize(
        counted.repartitionByRange("conv", *range_keys).withColumn(
            "range", F.spark_partition_id()
        )
    )
    with_offsets = with_prefix_sums(
        partitioned,
        ["conv"],
        fields,
        F.col("range"),
        {"start": weight * copies, "first": copies},
    )

    def int_div(dividend: Column, divisor: Column | int) -> Column:
        return F.call_function("div", dividend, F.lit(divisor))

    def count_copies_before(part_number: Column) -> Column:
        return F.least(
            int_div(
                F.greatest(part_number * part_size - start, F.lit(0)) + weight - 1,
                weight,
            ),
            copies,
        )

    spanned_parts = F.sequence(
        int_div(start, part_size), int_div(start + (copies - 1) * weight, part_size)
    )
    copies_in_part = (count_copies_before(part + 1) - count_copies_before(part)).cast(
        "int"
    )
    runs = F.sort_array(
        F.collect_list(
            F.struct(F.struct(*fields).alias("own"), copies_in_part.alias("here"))
        )
    )
    return (
        with_offsets.withColumn("part", F.explode(spanned_parts))
        .where(copies_in_part > 0)
        .groupBy("conv", "part")
        .agg(
            F.flatten(
                F.transform(runs, lambda run: F.array_repeat(run["own"], run["here"]))
            ).alias("turns"),
            F.min(F.col("first") + count_copies_before(part)).alias("before"),
        )
    )
