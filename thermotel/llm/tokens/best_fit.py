"""Best-fit packing of documents into as few training sequences as possible, splitting only oversized documents.

Tokens are materialized once, and packing shuffles only a row id and a length per piece. Pieces are hash-partitioned
into groups of bounded size, so each group has the corpus's length distribution, and a task packs each group with the
local search in :mod:`thermotel.llm.tokens.swaps`. Sequences that are still underfull are then repartitioned and packed
again, which consolidates free space across groups.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotel.llm.texts import (
    Carried,
    Texts,
    split_batches,
    with_row_id,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from thermotel.llm.tokens.bpe import Encoder
from thermotel.llm.tokens.packing import ID_TYPE
from thermotel.llm.tokens.swaps import best_fit_decreasing, improve_packing
from thermotel.llm.tokens.vocabulary import Vocabulary
from thermotel.operators.skew import repartition_without_coalescing
from thermotel.sources.scratch import materialize

PIECES_PER_GROUP = 20_000
# Repack only if the last pass left at most this fraction of its pieces in underfull sequences, to bound the total cost.
_REPACK_THRESHOLD = 0.9

_PIECES_SCHEMA = "ids BINARY, piece INT, start BIGINT, length BIGINT"
_PLACEMENTS_SCHEMA = (
    "row BIGINT, length BIGINT, sequence_id BIGINT, offset BIGINT, fill BIGINT"
)


def pack_best_fit(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    separator_id: int = 0,
    text_col: str = "text",
    keep: Sequence[str] | None = ("doc_id",),
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Return one row per document ``piece``, with its ``ids``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Each document's tokens are followed by ``separator_id``, so a null or empty text yields one token. A document of at
    most ``length`` tokens is a single piece. Longer ones are split into pieces of exactly ``length`` tokens, except the
    first, which holds the remainder; ``start`` is the piece's offset in its document. Input rows are not deduplicated.
    Sequences have no gaps, and their ids are unique but not consecutive. Use
    :func:`thermotel.llm.tokens.packing.assemble_sequences` to concatenate the pieces.
    """
    if length < 1:
        raise ValueError("a sequence needs room for a token")
    pieces_schema = StructType.fromDDL(_PIECES_SCHEMA)
    passthrough = Carried.of(
        docs, keep, [*pieces_schema.names, "ids_crc32", "sequence_id", "offset"]
    )
    input_df = docs.select(to_utf8_bytes(text_col).alias("text"), *passthrough.hidden())
    aliases = passthrough.aliases

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for chunk in split_batches(batches):
            id_lists = encoder.ids(Texts.of(chunk["text"]))
            doc_ends = id_lists.offsets.to_numpy()[1:]
            ids = np.insert(id_lists.values.to_numpy(), doc_ends, separator_id).astype(
                ID_TYPE
            )
            doc_lengths = np.diff(doc_ends, prepend=0).astype(np.int64) + 1
            piece_counts = -(-doc_lengths // length)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * length
            )
            starts = np.maximum(ends - length, 0)
            token_ids = Texts(
                ids.view(np.uint8), lengths_to_offsets(ends - starts) * ID_TYPE.itemsize
            ).to_arrow()
            columns = [
                token_ids.cast(pa.binary()),
                piece_idx.astype(np.int32),
                starts,
                ends - starts,
            ]
            yield pa.record_batch(
                [*columns, *chunk.select(aliases).take(doc_idx).columns],
                [*pieces_schema.names, *aliases],
            )

    pieces_df = with_row_id(
        input_df.mapInArrow(
            tokenize_and_split,
            StructType([*pieces_schema, *input_df.schema.fields[1:]]),
        )
    )
    # Compute the checksum before the join, so the ids are not shuffled if the caller drops that column.
    packed_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).join(
        place(pieces_df, length, group_pieces), "row"
    )
    return packed_df.select(
        *passthrough.restored(),
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def place(
    pieces_df: DataFrame, capacity: int, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece.

    Each piece must have a unique ``row`` and a ``length`` from 1 to ``capacity``. A sequence's id is the ``row`` of its
    first piece.
    """
    initial_placement = {
        "sequence_id": F.col("row"),
        "offset": F.lit(0).cast("long"),
        "fill": F.col("length"),
    }
    placements_df = pieces_df.select("row", "length").withColumns(initial_placement)
    is_full = F.col("fill") == capacity
    full_dfs, prev_underfull_count = [], float("inf")

    def repack(
        underfull_df: DataFrame, num_groups: int, from_scratch: bool
    ) -> DataFrame:
        def pack_group(group: pa.Table) -> pa.Table:
            return _pack_group(group, capacity, from_scratch)

        bucketed_df = underfull_df.withColumn(
            "group",
            F.pmod(F.xxhash64("sequence_id", F.lit(len(full_dfs))), F.lit(num_groups)),
        )
        return materialize(
            repartition_without_coalescing(bucketed_df, "group")
            .groupBy("group")
            .applyInArrow(pack_group, _PLACEMENTS_SCHEMA)
        )

    while (
        0
        < (underfull_count := placements_df.filter(~is_full).count())
        <= _REPACK_THRESHOLD * prev_underfull_count
    ):
        num_groups, prev_underfull_count = (
            -(-underfull_count // group_pieces),
            underfull_count,
        )
        full_dfs.append(placements_df.filter(is_full))
        placements_df = repack(
            placements_df.filter(~is_full), num_groups, from_scratch=len(full_dfs) == 1
        )
        if num_groups == 1:
            break
    return reduce(DataFrame.unionByName, full_dfs, placements_df).select(
        "row", "sequence_id", "offset"
    )


def _pack_group(group: pa.Table, capacity: int, from_scratch: bool) -> pa.Table:
    """Pack one group of pieces into sequences, sorting them first so that task retries are deterministic."""
    group = group.sort_by("row")
    rows_by_length = defaultdict(list)
    current_bins = defaultdict(list)
    for row, length, sequence_id in zip(
        *(group[name].to_pylist() for name in ("row", "length", "sequence_id"))
    ):
        rows_by_length[length].append(row)
        current_bins[sequence_id].append(length)
    bins = improve_packing(
        (
            best_fit_decreasing(group["length"].to_pylist(), capacity)
            if from_scratch
            else current_bins.values()
        ),
        capacity,
    )

    lengths = np.concatenate(bins)
    piece_counts = np.array([len(bin_) for bin_ in bins])
    rows = np.array([rows_by_length[length].pop() for length in lengths.tolist()])
    bin_offsets = lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "row": rows,
            "length": lengths,
            "sequence_id": np.repeat(rows[bin_offsets[:-1]], piece_counts),
            "offset": token_offsets[:-1]
            - np.repeat(token_offsets[bin_offsets[:-1]], piece_counts),
            "fill": np.repeat(np.diff(token_offsets[bin_offsets]), piece_counts),
        }
    )
