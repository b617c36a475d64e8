"""Concatenate all documents' tokens and split the stream into fixed-length training sequences.

The first pass tokenizes each document and materializes its tokens with its offset within the partition. Prefix sums
over the partition totals make those offsets global, and the second pass splits at multiples of the sequence length.
Tokens are never shuffled, and because the offsets are stored with them, a task retry cannot change the offsets.

Token ids are stored as binary, four little-endian bytes each, the format that training code memory-maps.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotel.llm.texts import (
    Carried,
    Texts,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from thermotel.llm.tokens.bpe import Encoder
from thermotel.llm.tokens.vocabulary import Vocabulary
from thermotel.sources.scratch import materialize

ID_TYPE = np.dtype("<u4")

_TOKEN_STREAM_SCHEMA = "ids BINARY, part INT, before BIGINT, doc_tokens BIGINT"
_PIECES_SCHEMA = "ids BINARY, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 1024,
    separator_id: int = 0,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per piece, with its position and token ``ids``.

    Each document's tokens are followed by ``separator_id``, for a total of ``doc_tokens``, so a null or empty text
    yields one token. A piece covers ``length`` tokens from ``start`` in its document and is placed at ``offset`` in
    ``sequence_id``. Sequences are numbered from 0, and all but the last are full. Documents are packed in scan order.
    """
    if length < 1:
        raise ValueError("a sequence needs room for a token")
    pieces_schema = StructType.fromDDL(_PIECES_SCHEMA)
    passthrough = Carried.of(docs, keep, pieces_schema.names)
    input_df = docs.select(to_utf8_bytes(text_col).alias("text"), *passthrough.hidden())
    passthrough_fields = input_df.schema.fields[1:]
    aliases = passthrough.aliases
    stream_cols = [*StructType.fromDDL(_TOKEN_STREAM_SCHEMA).names, *aliases]
    piece_cols = [*pieces_schema.names, *aliases]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        partition_id = TaskContext.get().partitionId()
        token_count = 0
        for chunk in split_batches(batches):
            id_lists = encoder.ids(Texts.of(chunk["text"]))
            doc_ends = id_lists.offsets.to_numpy()[1:]
            ids = np.insert(id_lists.values.to_numpy(), doc_ends, separator_id).astype(
                ID_TYPE
            )
            offsets = lengths_to_offsets(np.diff(doc_ends, prepend=0) + 1)
            partition_ids = np.full(chunk.num_rows, partition_id, np.int32)
            columns = [
                _to_binary_array(ids.view(np.uint8), offsets),
                partition_ids,
                token_count + offsets[:-1],
                np.diff(offsets),
            ]
            yield pa.RecordBatch.from_arrays(
                [*columns, *chunk.select(aliases).columns], stream_cols
            )
            token_count += int(offsets[-1])

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            doc_starts = chunk["begin"].to_numpy()
            doc_lengths = chunk["doc_tokens"].to_numpy()
            piece_counts = (
                (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
            )
            sequence_ids = concat_ranges(doc_starts // length, piece_counts)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_starts = np.maximum(sequence_ids * length, doc_starts[doc_idx])
            piece_lengths = (
                np.minimum(
                    (sequence_ids + 1) * length, (doc_starts + doc_lengths)[doc_idx]
                )
                - piece_starts
            )
            ids = _to_binary_array(
                Texts.of(chunk["ids"]).data, lengths_to_offsets(piece_lengths)
            )
            columns = [
                ids,
                piece_starts - doc_starts[doc_idx],
                piece_lengths,
                doc_lengths[doc_idx],
                sequence_ids,
                piece_starts % length,
            ]
            yield pa.RecordBatch.from_arrays(
                [*columns, *chunk.select(aliases).take(doc_idx).columns], piece_cols
            )

    stream_df = materialize(
        input_df.mapInArrow(
            tokenize,
            StructType(
                [*StructType.fromDDL(_TOKEN_STREAM_SCHEMA), *passthrough_fields]
            ),
        ),
        "zstd",
    )
    # The global window and the broadcast only process one row per partition, regardless of partition size.
    partition_totals = stream_df.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"),
    )
    global_offset = (F.col("base") + F.col("before")).alias("begin")
    positioned_df = stream_df.join(F.broadcast(partition_offsets), "part").select(
        "ids", global_offset, "doc_tokens", *aliases
    )
    return positioned_df.mapInArrow(
        split_into_pieces, StructType([*pieces_schema, *passthrough_fields])
    ).select(*passthrough.restored(), *pieces_schema.names[1:], "ids")


def assemble_sequences(
    pieces_df: DataFrame, length: int = 1024, padding: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack` into one row per sequence: ``ids``, ``n_tokens`` and ``boundaries``.

    ``boundaries`` holds the start offset of each piece, for building attention masks. A short sequence is right-padded
    with ``padding``, unless its token count is a power of two. Each aggregation group has at most ``length`` pieces.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    n_tokens = F.col("n_tokens")
    padded_ids = F.rpad(
        ids, length * ID_TYPE.itemsize, bytearray(np.array(padding, ID_TYPE).tobytes())
    )
    return grouped_df.select(
        "sequence_id",
        F.when(F.bit_count(n_tokens) == 1, ids).otherwise(padded_ids).alias("ids"),
        n_tokens,
        F.col("parts.offset").alias("boundaries"),
    )


def _to_binary_array(data: np.ndarray, id_offsets: np.ndarray) -> pa.Array:
    return Texts(data, id_offsets * ID_TYPE.itemsize).to_arrow().cast(pa.binary())
