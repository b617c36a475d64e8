"""Exact substring deduplication: removes every window (200 bytes by default) that also occurs elsewhere in the corpus.

A suffix array only finds repeats within one shard, so identical windows must be routed to the same shard:

1. A window's *anchor* is its minimizer, the minimum hash of its n-grams, so identical windows have the same anchor.
   Consecutive windows with the same anchor form a *span*. Only the hashes and positions of spans are shuffled.
2. A span whose anchor occurs once in the corpus has no repeated window and is filtered out.
3. Identical spans are deduplicated by a 128-bit digest before their text is fetched. This makes a million
   copies as cheap as two, and an anchor whose spans all have duplicates needs no sorting.
4. The remaining spans are sharded by anchor, and each shard's suffix array identifies which of their windows are
   actually unique. A skewed anchor, with too many distinct spans for one shard, is grouped by window hash instead.

The texts are shuffled once, into buckets. Span lookups and repeat marks are then shuffled to those buckets.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from thermotel.llm.dedup.induced_sort import PADDING, build_suffix_array
from thermotel.llm.dedup.workspace import Spool, Workspace
from thermotel.llm.texts import (
    Carried,
    Texts,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    to_utf8_bytes,
    with_arrow_columns,
    transform_text_column,
)
from thermotel.sources.scratch import (
    materialize,
    materialize_bucketed,
    materialize_step,
    shuffle_cleanup_enabled,
)

# Smaller shards process their suffix queues in smaller batches, and larger ones exceed the CPU cache.
SHARD_BYTES = 4 << 20
# One anchor contributes at most this many spans to its shard, or about a thirtieth of the shard's bytes.
SPANS_PER_ANCHOR = 512

_RESULT_SCHEMA = (
    "n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
)
_SPANS_SCHEMA = "row BIGINT, first BIGINT, windows BIGINT, anchor BIGINT, recurs BOOLEAN, digest BINARY"
_WINDOWS_SCHEMA = "row BIGINT, first BIGINT, windows BIGINT"
_SNIPPET_DTYPE = np.dtype(
    [(name, np.int64) for name in ("row", "first", "windows", "copies", "offset")]
)
# Chunks are sized to stay in the CPU cache during hashing; segments bound the work per step on a very large text.
_HASHED_BYTES, _SEGMENT_WINDOWS = 1 << 17, 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeats(
    docs: DataFrame,
    length: int = 200,
    text: str = "text",
    keep: Sequence[str] | None = None,
    whole_characters: bool = False,
    stretches_per_anchor: int = SPANS_PER_ANCHOR,
    space: Workspace = Workspace(),
) -> DataFrame:
    """Add ``n_bytes``, the maximal ``removed`` ranges as byte offsets, and the ``kept`` bytes.

    Every occurrence is removed, including the first. Occurrences may overlap or be in the same document, but never
    cross documents, and identical rows count as repeats of each other. Nothing is removed from a text that is null
    or shorter than ``length``. With ``whole_characters``, ranges are widened so that the kept bytes remain valid
    UTF-8. A very long text is hashed in segments and its spans are sharded as usual, but a single task must hold
    the whole text to remove its repeats.
    """
    if length < 1:
        raise ValueError("a repeat needs a length")
    passthrough = Carried.of(docs, keep, ("n_bytes", "removed", "kept"))
    indexed = docs.select(
        to_utf8_bytes(text).alias("text"),
        *passthrough.hidden(),
        F.monotonically_increasing_id().alias("row"),
    )
    spark = docs.sparkSession
    with shuffle_cleanup_enabled(spark):
        bucketed = materialize_bucketed(indexed, "row", "zstd")
        marks = materialize_step(
            spark,
            lambda: _mark_repeated_windows(
                bucketed, length, stretches_per_anchor, space
            ),
        )

    def compute(strings: pa.Array, batch_marks: pa.Array) -> list:
        return _remove_marked_spans(
            Texts.of(strings), batch_marks, length, whole_characters
        )

    marked = bucketed.join(marks.hint("shuffle_hash"), "row", "left")
    result = with_arrow_columns(
        marked,
        [F.col("text"), F.col("marks")],
        compute,
        _RESULT_SCHEMA,
        passthrough.aliases,
    )
    return result.select(*passthrough.restored(), "n_bytes", "removed", "kept")


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """Remove repeats from ``text``, preserving all rows and columns. A text may end up empty; nulls always do."""

    def strip_repeats(df: DataFrame, keep: list[str]) -> DataFrame:
        result = find_repeats(df, length, keep=keep, whole_characters=True)
        return result.withColumn("text", F.col("kept").cast("string"))

    return transform_text_column(docs, text, strip_repeats)


def _mark_repeated_windows(
    docs: DataFrame, length: int, stretches_per_anchor: int, space: Workspace
) -> DataFrame:
    """Collect each row's marks: sign 1 for runs of candidate windows, and -1 for the unique runs among them."""
    spark = docs.sparkSession
    candidates = materialize_step(spark, lambda: _candidates(docs, length), "zstd")
    snippets = materialize_step(
        spark,
        lambda: _extract_snippets(docs, candidates, length, stretches_per_anchor),
        "zstd",
    )
    candidate_marks, unique_marks = (
        runs.select(
            "row", F.struct("first", "windows", F.lit(sign).alias("sign")).alias("mark")
        )
        for runs, sign in (
            (candidates, 1),
            (_unique_windows(snippets, length, space), -1),
        )
    )
    return (
        candidate_marks.union(unique_marks)
        .groupBy("row")
        .agg(F.collect_list("mark").alias("marks"))
    )


def _candidates(docs: DataFrame, length: int) -> DataFrame:
    """Return the spans whose anchor occurs more than once, including within a single span."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                part
                for chunk in split_batches([batch], _HASHED_BYTES)
                for part in _extract_anchor_spans(chunk, length)
            ]
            if parts:
                yield pa.concat_batches(parts)

    spans = materialize(
        docs.select("text", "row").mapInArrow(extract_spans, _SPANS_SCHEMA), "zstd"
    )
    anchor_counts = spans.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias("uses")
    )
    repeated_anchors = materialize(anchor_counts.filter("uses > 1").select("anchor"))
    return spans.join(
        repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi"
    ).drop("recurs")


def _extract_anchor_spans(
    chunk: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    texts = Texts.of(chunk["text"])
    ngram_size = 1 << max(length // 3, 1).bit_length() - 1
    is_window_start = np.ones(len(texts.data), bool)
    tail_lengths = np.minimum(texts.lengths, length - 1)
    is_window_start[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = (
        False
    )

    for offset in range(0, len(texts.data) - length + 1, _SEGMENT_WINDOWS):
        data = texts.data[offset : offset + _SEGMENT_WINDOWS + length - 1].tobytes()
        hashes = _hash_ngrams(data, ngram_size)
        positions = _minimizer_positions(hashes, length - ngram_size + 1)
        anchors = hashes[positions]
        text_starts = np.clip(texts.offsets - offset, 0, len(positions))
        starts, ends = find_true_runs(
            is_window_start[offset : offset + len(positions)],
            np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, text_starts),
        )
        # Cap the span length, because periodic text can keep the same anchor indefinitely.
        max_windows = 2 * length
        n_splits = -((starts - ends) // max_windows)
        starts = (
            np.repeat(starts, n_splits)
            + concat_ranges(np.zeros_like(n_splits), n_splits) * max_windows
        )
        ends = np.minimum(starts + max_windows, np.repeat(ends, n_splits))

        doc_indices = texts.offsets.searchsorted(offset + starts, "right") - 1
        byte_ranges = zip(starts.tolist(), (ends + length - 1).tolist())
        digests = [xxh3_128_digest(data[start:end]) for start, end in byte_ranges]
        yield pa.RecordBatch.from_pydict(
            {
                "row": chunk["row"].take(doc_indices),
                "first": offset + starts - texts.offsets[doc_indices],
                "windows": ends - starts,
                "anchor": anchors[starts].view(np.int64),
                "recurs": positions[starts] != positions[ends - 1],
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _hash_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes (a power of two) at each position. Each step combines the hashes of two halves."""
    width = min(ngram_size, 8)
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
            np.uint64
        )
        * _HASH_MULTIPLIER
    )
    while width < ngram_size:
        left = hashes[:-width]
        hashes = (
            (left ^ left >> np.uint64(29)) * _HASH_MULTIPLIER + hashes[width:]
        ) * _HASH_MULTIPLIER
        width *= 2
    return hashes


def _minimizer_positions(hashes: np.ndarray, count: int) -> np.ndarray:
    """For each sliding window of ``count`` hashes, return the position of the leftmost minimum by upper 32 bits."""
    keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while step := min(covered, count - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & np.uint64(0xFFFFFFFF)).view(np.int64)


def _extract_snippets(
    docs: DataFrame, candidates: DataFrame, length: int, stretches_per_anchor: int
) -> DataFrame:
    """Fetch the text of each distinct span, for anchors that have at least one span with no duplicate."""
    representative = F.min(F.struct("row", "first", "windows")).alias("example")
    span_counts = candidates.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), representative
    )
    distinct_spans = materialize(span_counts.drop("digest"))
    anchor_stats = distinct_spans.groupBy("anchor").agg(
        F.min("copies").alias("fewest"),
        (F.count("*") > stretches_per_anchor).alias("crowded"),
    )
    spans_to_fetch = distinct_spans.join(
        materialize(anchor_stats.filter("fewest = 1")), "anchor"
    )
    request = F.struct(
        "example.row", "example.first", "example.windows", "anchor", "copies", "crowded"
    )
    requests = spans_to_fetch.groupBy(F.col("example.row").alias("row")).agg(
        F.collect_list(request).alias("requests")
    )

    def fetch_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _SEGMENT_WINDOWS):
            texts, spans = Texts.of(chunk["text"]), pa.RecordBatch.from_struct_array(
                chunk["requests"].flatten()
            )
            starts = (
                texts.offsets[_list_parent_indices(chunk["requests"])]
                + spans["first"].to_numpy()
            )
            ends = starts + spans["windows"].to_numpy() + length - 1
            snippets = [
                texts.data[start:end].tobytes()
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield spans.append_column("snippet", pa.array(snippets, pa.binary()))

    schema = f"{_WINDOWS_SCHEMA}, anchor BIGINT, copies BIGINT, crowded BOOLEAN, snippet BINARY"
    requested_texts = docs.join(
        materialize(requests).hint("shuffle_hash"), "row"
    ).select("text", "requests")
    return requested_texts.mapInArrow(fetch_snippets, schema)


def _unique_windows(snippets: DataFrame, length: int, space: Workspace) -> DataFrame:
    """Return the runs of snippet windows that occur exactly once in the corpus."""
    unskewed = snippets.filter(~F.col("crowded"))
    total_bytes = unskewed.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    shard_count = max(
        total_bytes // SHARD_BYTES + 1,
        snippets.sparkSession.sparkContext.defaultParallelism,
    )
    shards = unskewed.repartition(shard_count, "anchor").select(
        "snippet", *_SNIPPET_DTYPE.names[:-1]
    )
    unique_runs = shards.mapInArrow(
        lambda batches: _find_unique_windows(batches, length, space), _WINDOWS_SCHEMA
    )

    shift = F.col("shift")
    skewed_counts = (
        snippets.filter("crowded")
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .groupBy(
            F.unhex(
                F.sha2(F.substr("snippet", (shift + 1).cast("int"), F.lit(length)), 256)
            )
        )
        .agg(
            F.sum("copies").alias("copies"),
            F.min("row").alias("row"),
            F.min(F.col("first") + shift).alias("first"),
        )
    )
    return unique_runs.union(
        skewed_counts.filter("copies = 1").select("row", "first", F.lit(1))
    )


def _find_unique_windows(
    batches: Iterator[pa.RecordBatch], length: int, space: Workspace
) -> Iterator[pa.RecordBatch]:
    symbols = Spool(space, np.uint16)
    metadata = Spool(space, _SNIPPET_DTYPE)
    size = 0
    for chunk in split_batches(batches):
        texts = Texts.of(chunk["snippet"])
        # The separator 1 follows each snippet and the sentinel 0 ends the shard, so repeats never cross snippets.
        symbols.append(
            np.insert(texts.data.astype(np.uint16) + 2, texts.offsets[1:], 1)
        )
        offsets = size + lengths_to_offsets(texts.lengths + 1)
        fields = [column.to_numpy() for column in chunk.columns[1:]]
        metadata.append(np.rec.fromarrays([*fields, offsets[:-1]], _SNIPPET_DTYPE))
        size = int(offsets[-1])
    symbols.append(np.zeros(1 + PADDING))
    text = symbols.finish()
    snippets = metadata.finish()
    if not size:
        return

    suffix_array, lcp = build_suffix_array(text, 258, length, space)
    is_repeated = space.zeros(size + 1, bool)
    for block in space.blocks(size + 1):
        matches = block.start + np.flatnonzero(lcp[block] == length)
        is_repeated[suffix_array[matches]] = is_repeated[suffix_array[matches - 1]] = (
            True
        )

    batch_size = max(space.block // length, 1)
    for i in range(0, len(snippets), batch_size):
        singletons = snippets[i : i + batch_size][
            snippets["copies"][i : i + batch_size] == 1
        ]
        boundaries = lengths_to_offsets(singletons["windows"])
        starts, ends = find_true_runs(
            ~is_repeated[concat_ranges(singletons["offset"], singletons["windows"])],
            boundaries,
        )
        snippet_idx = boundaries.searchsorted(starts, "right") - 1
        first = singletons["first"][snippet_idx] + starts - boundaries[snippet_idx]
        yield pa.RecordBatch.from_pydict(
            {
                "row": singletons["row"][snippet_idx],
                "first": first,
                "windows": ends - starts,
            }
        )


def _remove_marked_spans(
    texts: Texts, marks: pa.Array, length: int, whole_characters: bool
) -> list:
    """Remove the repeated windows, which are those where the signs of the covering marks have a positive sum."""
    first, windows, sign = (field.to_numpy() for field in marks.flatten().flatten())
    first = first + texts.offsets[_list_parent_indices(marks)]
    starts, ends = find_true_runs(
        _coverage_mask(len(texts.data), first, first + windows, sign), texts.offsets
    )
    ends += length - 1
    if whole_characters:
        is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
        is_continuation_byte[texts.offsets] = False
        for _ in range(3):
            starts -= is_continuation_byte[starts]
            ends += is_continuation_byte[ends]
    is_removed = _coverage_mask(len(texts.data), starts, ends, np.int32(1))

    starts, ends = find_true_runs(is_removed, texts.offsets)
    run_offsets = starts.searchsorted(texts.offsets)
    text_starts = np.repeat(texts.offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    deduplicated = Texts(
        texts.data[~is_removed],
        texts.offsets - lengths_to_offsets(ends - starts)[run_offsets],
    )
    return [
        texts.lengths,
        pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs),
        deduplicated.to_arrow(),
    ]


def _coverage_mask(
    size: int, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, weights)
    np.subtract.at(deltas, ends, weights)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
