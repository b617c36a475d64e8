"""Near-duplicate detection with SimHash. Each group is a connected component of similar fingerprints."""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from thermotel.llm.dedup.hamming import find_hamming_edges
from thermotel.llm.texts import (
    Carried,
    Texts,
    named,
    with_row_id,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    translate_bytes,
    to_utf8_bytes,
    with_arrow_columns,
)
from thermotel.operators.components import connected_components
from thermotel.operators.skew import salted_join
from thermotel.sources.scratch import materialize

HASH_SEED = 42

_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_SHINGLES_PER_BATCH = 1 << 16


def with_fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the bigint ``fingerprint``: each bit is set if it is set in over half the XXH64 hashes of the shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. Repeated shingles count once per occurrence. A text
    with fewer than ``shingle_words`` words forms one shingle, and a null or a text with no words has fingerprint 0.
    """

    def compute(strings: pa.Array) -> list[np.ndarray]:
        return [_compute_fingerprints(Texts.of(strings), shingle_words)]

    return with_arrow_columns(
        docs, [to_utf8_bytes(text)], compute, "fingerprint BIGINT", keep
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id``, which is the smallest key in its group.

    Fingerprints match if they differ in at most ``max_distance`` bits. Rows with null keys are grouped like any
    other, and the id is null only if every key in the group is null. Identical fingerprints are deduplicated
    before the search, however many there are.
    """
    inputs = docs.select(named(key).alias("key"), named(text).alias("text"))
    fingerprints = materialize(with_fingerprints(inputs, shingle_words, keep=["key"]))
    groups = _cluster_fingerprints(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first")),
        max_distance,
    )
    component_ids = groups.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    component_lookup = salted_join(
        groups.drop("first"), component_ids, "component"
    ).drop("component")
    labelled = salted_join(fingerprints, component_lookup, "fingerprint")
    return labelled.select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest key with nulls last."""
    passthrough = Carried.of(docs, None)
    inputs = docs.select(
        named(key).alias("key"), named(text).alias("text"), *passthrough.hidden()
    )
    indexed = with_row_id(
        with_fingerprints(inputs, shingle_words, keep=["key", *passthrough.aliases])
    )
    sort_key = F.struct(F.col("key").isNull().alias("keyless"), "key", "row")
    groups = _cluster_fingerprints(
        indexed.groupBy("fingerprint").agg(F.min(sort_key).alias("first")), max_distance
    )
    representatives = groups.groupBy("component").agg(
        F.min("first")["row"].alias("row")
    )
    return indexed.join(representatives, "row", "left_semi").select(
        *passthrough.restored()
    )


def _cluster_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    fingerprints = materialize(distinct_fingerprints)
    components = connected_components(
        materialize(
            find_hamming_edges(fingerprints.select("fingerprint"), max_distance)
        )
    )
    labelled = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _compute_fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    data = translate_bytes(texts.data, _NORMALIZATION_TABLE)
    starts, ends = find_true_runs(data != ord(" "), texts.offsets)
    # Put exactly one space after every word, so that each shingle is a contiguous slice.
    joined = np.insert(
        data[data != ord(" ")], np.cumsum(ends - starts), ord(" ")
    ).tobytes()
    word_offsets = lengths_to_offsets(ends - starts + 1)
    first_words = starts.searchsorted(texts.offsets)

    n_words = np.diff(first_words)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    shingle_starts = concat_ranges(first_words[:-1], n_shingles)
    doc_indices = np.repeat(np.arange(len(texts)), n_shingles)
    bit_counts = np.zeros((len(texts), 8, 8))
    for i in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        start, doc_idx = (
            shingle_starts[i : i + _SHINGLES_PER_BATCH],
            doc_indices[i : i + _SHINGLES_PER_BATCH],
        )
        end = np.minimum(start + shingle_words, first_words[doc_idx + 1])
        shingles = [
            joined[a:b]
            for a, b in zip(
                word_offsets[start].tolist(), (word_offsets[end] - 1).tolist()
            )
        ]
        hash_bytes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        ).view(np.uint8)
        batch_counts = bit_counts[doc_idx[0] : doc_idx[-1] + 1]
        bin_offsets = (doc_idx - doc_idx[0]) * 256
        for byte_idx in range(8):
            histogram = np.bincount(
                bin_offsets + hash_bytes[byte_idx::8], minlength=len(batch_counts) * 256
            )
            batch_counts[:, byte_idx] += histogram.reshape(-1, 256) @ _BYTE_TO_BITS
    return np.packbits(
        2 * bit_counts.reshape(-1, 64) > n_shingles[:, None], axis=1, bitorder="little"
    ).view("<i8")[:, 0]
