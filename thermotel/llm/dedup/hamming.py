"""Finds 64-bit fingerprints within a given Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold, from -1 (unused) up, so that the thresholds sum to
``distance - m + 1``. Two fingerprints within the distance are then within the threshold on some partition (Qin
and others, "GPH: similarity search in Hamming space", 2018). Correlated bits are grouped together, which keeps
the other partitions selective, and dynamic programming picks the thresholds with the lowest estimated cost.

A partition with threshold t is probed once for each combination of t ignored bits. Fingerprints that share a
probe's bucket are verified as candidate pairs, and each task emits only a spanning forest of the matches.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.operators.components import find_component_roots
from thermotel.sources.scratch import materialize

FINGERPRINT_BITS = 64
# Buckets with more rows than this are split before verification.
MAX_BUCKET_ROWS = 2_048
# Shuffling and sorting one probe takes about as long as verifying this many candidates.
PROBE_COST = 100

_HISTOGRAM_BITS = 8
_ROWS_PER_BATCH = 1 << 16

BitPartition = tuple[int, ...]


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return ``src``, ``dst`` edges between the distinct bigints in the ``fingerprint`` column.

    The edges form the same connected components as the full set of pairs within ``distance``.
    """
    if not 0 <= distance < FINGERPRINT_BITS or max_bucket_rows < 2 ** (distance + 1):
        raise ValueError(
            f"the distance must be below {FINGERPRINT_BITS}, and a bucket must hold 2 ** (distance + 1) rows"
        )
    masks = F.lit(
        [
            _to_signed(mask)
            for mask in build_probe_masks(plan_probes(fingerprints, distance))
        ]
    )
    probes = _explode_probes(
        fingerprints.withColumn("bucket", F.lit(0)), masks.cast("array<bigint>")
    )

    final_probes = []
    while not (
        oversized := materialize(
            _find_oversized_buckets(probes, distance, max_bucket_rows)
        )
    ).isEmpty():
        final_probes.append(probes.join(oversized, "bucket", "left_anti"))
        probes = materialize(
            _explode_probes(probes.join(oversized, "bucket"), F.col("masks"))
        )
    bucketed = (
        reduce(DataFrame.unionByName, final_probes, probes)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return bucketed.mapInArrow(
        lambda batches: _verify_candidates(batches, distance), "src BIGINT, dst BIGINT"
    )


def plan_probes(
    fingerprints: DataFrame, distance: int
) -> list[tuple[BitPartition, int]]:
    """Choose bit partitions and thresholds from fixed-size statistics collected in two passes over the data."""
    moments = _sum_bit_statistic(
        fingerprints, _bit_moments, (FINGERPRINT_BITS + 1) ** 2
    ).reshape(FINGERPRINT_BITS + 1, -1)
    count = max(moments[FINGERPRINT_BITS, FINGERPRINT_BITS], 1)
    layouts = [
        partition_correlated_bits(moments, num_partitions)
        for num_partitions in range(1, distance + 2)
    ]
    chunks = sorted(
        {
            chunk
            for layout in layouts
            for partition in layout
            for chunk in _split_partition(partition)
        }
    )
    histograms = _sum_bit_statistic(
        fingerprints,
        lambda bits: _histograms(bits, chunks),
        len(chunks) << _HISTOGRAM_BITS,
    )
    chunk_probs = dict(
        zip(
            chunks,
            map(_distance_distribution, histograms.reshape(len(chunks), -1) / count),
        )
    )

    def estimate_cost(partition: BitPartition, threshold: int) -> float:
        """Estimate the probe and verification cost per fingerprint, assuming the chunks are independent."""
        width = len(partition)
        if threshold > width:
            return math.inf
        distance_probs = reduce(
            np.convolve, (chunk_probs[chunk] for chunk in _split_partition(partition))
        )
        collisions = sum(
            distance_probs[d] * math.comb(width - d, threshold - d)
            for d in range(threshold + 1)
        )
        return PROBE_COST * math.comb(width, threshold) + count / 2 * collisions

    plans = []
    for layout in layouts:
        costs = [
            [0.0, *(estimate_cost(partition, t) for t in range(distance + 1))]
            for partition in layout
        ]
        cost, thresholds = allocate_thresholds(costs, distance)
        plans.append((cost, list(zip(layout, thresholds))))
    return min(plans)[1]


def allocate_thresholds(
    costs: Sequence[Sequence[float]], distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum cost and the corresponding thresholds that find every pair within ``distance``.

    ``costs[i][t + 1]`` is the cost of partition i at threshold t.
    """
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for partition_costs in costs:
        best = {
            total: min(
                (
                    cost + partition_costs[total - allocated],
                    (*thresholds, total - allocated - 1),
                )
                for allocated, (cost, thresholds) in best.items()
                if allocated <= total
            )
            for total in range(distance + 2)
        }
    return best[distance + 1]


def partition_correlated_bits(
    moments: np.ndarray, num_partitions: int
) -> list[BitPartition]:
    """Build partitions of roughly equal width by greedily adding the most correlated unassigned bit."""
    frequencies = moments / max(moments[FINGERPRINT_BITS, FINGERPRINT_BITS], 1)
    means = frequencies[FINGERPRINT_BITS, :FINGERPRINT_BITS]
    stds = np.sqrt(means * (1 - means))
    covariances = frequencies[:FINGERPRINT_BITS, :FINGERPRINT_BITS] - np.outer(
        means, means
    )
    scale = np.outer(stds, stds)
    # A constant bit adds no information, so treat it as fully correlated with every other bit.
    abs_corr = np.divide(abs(covariances), scale, np.ones_like(scale), where=scale > 0)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining in range(num_partitions, 0, -1):
        width, members = len(unassigned) // remaining, []
        while len(members) < width:
            members.append(
                unassigned.pop(
                    int(
                        abs_corr[np.ix_(unassigned, members or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(tuple(members))
    return partitions


def build_probe_masks(plan: Sequence[tuple[BitPartition, int]]) -> list[int]:
    """Return bit masks such that any two matching fingerprints are equal under at least one mask."""
    return [
        sum(1 << bit for bit in partition if bit not in ignored)
        for partition, threshold in plan
        if threshold >= 0
        for ignored in combinations(partition, threshold)
    ]


def _explode_probes(df: DataFrame, masks: Column) -> DataFrame:
    """Emit each row once per mask, in a sub-bucket of its current bucket. Hash collisions only add candidates."""
    bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return df.withColumn("mask", F.explode(masks)).select(
        bucket.alias("bucket"), "fingerprint"
    )


def _find_oversized_buckets(
    probes: DataFrame, distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return the oversized buckets, each with its varying bits assigned round-robin to ``distance + 1`` ``masks``.

    Matching fingerprints are also equal under one of these masks. Each split fixes more bits, so splitting
    terminates.
    """
    varying = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    bucket_stats = probes.groupBy("bucket").agg(
        F.count("*").alias("rows"), varying.alias("varying")
    )
    single_bits = F.lit([_to_signed(1 << bit) for bit in range(FINGERPRINT_BITS)]).cast(
        "array<bigint>"
    )
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(
            varying_bits, lambda _, i: i % (distance + 1) == mask_index
        )
        return F.aggregate(
            assigned_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    oversized = bucket_stats.filter(
        (F.col("rows") > max_bucket_rows) & (F.bit_count("varying") > distance)
    )
    return oversized.select(
        "bucket",
        F.transform(F.sequence(F.lit(0), F.lit(distance)), build_mask).alias("masks"),
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        if len(buckets) >= _ROWS_PER_BATCH:
            last_bucket_start = buckets.searchsorted(buckets[-1])
            yield _find_spanning_edges(
                buckets[:last_bucket_start], fingerprints[:last_bucket_start], distance
            )
            buckets = buckets[last_bucket_start:]
            fingerprints = fingerprints[last_bucket_start:]
    yield _find_spanning_edges(buckets, fingerprints, distance)


def _find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, distance: int
) -> pa.RecordBatch:
    """Compare each row with the later rows in its bucket, nearest first, and keep at most one edge per fingerprint."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(buckets))
    offset = 1
    bucket_ends = buckets.searchsorted(buckets, "right")
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        matched = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= distance
        ]
        roots = find_component_roots(
            roots, node_ids[matched], node_ids[matched + offset]
        )
        offset += 1
    non_root = roots != np.arange(len(nodes))
    return pa.RecordBatch.from_pydict(
        {"src": nodes[non_root], "dst": nodes[roots[non_root]]}
    )


def _sum_bit_statistic(
    fingerprints: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``statistic``, which maps a bit matrix to ``size`` counters, over all fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            byte_matrix = (
                batch["fingerprint"]
                .to_numpy()
                .astype("<i8")
                .view(np.uint8)
                .reshape(-1, 8)
            )
            total += statistic(np.unpackbits(byte_matrix, axis=1, bitorder="little"))
        yield pa.RecordBatch.from_pydict({"slot": np.arange(size), "count": total})

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        sum_partition, "slot BIGINT, count BIGINT"
    )
    sums = partial_sums.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(sums["slot"].to_numpy(), sums["count"].to_numpy(), size)


def _bit_moments(bits: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([bits, np.ones(len(bits))])
    return (augmented.T @ augmented).astype(np.int64).ravel()


def _split_partition(partition: BitPartition) -> list[BitPartition]:
    return [
        partition[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(partition), _HISTOGRAM_BITS)
    ]


def _histograms(bits: np.ndarray, chunks: Sequence[BitPartition]) -> np.ndarray:
    values = (
        np.packbits(bits[:, chunk], axis=1, bitorder="little")[:, 0] for chunk in chunks
    )
    return np.concatenate(
        [np.bincount(value, minlength=1 << _HISTOGRAM_BITS) for value in values]
    )


def _distance_distribution(shares: np.ndarray) -> np.ndarray:
    """Return the Hamming distance distribution of two random values drawn from a chunk's normalised histogram."""
    values = np.arange(len(shares))
    return np.bincount(
        np.bitwise_count(values[:, None] ^ values).ravel(),
        np.outer(shares, shares).ravel(),
    )


def _to_signed(mask: int) -> int:
    return mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
