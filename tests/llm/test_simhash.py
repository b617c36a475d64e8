import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_text, table
from tests.support import reference_components
from thermotel.llm.dedup import hamming
from thermotel.llm.dedup.simhash import drop_near_duplicates, near_duplicate_groups


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint BIGINT"
    )


def test_near_duplicate_groups_match_brute_force(spark):
    original = generate_text(1, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        original.upper(),
        *(generate_text(seed, 80) for seed in range(2, 20)),
    ]
    texts += [f"{original} {generate_text(seed, seed // 3)}" for seed in range(40)]
    fingerprints = [fingerprint(text) for text in texts]
    pairs = product(range(len(texts)), repeat=2)
    groups = reference_components(
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    rows = collect_sorted_by_id(near_duplicate_groups(table(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == {
        doc_id: min(group) for group in groups for doc_id in group
    }
    assert any(len({fingerprints[doc_id] for doc_id in group}) > 3 for group in groups)


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(3, 2_048), (3, 24), (1, 4), (0, 2)]
)
def test_splitting_skewed_buckets_preserves_connected_components(
    spark, distance, bucket_rows
):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(3)]
    noise_bits = [1 << bit for bit in range(0, 64, 3)]
    neighbors = (
        center ^ sum(rng.sample(noise_bits, rng.randint(1, 5)))
        for center in centers * 120
    )
    fingerprints = sorted({value - 2**63 for value in neighbors})
    edges = hamming.find_hamming_edges(
        make_fingerprints_df(spark, fingerprints), distance, bucket_rows
    ).collect()
    assert reference_components(edges) == reference_components(
        brute_force_pairs(fingerprints, distance)
    )


def test_probe_plan_skips_uninformative_bit_partition_and_reallocates_its_threshold(
    spark,
):
    rng = random.Random(5)
    plan = hamming.plan_probes(
        make_fingerprints_df(spark, {rng.getrandbits(48) for _ in range(20_000)}), 3
    )
    assert sum(threshold + 1 for _, threshold in plan) == 4
    assert len({threshold for _, threshold in plan}) > 1
    masks = hamming.build_probe_masks(plan)
    for flipped_bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (500, 4))[:, np.arange(64) % 4]
    augmented_bits = np.column_stack([bits, np.ones(500)])
    partitions = hamming.partition_correlated_bits(augmented_bits.T @ augmented_bits, 4)
    assert {frozenset(partition) for partition in partitions} == {
        frozenset(range(i, 64, 4)) for i in range(4)
    }


def test_threshold_allocation_minimizes_cost():
    costs = np.sort(np.random.default_rng(3).random((4, 5)) ** 3, axis=1).tolist()
    allocations = (
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    )
    min_cost = min(
        sum(
            partition_costs[budget]
            for partition_costs, budget in zip(costs, allocation)
        )
        for allocation in allocations
    )
    assert hamming.allocate_thresholds(costs, 3)[0] == pytest.approx(min_cost)


def test_keeps_one_row_per_group_with_duplicate_and_null_keys(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    docs_df = table(
        spark,
        [text_a, text_a, text_a, text_b, text_b, text_c, None, ""],
        [None, 4, 4, None, None, 4, 9, 8],
    )
    deduplicated_rows = sorted(
        map(tuple, drop_near_duplicates(docs_df).collect()), key=repr
    )
    assert deduplicated_rows == sorted(
        [(4, text_a), (None, text_b), (4, text_c), (8, "")], key=repr
    )
