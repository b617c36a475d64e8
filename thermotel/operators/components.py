"""Compute the connected components of a graph given as an edge list.

Each pass contracts the graph by merging every node into the lowest-ranked node near it, where ranks are hashes
reseeded on each pass. This removes a constant fraction of the nodes in expectation, regardless of graph shape
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020), so even a long chain takes
a logarithmic number of passes. Each task first contracts its own edges locally, so a component whose edges are
co-located is resolved in one pass.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.operators.skew import salted_join
from thermotel.sources.scratch import materialize

# Maximum number of edges a task buffers in memory. Contracting this many takes about 0.3 GB.
EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return a ``component`` label for each ``node`` in the bigint columns ``src`` and ``dst``.

    The label is one of the component's nodes, but which one may differ between runs.
    """
    leaders_by_pass = []
    for seed in itertools.count():
        stars = materialize(_build_local_stars(edges, seed, edges_per_chunk))
        leaders = stars.groupBy("node").agg(
            F.min_by("root", "root_rank").alias("leader")
        )
        # Converged once no node has multiple roots, since only such a node can connect two stars.
        if (
            stars.groupBy("node")
            .agg((F.min("root") != F.max("root")).alias("split"))
            .filter("split")
            .isEmpty()
        ):
            leaders_by_pass.append(leaders)
            break
        leaders_by_pass.append(materialize(leaders))
        edges = _contract_edges(stars, leaders_by_pass[-1])

    labels = leaders_by_pass.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leaders_by_pass):
        propagated = salted_join(
            leaders, labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = propagated.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _contract_edges(stars: DataFrame, leaders: DataFrame) -> DataFrame:
    member_leaders = (
        stars.join(leaders, "node")
        .select("root", F.col("leader").alias("src"))
        .distinct()
    )
    root_leaders = leaders.select(
        F.col("node").alias("root"), F.col("leader").alias("dst")
    )
    return (
        salted_join(member_leaders, root_leaders, "root")
        .filter(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )


def _build_local_stars(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Link each node to the lowest-ranked node reachable within the same chunk of edges."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_chunk:
                yield _edges_to_stars(pa.Table.from_batches(chunk))
                chunk, num_edges = [], 0
        if num_edges:
            yield _edges_to_stars(pa.Table.from_batches(chunk))

    rank_exprs = (
        F.xxhash64(F.col(endpoint).cast("long"), F.lit(seed)).alias(f"{endpoint}_rank")
        for endpoint in ("src", "dst")
    )
    ranked_edges = edges.select(
        F.col("src").cast("long"), F.col("dst").cast("long"), *rank_exprs
    )
    return ranked_edges.mapInArrow(
        contract_partition, "node BIGINT, root BIGINT, root_rank BIGINT"
    )


def _edges_to_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    endpoint_ranks = np.concatenate(
        [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
    )
    # Hashing a single long is a bijection, so each rank uniquely identifies a node.
    ranks, first_indices, node_indices = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = find_component_roots(np.arange(len(nodes)), *np.split(node_indices, 2))
    return pa.RecordBatch.from_pydict(
        {"node": nodes, "root": nodes[roots], "root_rank": ranks[roots]}
    )


def find_component_roots(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge edges into the stars in ``roots`` with in-memory union-find, and return each node's lowest connected node."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
