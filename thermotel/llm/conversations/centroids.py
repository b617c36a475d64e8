"""Subtree aggregation over a forest using centroid decomposition.

A component's centroid is the deepest node whose subtree holds more than half of the component's mass. The sum over
the centroid's subtree is added to every node on the path from the centroid to the component's root. Removing the
centroid then leaves components of at most half the mass. Each ancestor-descendant pair is separated by exactly one
centroid, so every value is added to every ancestor once, in a logarithmic number of levels regardless of tree depth.

Components too large for one task are split with Spark, one level at a time. The rest are aggregated within a task.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.operators.skew import salted_join
from thermotel.sources.scratch import materialize

# The mass limit for a single task defaults to the average mass per shuffle partition, clamped to these bounds.
MIN_TASK_MASS, MAX_TASK_MASS = 500, 200_000

_GROUPS_PER_TASK = 4


def aggregate_subtrees(
    nodes: DataFrame,
    paths: DataFrame,
    value_cols: Sequence[str],
    task_mass: int | None = None,
) -> DataFrame:
    """Replace each bigint column in ``value_cols`` with its sum over the node's subtree.

    ``nodes`` should be materialized. Each ``node`` has a ``parent``, a ``component`` (the root of its tree), a ``mass``
    (the sum of positive weights over its subtree), and the id of a ``path`` from the root that passes through it.
    ``paths`` holds each path's edges as ``parent`` and ``node``, used to find which side of a centroid a node is on.
    """
    is_root = F.col("node") == F.col("component")
    mass = F.col("mass")
    total_mass, max_mass = nodes.filter(is_root).agg(F.sum(mass), F.max(mass)).first()
    mass_per_partition = (total_mass or 0) // int(
        nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    mass_limit = task_mass or min(max(mass_per_partition, MIN_TASK_MASS), MAX_TASK_MASS)

    pending = nodes.withColumns(
        {f"total_{name}": F.lit(0).cast("long") for name in value_cols}
    )
    small_dfs = []
    while (max_mass or 0) > mass_limit:
        oversized = materialize(
            pending.filter(is_root & (mass > mass_limit)).select(
                "component", mass.alias("top_mass")
            )
        )
        small_dfs.append(pending.join(oversized, "component", "left_anti"))
        pending = _decompose_level(
            pending.join(oversized, "component"), paths, value_cols
        ).select(*pending.columns)
        max_mass = pending.agg(F.max(mass)).first()[0]

    def aggregate_group(forest: pa.Table) -> pa.Table:
        parents = pc.index_in(forest["parent"], forest["node"])
        parents = pc.if_else(
            pc.equal(forest["node"], forest["component"]), -1, parents
        ).to_numpy()
        node_values = np.column_stack([forest[name].to_numpy() for name in value_cols])
        local_totals = aggregate_subtrees_local(
            parents, forest["mass"].to_numpy(), node_values
        ).T
        totals = {
            name: forest[f"total_{name}"].to_numpy() + subtotal
            for name, subtotal in zip(value_cols, local_totals)
        }
        return pa.table(
            {name: totals.get(name, forest[name]) for name in output_schema.names}
        )

    output_schema = nodes.drop("component", "mass", "path").schema
    group_key = F.pmod(
        F.xxhash64("component"),
        F.lit(_GROUPS_PER_TASK * (total_mass or 0) // mass_limit + 1),
    ).alias("group")
    return (
        reduce(DataFrame.unionByName, small_dfs, pending)
        .drop("path")
        .groupBy(group_key)
        .applyInArrow(aggregate_group, output_schema)
    )


def _decompose_level(
    nodes: DataFrame, paths: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Run one level of the decomposition. Small tables are materialized so Spark can broadcast them if they fit."""
    mass = F.col("mass")
    on_centroid_path = 2 * mass > F.col("top_mass")
    is_centroid = F.col("node") == F.col("centroid")
    centroid_aggs = (
        F.min_by("node", mass).alias("centroid"),
        F.min(mass).alias("centroid_mass"),
    )
    centroids = materialize(
        nodes.filter(on_centroid_path).groupBy("component").agg(*centroid_aggs)
    )

    branches = paths.join(centroids, F.col("parent") == F.col("centroid"))
    branches = branches.select("component", "path", F.col("node").alias("branch"))
    with_branch = materialize(
        salted_join(
            nodes.join(centroids, "component"),
            branches,
            ["component", "path"],
            "left",
            ["node"],
        )
    )
    is_descendant = F.col("branch").isNotNull() & ~on_centroid_path
    sum_aggs = (F.sum(name).alias(f"under_{name}") for name in value_cols)
    subtree_sums = materialize(
        with_branch.filter(is_descendant | is_centroid)
        .groupBy("component")
        .agg(*sum_aggs)
    )

    # The centroid's totals are final. It becomes a single-node component with zeroed values.
    updates = {
        "component": F.when(is_centroid, F.col("node"))
        .when(is_descendant, F.col("branch"))
        .otherwise(F.col("component")),
        "mass": F.when(is_centroid, 1)
        .when(on_centroid_path, mass - F.col("centroid_mass"))
        .otherwise(mass),
    }
    for name in value_cols:
        updates[f"total_{name}"] = F.col(f"total_{name}") + F.when(
            on_centroid_path, F.col(f"under_{name}")
        ).otherwise(0)
        updates[name] = F.when(is_centroid, 0).otherwise(F.col(name))
    return with_branch.join(subtree_sums, "component").withColumns(updates)


def aggregate_subtrees_local(
    parents: np.ndarray, masses: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute subtree sums in memory, decomposing all components at once. Roots have parent -1."""
    totals = np.zeros_like(values)
    active = np.arange(len(parents))
    while len(active):
        roots = _tops(parents)
        on_centroid_path = 2 * masses > masses[roots]
        is_centroid = on_centroid_path.copy()
        is_centroid[parents[on_centroid_path & (parents >= 0)]] = False

        in_subtree = is_centroid[_tops(np.where(is_centroid, -1, parents))]
        subtree_sums = np.zeros_like(values)
        centroid_masses = np.zeros_like(masses)
        np.add.at(subtree_sums, roots[in_subtree], values[in_subtree])
        centroid_masses[roots[is_centroid]] = masses[is_centroid]
        totals[active[on_centroid_path]] += subtree_sums[roots[on_centroid_path]]

        keep_mask = ~is_centroid
        new_indices = np.append(np.where(keep_mask, np.cumsum(keep_mask) - 1, -1), -1)
        masses = (masses - on_centroid_path * centroid_masses[roots])[keep_mask]
        parents = new_indices[parents[keep_mask]]
        values = values[keep_mask]
        active = active[keep_mask]
    return totals


def _tops(parents: np.ndarray) -> np.ndarray:
    roots = np.where(parents < 0, np.arange(len(parents)), parents)
    while not np.array_equal(ancestors := roots[roots], roots):
        roots = ancestors
    return roots
