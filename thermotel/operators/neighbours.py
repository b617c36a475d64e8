"""Exact 3D nearest-neighbour search, implemented as equi-joins on a grid of cubes.

Query points have the columns ``x``, ``y`` and ``z``, and candidate neighbours have ``near_x``, ``near_y`` and
``near_z``. Each point is joined only to the cubes within its search radius. Dense cubes are subdivided level
by level, and sub-cubes that cannot contain one of the point's nearest neighbours are pruned. A dense city
therefore costs a few extra joins instead of a quadratic number of pairs.

Cubes queried by very many points are salted. Each has only a few sub-cubes or neighbours, so replication is cheap.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotel.functions.columns import sum_columns
from thermotel.operators.skew import salted_join
from thermotel.sources.scratch import materialize

AXES = ("x", "y", "z")
NEIGHBOUR_AXES = ("near_x", "near_y", "near_z")
# Cubes with more neighbours than this are subdivided.
MAX_POINTS_PER_CUBE = 128
_SPLITS_PER_AXIS = 4


def cube_key(
    axes: Sequence[str], side_length: float, *extra_keys: Column | str
) -> Column:
    """Return the join key of the cube containing a point. Keys are hashes; a collision only adds candidates."""
    return F.xxhash64(
        *extra_keys, *(F.floor(F.col(axis) / side_length) for axis in axes)
    )


def explode_nearby_cubes(
    axes: Sequence[str], reach: float, side_length: float, *extra_keys: Column | str
) -> Column:
    """Explode a point into the keys of up to 8 cubes within ``reach``. Requires ``side_length >= 2 * reach``."""
    index_bounds = [
        [F.floor((F.col(axis) + offset) / side_length) for offset in (-reach, reach)]
        for axis in axes
    ]
    return F.explode(
        F.array_distinct(
            F.array(
                *(
                    F.xxhash64(*extra_keys, *corner)
                    for corner in itertools.product(*index_bounds)
                )
            )
        )
    )


def length(components: Sequence[Column]) -> Column:
    return F.sqrt(sum_columns(component * component for component in components))


def euclidean_distance() -> Column:
    return length(
        [
            F.col(axis) - F.col(near_axis)
            for axis, near_axis in zip(AXES, NEIGHBOUR_AXES)
        ]
    )


def find_nearest_candidates(
    points: DataFrame,
    neighbours: DataFrame,
    key: Sequence[str],
    count: int,
    reach: float,
    slack: float,
    within: Sequence[str] = (),
    crowded: int = MAX_POINTS_PER_CUBE,
) -> DataFrame:
    """Return candidate point-neighbour pairs, with the columns of both sides, for the caller to rank.

    Points must be unique by ``key``. A point's candidates include every neighbour within ``reach`` that is at most
    ``slack`` farther away than its ``count``-th nearest. Only rows that match on the ``within`` columns are paired.
    Subdivision cannot separate neighbours with identical coordinates, so the caller must reduce those beforehand.
    """
    reach *= 1 + 1e-9
    max_depth = max(1, math.ceil(math.log(2 * reach / slack, _SPLITS_PER_AXIS)))
    side_lengths = [
        2 * reach * (1 + 1e-9) / _SPLITS_PER_AXIS**level
        for level in range(max_depth + 1)
    ]
    cube_keys = [
        cube_key(NEIGHBOUR_AXES, side_length, F.lit(level), *within)
        for level, side_length in enumerate(side_lengths)
    ]

    candidate_cubes = points.withColumn(
        "_cube", explode_nearby_cubes(AXES, reach, side_lengths[0], F.lit(0), *within)
    )
    candidate_cubes = candidate_cubes.withColumn("_bound", F.lit(reach))
    depth = 0
    if (
        not neighbours.groupBy(cube_keys[0])
        .count()
        .filter(F.col("count") > crowded)
        .isEmpty()
    ):
        subcubes = materialize(_subdivide_dense_cubes(neighbours, cube_keys, crowded))
        depth = subcubes.agg(F.max("_level")).first()[0]
        candidate_cubes = candidate_cubes.withColumns(
            {"_size": F.lit(0), "_nearest": F.lit(0.0), "_farthest": F.lit(math.inf)}
        )
        for level in range(1, depth + 1):
            # Materialize because the next join reads its left side twice.
            candidate_cubes = materialize(
                _refine_and_prune_cubes(
                    candidate_cubes,
                    subcubes.filter(F.col("_level") == level),
                    key,
                    count,
                    slack,
                )
            )

    indexed_neighbours = neighbours.withColumn(
        "_cube", F.explode(F.array(*cube_keys[: depth + 1]))
    )
    query_points = candidate_cubes.select(*points.columns, "_cube", "_bound")
    pairs = salted_join(
        query_points,
        indexed_neighbours,
        ["_cube", *within],
        spread_by=key,
        all_tasks=True,
    )
    return pairs.filter(euclidean_distance() <= F.col("_bound")).drop("_cube", "_bound")


def _subdivide_dense_cubes(
    neighbours: DataFrame, cube_keys: Sequence[Column], crowded: int
) -> DataFrame:
    """Return the non-empty sub-cubes of each level's dense cubes, with their point count and bounding box."""
    parent_child_keys = [
        F.struct(
            F.lit(level).alias("_level"),
            cube_keys[level - 1].alias("_cube"),
            cube_keys[level].alias("_part"),
        )
        for level in range(1, len(cube_keys))
    ]
    bounding_box = [
        F.min(near_axis).alias(f"_low_{axis}")
        for axis, near_axis in zip(AXES, NEIGHBOUR_AXES)
    ]
    bounding_box += [
        F.max(near_axis).alias(f"_high_{axis}")
        for axis, near_axis in zip(AXES, NEIGHBOUR_AXES)
    ]
    return (
        neighbours.select(*NEIGHBOUR_AXES, F.inline(F.array(*parent_child_keys)))
        .groupBy("_level", "_cube", "_part")
        .agg(F.count("*").alias("_part_size"), *bounding_box)
        .withColumn("_cube_size", F.sum("_part_size").over(Window.partitionBy("_cube")))
        .filter(F.col("_cube_size") > crowded)
        .drop("_cube_size")
    )


def _refine_and_prune_cubes(
    candidate_cubes: DataFrame,
    subcubes: DataFrame,
    key: Sequence[str],
    count: int,
    slack: float,
) -> DataFrame:
    """Replace each dense cube with its sub-cubes, then prune cubes too far away to hold a nearest neighbour.

    ``_bound`` is an upper bound on the distance from a point to any qualifying neighbour. It never increases.
    """
    offsets = [
        (F.col(f"_low_{axis}") - F.col(axis), F.col(axis) - F.col(f"_high_{axis}"))
        for axis in AXES
    ]
    subcube_columns = {
        "_cube": F.col("_part"),
        "_size": F.col("_part_size"),
        "_nearest": length(
            [F.greatest(below, above, F.lit(0.0)) for below, above in offsets]
        ),
        "_farthest": length([F.least(below, above) for below, above in offsets]),
    }
    is_subdivided = F.col("_part").isNotNull()
    refined = (
        salted_join(candidate_cubes, subcubes, "_cube", "left", spread_by=key)
        .withColumns(
            {
                name: F.when(is_subdivided, value).otherwise(F.col(name))
                for name, value in subcube_columns.items()
            }
        )
        .select(*candidate_cubes.columns)
        .filter(F.col("_nearest") <= F.col("_bound"))
    )
    point_window = Window.partitionBy(*key)
    cumulative_count = F.sum("_size").over(
        point_window.orderBy("_farthest").rowsBetween(Window.unboundedPreceding, 0)
    )
    kth_distance_bound = F.min(F.when(F.col("_enough"), F.col("_farthest"))).over(
        point_window
    )
    return (
        refined.withColumn("_enough", cumulative_count >= count)
        .withColumn("_bound", F.least("_bound", kth_distance_bound + slack))
        .filter(F.col("_nearest") <= F.col("_bound"))
        .drop("_enough")
    )
