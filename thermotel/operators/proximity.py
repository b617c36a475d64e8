"""Join and link locations by great-circle distance, across cell boundaries, the poles and the antimeridian.

One side has the valid coordinates ``latitude`` and ``longitude``, the other ``lat`` and ``lng``. Both are
converted to Earth-centred Cartesian points and joined on a grid of cubes, then filtered by exact ``distance_km``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import ColumnOrName
from thermotel.functions.earth import to_cartesian, chord_km, distance_km
from thermotel.operators.neighbours import (
    AXES,
    MAX_POINTS_PER_CUBE,
    NEIGHBOUR_AXES,
    cube_key,
    explode_nearby_cubes,
    length,
    find_nearest_candidates,
    euclidean_distance,
)
from thermotel.operators.ordering import top_n_per_key
from thermotel.operators.skew import (
    PAIRS_PER_SALT,
    salted_many_to_many_join,
    salted_join,
)
from thermotel.sources.scratch import materialize

# The columns that the output of the distance join is partitioned by.
PARTITION_KEYS = ("_cube", "_salt")

# Distances are ranked in whole metres, so anything up to a metre farther may still tie.
_TIE_TOLERANCE_KM = 0.0011
# Keeps floating-point error in the chord-distance checks from overriding the exact distance.
_EPSILON_KM = 1e-7


def _with_point_axes(locations: DataFrame) -> DataFrame:
    return locations.withColumns(dict(zip(AXES, to_cartesian("latitude", "longitude"))))


def _with_neighbour_axes(locations: DataFrame) -> DataFrame:
    return locations.withColumns(dict(zip(NEIGHBOUR_AXES, to_cartesian("lat", "lng"))))


def _filter_by_distance(pairs: DataFrame, max_km: float) -> DataFrame:
    with_distance = pairs.withColumn(
        "distance_km", distance_km("latitude", "longitude", "lat", "lng")
    )
    return with_distance.filter(F.col("distance_km") <= max_km).drop(
        *AXES, *NEIGHBOUR_AXES
    )


def join_within_distance(
    locations: DataFrame,
    neighbours: DataFrame,
    max_km: float,
    pairs_per_salt: int = PAIRS_PER_SALT,
    keep_route: bool = False,
) -> DataFrame:
    """Return all location-neighbour pairs at most ``max_km`` apart. Use when every pair is needed.

    Only ``neighbours`` is replicated to nearby cubes, and a sort-merge join never swaps sides. A location's
    pairs are therefore emitted consecutively in one task, where a per-location aggregation reduces them map-side.
    With ``keep_route`` they share the ``PARTITION_KEYS`` columns, and also grouping by those avoids the shuffle entirely.
    """
    radius = chord_km(max_km) + _EPSILON_KM
    cube_side = 2 * radius + _EPSILON_KM
    points = _with_point_axes(locations).withColumn("_cube", cube_key(AXES, cube_side))
    replicated = _with_neighbour_axes(neighbours).withColumn(
        "_cube", explode_nearby_cubes(NEIGHBOUR_AXES, radius, cube_side)
    )
    pairs = salted_many_to_many_join(
        points,
        replicated,
        "_cube",
        locations.columns,
        pairs_per_salt,
        keep_salt=keep_route,
    )
    return _filter_by_distance(
        (pairs if keep_route else pairs.drop("_cube")).filter(
            euclidean_distance() <= radius
        ),
        max_km,
    )


def find_k_nearest(
    locations: DataFrame,
    neighbours: DataFrame,
    key: Sequence[str],
    k: int,
    max_km: float,
    ties: Sequence[ColumnOrName],
    max_points_per_cube: int = MAX_POINTS_PER_CUBE,
) -> DataFrame:
    """Return each location's ``k`` nearest neighbours within ``max_km``, with their rank as ``place``.

    ``locations`` must be unique by ``key``, and ``neighbours`` must have one row per position.
    Neighbours are ranked by distance in whole metres, with ``ties`` as the tie-breakers.
    """
    radius = chord_km(max_km) + _EPSILON_KM
    candidates = find_nearest_candidates(
        _with_point_axes(locations),
        _with_neighbour_axes(neighbours),
        key,
        k,
        radius,
        _TIE_TOLERANCE_KM,
        crowded=max_points_per_cube,
    )
    metres = F.floor(F.col("distance_km") * 1000 + 0.5)
    return top_n_per_key(
        _filter_by_distance(candidates, max_km), key, [metres, *ties], k
    )


def with_microcluster(locations: DataFrame, max_km: float, *within: str) -> DataFrame:
    """Add the microcluster key ``huddle``: a grid cube in which any two locations are at most ``max_km`` apart."""
    cube_side = _microcluster_side_km(max_km)
    cube_indices = (
        F.floor(value / cube_side).alias(axis)
        for axis, value in zip(AXES, to_cartesian("latitude", "longitude"))
    )
    return locations.withColumn("huddle", F.struct(*within, *cube_indices))


def build_connectivity_edges(
    locations: DataFrame,
    max_km: float,
    within: Sequence[str] = (),
    max_points_per_cube: int = MAX_POINTS_PER_CUBE,
) -> DataFrame:
    """Build edges (``src``, ``dst``) with the same connected components as linking all pairs within ``max_km``.

    Locations have an ``id``, which need not be unique, and are linked only if their ``within`` columns match.
    The edge count scales with locations, not pairs: each microcluster's members link to its smallest id
    (``head``), and two microclusters get one edge if any pair of locations between them is within range.
    Every id is the ``src`` of an edge.
    """
    locations = with_microcluster(
        locations.select("id", "latitude", "longitude", *within), max_km, *within
    )
    microclusters = materialize(_summarize_microclusters(locations))
    memberships = salted_join(
        locations.select("huddle", "id"),
        microclusters.select("huddle", "head"),
        "huddle",
    )

    adjacent = _find_adjacent_microclusters(microclusters, max_km, within)
    sample_columns = (
        f"{side}.sample.{name}"
        for side in ("one", "two")
        for name in ("latitude", "longitude")
    )
    samples_in_range = distance_km(*sample_columns) <= max_km
    adjacent = materialize(
        adjacent.filter(
            samples_in_range | F.col("one.is_spread") | F.col("two.is_spread")
        ).select(
            F.col("one.huddle").alias("huddle"),
            F.col("two.huddle").alias("other_huddle"),
            F.col("one.head").alias("src"),
            F.col("two.head").alias("dst"),
            samples_in_range.alias("is_certain"),
        )
    )
    sample_edges = adjacent.filter("is_certain").select("src", "dst")
    verified_edges = _find_connected_microclusters(
        adjacent.filter(~F.col("is_certain")), locations, max_km, max_points_per_cube
    )
    return (
        memberships.select(F.col("id").alias("src"), F.col("head").alias("dst"))
        .union(sample_edges)
        .union(verified_edges)
    )


def _microcluster_side_km(max_km: float) -> float:
    return (chord_km(max_km) - _EPSILON_KM) / math.sqrt(3)


def _summarize_microclusters(locations: DataFrame) -> DataFrame:
    min_position, max_position = (
        agg_fn(F.struct("latitude", "longitude")) for agg_fn in (F.min, F.max)
    )
    return (
        _with_point_axes(locations)
        .groupBy("huddle")
        .agg(
            F.min("id").alias("head"),
            min_position.alias("sample"),
            (min_position != max_position).alias("is_spread"),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        )
    )


def _find_adjacent_microclusters(
    microclusters: DataFrame, max_km: float, within: Sequence[str]
) -> DataFrame:
    """Return pairs (``one``, ``two``) whose bounding boxes are within range. These are at most two cubes apart."""
    centres = microclusters.select(
        F.struct(*microclusters.columns).alias("summary"),
        *((F.col("huddle")[axis] + 0.5).alias(axis) for axis in AXES),
        *(F.col("huddle")[name].alias(name) for name in within),
    )
    left = centres.select(
        F.col("summary").alias("one"),
        explode_nearby_cubes(AXES, 2, 4, *within).alias("block"),
        *within,
    )
    right = centres.select(
        F.col("summary").alias("two"),
        cube_key(AXES, 4, *within).alias("block"),
        *within,
    )

    def axis_gap(axis: str) -> Column:
        low, high = f"low_{axis}", f"high_{axis}"
        left_box, right_box = F.col("one"), F.col("two")
        return F.greatest(
            left_box[low] - right_box[high], right_box[low] - left_box[high], F.lit(0.0)
        )

    return (
        left.join(right, ["block", *within])
        .filter(F.col("one.head") < F.col("two.head"))
        .filter(
            length([axis_gap(axis) for axis in AXES]) <= chord_km(max_km) + _EPSILON_KM
        )
    )


def _find_connected_microclusters(
    unverified_pairs: DataFrame,
    locations: DataFrame,
    max_km: float,
    max_points_per_cube: int,
) -> DataFrame:
    """Keep the microcluster pairs in which a location in one is within ``max_km`` of a location in the other."""
    positions = materialize(
        locations.select("huddle", "latitude", "longitude").distinct()
    )
    pair_positions = salted_join(positions, unverified_pairs, "huddle")
    query_points = materialize(
        pair_positions.select("src", "dst", "other_huddle", "latitude", "longitude")
    )
    neighbours = positions.select(
        F.col("huddle").alias("other_huddle"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lng"),
    ).join(unverified_pairs.select("other_huddle"), "other_huddle", "left_semi")
    candidates = find_nearest_candidates(
        _with_point_axes(query_points),
        _with_neighbour_axes(neighbours),
        key=query_points.columns,
        count=1,
        reach=chord_km(max_km) + _EPSILON_KM,
        slack=_TIE_TOLERANCE_KM / 10,
        within=["other_huddle"],
        crowded=max_points_per_cube,
    )
    return _filter_by_distance(candidates, max_km).select("src", "dst").distinct()
