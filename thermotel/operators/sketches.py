"""Summaries whose memory use and shuffle size don't grow with the number of readings or sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.functions.dates import reading_date, year_and_month
from thermotel.functions.earth import is_valid_position
from thermotel.functions.geohash import Grid
from thermotel.functions.readings import has_valid_position_and_date, is_usable
from thermotel.operators.neighbours import (
    AXES,
    NEIGHBOUR_AXES,
    cube_key,
    find_nearest_candidates,
    euclidean_distance,
)
from thermotel.operators.ordering import top_n_per_key
from thermotel.operators.series import compute_climate_profiles
from thermotel.operators.weather import assign_reading_cells
from thermotel.sources.scratch import materialize

# 2 ** 14 registers: 8 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14
# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}

_PROFILE_COLUMNS = ("mean_c", "min_c", "max_c")
# Upper bound on the distance between two profiles of plausible temperatures.
_PROFILE_SEARCH_RADIUS_C = 260
# Profiles in a cube with this side length are at most 0.035 apart and are treated as interchangeable.
_PROFILE_RESOLUTION_C = 0.02


def estimate_sites_per_area(weather: DataFrame, grid: Grid = Grid(2)) -> DataFrame:
    """Count ``readings`` exactly and estimate distinct ``sites`` per area, monthly and overall (null month)."""
    monthly = (
        weather.filter(has_valid_position_and_date())
        .groupBy(grid.cell("lat", "lng").alias("area"), *year_and_month(reading_date()))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64("lat", "lng"), _SKETCH_BITS).alias("sketch"),
        )
    )
    keys = ["area", "year", "month"]
    return (
        monthly.groupingSets([keys, ["area"]], *keys)
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites"),
        )
        .withColumn("area", grid.geohash("area"))
    )


def estimate_temperature_quantiles(
    weather: DataFrame, grid: Grid = Grid(3)
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles (°C) of the usable readings per area and month."""
    estimates = F.percentile_approx(
        "avg_tmpr_c", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        weather.filter(is_usable())
        .groupBy(grid.cell("lat", "lng").alias("area"), *year_and_month(reading_date()))
        .agg(
            F.count("*").alias("readings"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
        .withColumn("area", grid.geohash("area"))
    )


def find_busiest_cells(weather: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Find the cells with at least ``1 / share_denominator`` of the ``total`` readings that have a valid position.

    One counter for every cell on the globe takes a fixed few megabytes per task. So unlike a heavy-hitter
    search over an unbounded key space, this returns exact counts in bounded memory.
    """
    counts = assign_reading_cells(
        weather.filter(is_valid_position("lat", "lng"))
    ).groupBy("cell")
    counts = materialize(counts.agg(F.count("*").alias("readings")))
    total = counts.select(F.sum("readings")).scalar()
    return counts.withColumn("total", total).filter(
        F.col("readings") * share_denominator >= F.col("total")
    )


def find_similar_climates(daily: DataFrame, k: int = 5) -> DataFrame:
    """Find each cell's ``k`` approximate nearest neighbours by climate profile, with their rank as ``place``.

    Each result is at most 0.035 °C farther than the true neighbour of that rank: among cells with
    near-identical profiles, only enough to fill every rank are kept as candidates.
    """
    profiles = materialize(compute_climate_profiles(daily))
    points = profiles.select(
        "cell", *(F.col(name).alias(axis) for name, axis in zip(_PROFILE_COLUMNS, AXES))
    )
    neighbours = points.toDF("other_cell", *NEIGHBOUR_AXES).withColumn(
        "twins", cube_key(NEIGHBOUR_AXES, _PROFILE_RESOLUTION_C)
    )
    neighbours = top_n_per_key(neighbours, ["twins"], ["other_cell"], k + 1).drop(
        "twins", "place"
    )
    candidates = (
        find_nearest_candidates(
            points,
            neighbours,
            ["cell"],
            k + 1,
            _PROFILE_SEARCH_RADIUS_C,
            slack=_PROFILE_RESOLUTION_C / 2,
        )
        .filter(F.col("cell") != F.col("other_cell"))
        .withColumn("distance_c", euclidean_distance())
    )
    ranked = top_n_per_key(candidates, ["cell"], ["distance_c", "other_cell"], k)
    return ranked.select("cell", "place", "other_cell", "distance_c")
