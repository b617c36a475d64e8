"""Cluster cells into climate zones by the mean, minimum and maximum of their daily temperatures."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import round_for_comparison
from thermotel.functions.geohash import CELLS
from thermotel.operators.ordering import with_prefix_sums
from thermotel.operators.series import compute_climate_profiles
from thermotel.sources.scratch import materialize

_PROFILE_COLUMNS = ("mean_c", "min_c", "max_c")
Centroids = Mapping[int, tuple[float, ...]]


def cluster_climate_zones(
    daily: DataFrame, num_zones: int = 8, tolerance: float = 0.02
) -> DataFrame:
    """Return each cell's profile and ``zone``, numbered from the coldest, using at most ``num_zones`` zones.

    Runs k-means initialized from equal-sized bins of the cells sorted by mean temperature. Unlike Spark ML's
    random initialization, this makes the result deterministic and never worse than the initial bins.
    Iteration stops once the fraction of cells that would be reassigned is at most ``tolerance``. Each iteration
    is a single aggregation that collects only one row per zone to the driver.
    """
    profiles = materialize(compute_climate_profiles(daily))
    num_cells = profiles.count()
    if not num_cells:
        return profiles.withColumn("zone", F.lit(None).cast("int"))

    sort_keys = [round_for_comparison("mean_c"), CELLS.geohash("cell")]
    ranked = with_prefix_sums(
        profiles,
        [],
        sort_keys,
        F.floor(round_for_comparison("mean_c") * 4),
        {"rank": F.lit(1)},
    )
    prev_centroids, _ = _update_centroids(
        ranked, _initial_zone(num_cells, num_zones), F.lit(None)
    )
    # Invariant: cells are assigned to the nearest of ``prev_centroids``, and ``centroids`` are those zones' means.
    centroids, _ = _update_centroids(profiles, _nearest(prev_centroids), F.lit(None))
    while True:
        next_centroids, num_reassigned = _update_centroids(
            profiles, _nearest(centroids), _nearest(prev_centroids)
        )
        if num_reassigned <= tolerance * num_cells:
            break
        prev_centroids = centroids
        centroids = next_centroids

    coldest_first = sorted(centroids, key=centroids.get)
    return profiles.withColumn(
        "zone",
        F.array_position(F.lit(coldest_first), _nearest(prev_centroids)).cast("int"),
    )


def _initial_zone(num_cells: int, num_zones: int) -> Column:
    """Split ``rank`` into equal-sized bins, distributing the remainder over the first bins."""
    bin_size, remainder = divmod(num_cells, num_zones)
    rank = F.col("rank")
    cells_in_larger_bins = remainder * (bin_size + 1)
    smaller_bin_index = remainder + F.floor(
        (rank - cells_in_larger_bins) / max(bin_size, 1)
    )
    return (
        F.when(rank < cells_in_larger_bins, F.floor(rank / (bin_size + 1)))
        .otherwise(smaller_bin_index)
        .cast("int")
    )


def _nearest(centroids: Centroids) -> Column:
    def squared_distance_sql(centroid: tuple[float, ...]) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_PROFILE_COLUMNS, centroid)
        )

    candidates_sql = ", ".join(
        f"({squared_distance_sql(centroid)} AS distance, {zone} AS zone)"
        for zone, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({candidates_sql})).zone")


def _update_centroids(
    profiles: DataFrame, zone: Column, prev_zone: Column
) -> tuple[Centroids, int]:
    """Return each zone's centroid and the number of cells that changed zone."""
    mean_exprs = (F.round(F.avg(name), 9) for name in _PROFILE_COLUMNS)
    rows = (
        profiles.withColumns({"zone": zone, "former_zone": prev_zone})
        .groupBy("zone")
        .agg(F.count_if(F.col("zone") != F.col("former_zone")), *mean_exprs)
        .collect()
    )
    return {zone: tuple(centroid) for zone, _, *centroid in sorted(rows)}, sum(
        row[1] for row in rows
    )
