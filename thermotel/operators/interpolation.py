"""Spatial interpolation of temperatures for hotels near a cell boundary or in a cell without a weather site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.geohash import CELLS, Grid
from thermotel.operators.cells import expand_cells_by_distance, filter_by_cells
from thermotel.operators.proximity import (
    PARTITION_KEYS,
    find_k_nearest,
    join_within_distance,
)
from thermotel.operators.skew import salted_join
from thermotel.operators.weather import (
    assign_reading_cells,
    aggregate_site_days,
    usable_readings,
)
from thermotel.sources.scratch import materialize

_CELL_DAY_KEYS = ["cell", "reading_date"]
# Each tile is 32 x 32 cells. A four-ring halo adds about 50% more cells.
_FILL_TILE_GRID = Grid(2)


def compute_neighbourhood_means(cells: DataFrame, daily: DataFrame) -> DataFrame:
    """Return, per cell and date, the average daily mean over its 3 x 3 neighbourhood and the cell's own daily mean."""
    neighbourhoods = (
        cells.select("cell")
        .distinct()
        .withColumn("member", F.explode(CELLS.around("cell")))
    )
    return (
        neighbourhoods.join(daily.withColumnRenamed("cell", "member"), "member")
        .groupBy(*_CELL_DAY_KEYS)
        .agg(
            F.count("*").cast("int").alias("cells"),
            F.avg("mean_c").alias("area_c"),
            F.max(F.when(F.col("member") == F.col("cell"), F.col("mean_c"))).alias(
                "own_c"
            ),
        )
    )


def compute_fallback_means(
    cells: DataFrame, weather: DataFrame, min_precision: int = 2
) -> DataFrame:
    """Return, per cell and date, the mean of all readings under the longest geohash ``prefix`` that has readings."""
    precisions = range(min_precision, CELLS.precision + 1)
    exploded_parents = F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(n).alias("length"),
                    CELLS.parent("cell", Grid(n)).alias("tile"),
                )
                for n in precisions
            )
        )
    )
    tile_totals = (
        usable_readings(weather)
        .groupBy(*_CELL_DAY_KEYS)
        .agg(F.count("*").alias("readings"), F.sum("avg_tmpr_c").alias("sum_c"))
        .select(exploded_parents, "reading_date", "readings", "sum_c")
        .groupBy("length", "tile", "reading_date")
        .agg(F.sum("readings").alias("readings"), F.sum("sum_c").alias("sum_c"))
    )
    longest_matches = (
        cells.select("cell")
        .distinct()
        .select("cell", exploded_parents)
        .join(tile_totals, ["length", "tile"])
        .groupBy(*_CELL_DAY_KEYS)
        .agg(
            F.max("length").alias("length"),
            *(F.max_by(name, "length").alias(name) for name in ("readings", "sum_c"))
        )
    )
    prefix = F.left(CELLS.geohash("cell"), F.col("length"))
    mean = F.col("sum_c") / F.col("readings")
    return longest_matches.select(
        *_CELL_DAY_KEYS, prefix.alias("prefix"), "readings", mean.alias("mean_c")
    )


def fill_from_neighbours(
    cells: DataFrame, daily: DataFrame, max_rings: int = 4
) -> DataFrame:
    """Impute missing daily means for the given cells by iteratively propagating values from surrounding cells.

    In each iteration (``ring``), a cell without a value takes the mean of its neighbours that have one. Only the
    latest ring propagates its values, and only to cells from which a requested cell is still reachable.
    Means within range of a tile's requested cells are replicated to that tile. This makes tiles and dates
    independent, so all iterations share one shuffle and even a single date is distributed across many tasks.
    """
    # Small enough to broadcast: at most one row per cell of each tile and its halo, or 1.7 million for four rings.
    grid_distances = F.broadcast(_compute_grid_distances(cells, max_rings))
    ring, value = F.col("ring"), F.col("mean_c")
    filled = (
        daily.join(grid_distances.drop("steps"), "cell")
        .withColumn("ring", F.lit(0))
        .repartition("tile", "reading_date")
    )
    for current_ring in range(1, max_rings + 1):
        target_cells = F.when(ring == current_ring - 1, CELLS.around("cell")).otherwise(
            F.array("cell")
        )
        is_source_cell = F.col("cell") == F.col("source")
        filled = (
            filled.withColumn("source", F.col("cell"))
            .withColumn("cell", F.explode(target_cells))
            .join(grid_distances, ["tile", "cell"])
            .filter(F.col("steps") <= max_rings - current_ring)
            .groupBy("tile", *_CELL_DAY_KEYS)
            .agg(
                F.coalesce(
                    F.max(F.when(is_source_cell, ring)), F.lit(current_ring)
                ).alias("ring"),
                F.coalesce(F.max(F.when(is_source_cell, value)), F.avg(value)).alias(
                    "mean_c"
                ),
            )
        )
    return filled.filter(ring > 0).drop("tile")


def _compute_grid_distances(cells: DataFrame, max_steps: int) -> DataFrame:
    """Return, per ``tile``, the cells within ``max_steps`` of its input cells and their minimum distance in ``steps``."""
    offsets = F.explode(F.sequence(F.lit(-max_steps), F.lit(max_steps)))
    return (
        cells.select("cell")
        .distinct()
        .withColumn("tile", CELLS.parent("cell", _FILL_TILE_GRID))
        .withColumn("north", offsets)
        .withColumn("east", offsets)
        .groupBy(
            "tile", CELLS.shifted("cell", F.col("north"), F.col("east")).alias("cell")
        )
        .agg(F.min(F.greatest(F.abs("north"), F.abs("east"))).alias("steps"))
    )


def _filter_nearby_readings(
    positions: DataFrame, weather: DataFrame, max_km: float
) -> DataFrame:
    """Filter out, during the scan, readings in cells that are not within ``max_km`` of any hotel."""
    return filter_by_cells(
        assign_reading_cells(weather), expand_cells_by_distance(positions, max_km)
    )


def find_nearest_sites(
    positions: DataFrame, weather: DataFrame, k: int = 3, max_km: float = 50
) -> DataFrame:
    """Return each hotel's ``k`` nearest weather sites within ``max_km``, with rank (``place``) and ``distance_km``."""
    sites = materialize(
        _filter_nearby_readings(positions, weather, max_km)
        .select("lat", "lng")
        .distinct()
    )
    nearest = find_k_nearest(
        positions.select("id", "latitude", "longitude"),
        sites,
        ["id"],
        k,
        max_km,
        ties=["lat", "lng"],
    )
    return nearest.select("id", "place", "lat", "lng", "distance_km")


def compute_distance_weighted_means(
    positions: DataFrame, weather: DataFrame, max_km: float = 20
) -> DataFrame:
    """Return each hotel's daily mean over the sites within ``max_km``, weighted by 1 / max(distance_km, 1)^2."""
    site_days = aggregate_site_days(_filter_nearby_readings(positions, weather, max_km))
    # Collect each site's values by month so that the join and distance calculation run per month, not per day.
    site_months = site_days.groupBy(
        "lat", "lng", F.trunc("reading_date", "month").alias("month")
    ).agg(F.collect_list(F.struct("reading_date", "site_c")).alias("values"))
    # Each row is replicated to several cubes, and two primitive arrays are smaller than an array of structs.
    site_months = site_months.select(
        "lat", "lng", "values.reading_date", "values.site_c"
    )
    position_keys = ["latitude", "longitude"]
    hotels = materialize(positions.select("id", *position_keys))
    # Deduplicate positions: co-located hotels, such as those geocoded to a city centre, share the same means.
    pairs = join_within_distance(
        hotels.select(*position_keys).distinct(),
        materialize(site_months),
        max_km,
        keep_route=True,
    )
    weight, value = F.col("weight"), F.col("site_c")
    means = (
        pairs.withColumn("weight", F.pow(F.greatest("distance_km", F.lit(1.0)), -2))
        .select(
            *PARTITION_KEYS,
            *position_keys,
            "weight",
            F.inline(F.arrays_zip("reading_date", "site_c"))
        )
        .groupBy(*PARTITION_KEYS, *position_keys, "reading_date")
        .agg(
            F.count("*").alias("sites"),
            _clamp_mean(F.sum(weight * value) / F.sum(weight), value).alias(
                "weighted_c"
            ),
        )
    )
    # Aggregate within the distance join's partitions, then join the means back to the hotels as monthly arrays.
    daily_means = F.collect_list(F.struct("reading_date", "sites", "weighted_c")).alias(
        "days"
    )
    position_months = (
        means.groupBy(*PARTITION_KEYS, *position_keys, F.trunc("reading_date", "month"))
        .agg(daily_means)
        .select(*position_keys, "days")
    )
    return salted_join(hotels, position_months, position_keys).select(
        "id", F.inline("days")
    )


def _clamp_mean(mean: Column, value: Column) -> Column:
    """Clamp a mean to the range of its input values to guard against floating-point rounding error."""
    return F.greatest(F.min(value), F.least(F.max(value), mean))
