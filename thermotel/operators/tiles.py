"""Map tiles. A tile is a geohash of any length, and its children are the 32 geohashes one character longer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotel.functions.dates import year_and_month
from thermotel.functions.geohash import CELLS, Grid
from thermotel.operators.cells import with_geohash
from thermotel.operators.hotels import placed_hotels
from thermotel.operators.weather import usable_readings


def build_temperature_pyramid(weather: DataFrame) -> DataFrame:
    """Compute the monthly count, mean, min and max of usable readings for tiles of 1 to 4 characters, with bounds."""
    per_cell = usable_readings(weather).groupBy("cell", *year_and_month("reading_date"))
    per_cell = per_cell.agg(
        F.count("*").alias("readings"),
        F.sum("avg_tmpr_c").alias("sum_c"),
        F.min("avg_tmpr_c").alias("min_c"),
        F.max("avg_tmpr_c").alias("max_c"),
    ).withColumn("geohash", CELLS.geohash("cell"))

    edges = ("south", "west", "north", "east")
    tiles = []
    for length in range(1, CELLS.precision + 1):
        bounds = Grid(length).bounds(CELLS.parent("cell", Grid(length)))
        tiles.append(
            F.struct(
                F.substring("geohash", 1, length).alias("tile"),
                *(bounds[e].alias(e) for e in edges),
            )
        )
    return (
        per_cell.select("*", F.inline(F.array(*tiles)))
        .groupBy("tile", "year", "month")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("sum_c") / F.sum("readings")).alias("mean_c"),
            F.min("min_c").alias("min_c"),
            F.max("max_c").alias("max_c"),
            *(F.min(edge).alias(edge) for edge in edges),
        )
    )


def build_adaptive_tiles(
    hotels: DataFrame, capacity: int = 50, max_length: int = 9
) -> DataFrame:
    """Return the coarsest tiles with at most ``capacity`` hotel rows. Only tiles at ``max_length`` may exceed it.

    A child's count never exceeds its parent's, so no iteration is needed: a tile is a leaf if it is within
    capacity and its parent is not, and the parent's count is the sum over at most 32 siblings.
    """
    tile = F.col("tile")
    row_count = F.col("hotel_rows")
    length = F.length(tile)
    geohashed = with_geohash(placed_hotels(hotels), "latitude", "longitude", max_length)
    counts = (
        geohashed.select(
            "geohash",
            F.explode(F.sequence(F.lit(1), F.lit(max_length))).alias("length"),
        )
        .groupBy(F.left("geohash", "length").alias("tile"))
        .agg(F.count("*").alias("hotel_rows"))
    )
    return (
        counts.withColumn(
            "parent_rows",
            F.sum(row_count).over(Window.partitionBy(F.left(tile, length - 1))),
        )
        .filter((row_count <= capacity) | (length == max_length))
        .filter((F.col("parent_rows") > capacity) | (length == 1))
        .drop("parent_rows")
    )
