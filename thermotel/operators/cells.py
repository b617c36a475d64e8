"""Assign geohash cells to the rows of any table with coordinates."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.functions.earth import RADIUS_KM
from thermotel.functions.geohash import CELLS, Grid


def with_geohash(
    df: DataFrame,
    lat_col: str = "lat",
    lng_col: str = "lng",
    precision: int = CELLS.precision,
    strict: bool = False,
    into: str = "geohash",
) -> DataFrame:
    """Add a geohash column with a precision of 1 to 12 characters.

    The geohash is null if a coordinate is null, NaN or out of range. With ``strict``, NaN and out-of-range
    coordinates fail the job instead.
    """
    grid = Grid(precision)
    df_with_cell = df.withColumn("_cell", grid.cell(lat_col, lng_col, strict))
    return df_with_cell.withColumn(into, grid.geohash("_cell")).drop("_cell")


def cell_to_geohash(
    df: DataFrame, grid: Grid = CELLS, keep_cell: bool = False
) -> DataFrame:
    """Replace the integer ``cell`` column with a ``geohash`` string, or append the string if ``keep_cell``."""
    if keep_cell:
        return df.withColumn("geohash", grid.geohash("cell"))
    return df.withColumn("cell", grid.geohash("cell")).withColumnRenamed(
        "cell", "geohash"
    )


def filter_by_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the rows whose ``cell`` occurs in ``cells``, without shuffling ``df``.

    The distinct cells are safe to broadcast: there are at most 1,048,576, regardless of data volume.
    """
    return df.join(F.broadcast(cells.select("cell").distinct()), "cell", "left_semi")


def expand_cells_by_distance(cells: DataFrame, max_km: float) -> DataFrame:
    """Return every ``cell`` that may contain a point within ``max_km`` of ``cells``, possibly with duplicates."""
    radius_deg = math.degrees(max_km / RADIUS_KM) + 1e-9
    bounds = CELLS.bounds("cell")
    max_abs_lat = F.greatest(F.abs(bounds["south"]), F.abs(bounds["north"]))
    # Meridians converge, so a fixed distance spans more longitude at higher latitudes, and all of it near a pole.
    longitude_span = F.degrees(
        F.asin(math.sin(math.radians(radius_deg)) / F.cos(F.radians(max_abs_lat)))
    )
    longitude_span = F.when(max_abs_lat + radius_deg < 90, longitude_span).otherwise(
        180.0
    )
    max_row_offset = F.lit(math.ceil(radius_deg / CELLS.height))
    max_col_offset = F.ceil(longitude_span / CELLS.width)
    return (
        cells.select("cell")
        .distinct()
        .withColumn("north", F.explode(F.sequence(-max_row_offset, max_row_offset)))
        .withColumn("east", F.explode(F.sequence(-max_col_offset, max_col_offset)))
        .select(CELLS.shifted("cell", F.col("north"), F.col("east")).alias("cell"))
    )
