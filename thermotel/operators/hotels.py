"""Assign hotels a position and a geohash cell, keeping existing coordinates and geocoding missing ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.earth import is_valid_position
from thermotel.functions.geohash import CELLS, Grid
from thermotel.geocoding.lookup import Geocoding


def has_coordinates() -> Column:
    """Check that both coordinates are non-null. NaN and out-of-range values count as present."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def needs_geocoding() -> Column:
    """Check for a missing coordinate. Rows without an id, such as CSV headers, are excluded to avoid wasted lookups."""
    return F.col("id").isNotNull() & ~has_coordinates()


def with_cell(hotels: DataFrame, grid: Grid = CELLS) -> DataFrame:
    return hotels.withColumn("cell", grid.cell("latitude", "longitude"))


def get_located_hotels(hotels: DataFrame, grid: Grid = CELLS) -> DataFrame:
    """Return the hotels that already have both coordinates, including those with a null id, and add ``cell``."""
    return with_cell(hotels.filter(has_coordinates()), grid)


def overwrite_coordinates(geocoded: DataFrame) -> DataFrame:
    """Overwrite both coordinates with the geocoding result, even on failure, since one coordinate alone is unusable."""
    return geocoded.withColumns({"latitude": F.col("lat"), "longitude": F.col("lng")})


def repair_hotels(
    hotels: DataFrame, geocoding: Geocoding, grid: Grid = CELLS
) -> DataFrame:
    """Geocode the hotels that need it and add ``cell``. Failed lookups are kept with null coordinates."""
    geocoded = geocoding.locate(hotels.filter(needs_geocoding()))
    return with_cell(overwrite_coordinates(geocoded).select(*hotels.columns), grid)


def union_hotels(located: DataFrame, repaired: DataFrame) -> DataFrame:
    """Union the located and repaired hotels, with coordinates as doubles. Duplicates are kept."""
    double_coordinates = {
        name: F.col(name).cast("double") for name in ("latitude", "longitude")
    }
    return located.withColumns(double_coordinates).unionByName(repaired)


def prepare_hotels(
    hotels: DataFrame, geocoding: Geocoding, grid: Grid = CELLS
) -> DataFrame:
    """Return hotels with their original or geocoded position and ``cell``, dropping rows with neither id nor position."""
    return union_hotels(
        get_located_hotels(hotels, grid), repair_hotels(hotels, geocoding, grid)
    )


def placed_hotels(hotels: DataFrame) -> DataFrame:
    """Return the rows with valid coordinates and add ``cell``, without geocoding."""
    return with_cell(hotels.filter(is_valid_position("latitude", "longitude")))


def get_hotel_positions(hotels: DataFrame) -> DataFrame:
    """Deduplicate to one ``latitude``, ``longitude`` and ``cell`` per id, keeping the smallest valid position."""
    min_positions = (
        placed_hotels(hotels)
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct("latitude", "longitude", "cell")).alias("position"))
    )
    return min_positions.select("id", "position.*")
