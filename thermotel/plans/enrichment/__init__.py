"""Entry points for the hotel weather enrichment pipeline, with each step exposed for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.operators import hotels, weather
from thermotel.operators.cells import cell_to_geohash, with_geohash
from thermotel.plans.common import load_geocoded_hotels, build_recorded_geocoding
from thermotel.schemas import DATE_PARTS, HOTEL_COLUMNS
from thermotel.sources.dataset import Dataset


def hotels_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotels that already have both coordinates, with their geohash."""
    return cell_to_geohash(hotels.get_located_hotels(Dataset(spark, data_dir).hotels))


def hotels_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode and geohash hotels with a missing coordinate. Failed lookups are kept with null values."""
    data = Dataset(spark, data_dir)
    return cell_to_geohash(
        hotels.repair_hotels(data.hotels, build_recorded_geocoding(data))
    )


def hotels_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hotel table with coordinates and a geohash to use as the join key."""
    return cell_to_geohash(load_geocoded_hotels(Dataset(spark, data_dir)))


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the raw Fahrenheit and Celsius readings by geohash cell and day."""
    return cell_to_geohash(
        weather.compute_daily_weather(Dataset(spark, data_dir).weather)
    )


def geohash_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's geohash at precisions 4, 7 and 12."""
    points = Dataset(spark, data_dir).weather.select("lat", "lng", *DATE_PARTS)
    geohashed = with_geohash(points, precision=12, into="geohash_12")
    prefixes = (
        F.substring("geohash_12", 1, length).alias(name)
        for name, length in (("geohash", 4), ("geohash_7", 7))
    )
    return geohashed.select(*points.columns, *prefixes, "geohash_12")


def filter_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotel rows that have both coordinates and do not need geocoding."""
    return Dataset(spark, data_dir).hotels.filter(hotels.has_coordinates())


def filter_needs_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotel rows that need geocoding: those with an id and a missing coordinate."""
    return Dataset(spark, data_dir).hotels.filter(hotels.needs_geocoding())


def overwrite_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geocoded hotel's original and replacement coordinates for auditing."""
    data = Dataset(spark, data_dir)
    geocoded = build_recorded_geocoding(data).locate(
        data.hotels.filter(hotels.needs_geocoding())
    )
    original_coords = {
        "given_latitude": F.col("latitude"),
        "given_longitude": F.col("longitude"),
    }
    repaired = hotels.overwrite_coordinates(geocoded.withColumns(original_coords))
    return repaired.select(
        "id", "address_query", "outcome", *original_coords, "latitude", "longitude"
    )


def union_hotel_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the located and repaired hotels, tagging each row with its source ``branch``."""
    data = Dataset(spark, data_dir)
    located = hotels.get_located_hotels(data.hotels).withColumn(
        "branch", F.lit("located")
    )
    repaired = hotels.repair_hotels(
        data.hotels, build_recorded_geocoding(data)
    ).withColumn("branch", F.lit("repaired"))
    return cell_to_geohash(hotels.union_hotels(located, repaired))


def drop_helper_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the geocoded catalog's seven original columns, dropping the query, result and cell helpers."""
    return load_geocoded_hotels(Dataset(spark, data_dir)).select(*HOTEL_COLUMNS)


def avg_by_day_and_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means grouped by a precomputed geohash column, at the finer precision of 5."""
    readings = with_geohash(Dataset(spark, data_dir).weather, precision=5)
    return weather.average_by_day(readings, place="geohash")
