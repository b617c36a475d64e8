"""Entry points for spatial temperature interpolation, spatial clustering and map tiles."""

from pyspark.sql import DataFrame, SparkSession

from thermotel.operators import clusters, hotel_reports, interpolation, sketches, tiles
from thermotel.operators.cells import cell_to_geohash
from thermotel.operators.hotel_reports import join_hotels_by_cell
from thermotel.operators.hotels import get_hotel_positions, placed_hotels
from thermotel.operators.weather import daily_means
from thermotel.sources.dataset import Dataset


def hotel_weather_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's daily temperature for its 3x3 cell neighbourhood and for its own cell."""
    data = Dataset(spark, data_dir)
    area_means = interpolation.compute_neighbourhood_means(
        placed_hotels(data.hotels), daily_means(data.weather)
    )
    hotel_weather = join_hotels_by_cell(
        get_hotel_positions(data.hotels), cell_to_geohash(area_means, keep_cell=True)
    )
    return hotel_weather.select(
        "id", "reading_date", "geohash", "cells", "area_c", "own_c"
    )


def hotel_weather_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's daily temperature from its own cell, falling back to progressively coarser cells."""
    data = Dataset(spark, data_dir)
    cell_means = interpolation.compute_fallback_means(
        placed_hotels(data.hotels), data.weather
    )
    return join_hotels_by_cell(get_hotel_positions(data.hotels), cell_means).drop(
        "cell"
    )


def hotel_nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest weather sites within 50 km of each hotel."""
    data = Dataset(spark, data_dir)
    return interpolation.find_nearest_sites(
        get_hotel_positions(data.hotels), data.weather
    )


def hotel_weather_distance_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each hotel's daily temperature from all sites within 20 km, weighting nearer sites more."""
    data = Dataset(spark, data_dir)
    return interpolation.compute_distance_weighted_means(
        get_hotel_positions(data.hotels), data.weather
    )


def hotel_weather_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily temperatures to each hotel's catalog location as of the reading date."""
    data = Dataset(spark, data_dir)
    history = hotel_reports.build_position_history(data.hotels, data.hotel_changes)
    return cell_to_geohash(
        hotel_reports.join_weather_point_in_time(history, daily_means(data.weather))
    )


def weather_spread_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute daily temperatures for hotel cells without readings by propagating values from up to four cells away."""
    data = Dataset(spark, data_dir)
    return cell_to_geohash(
        interpolation.fill_from_neighbours(
            placed_hotels(data.hotels), daily_means(data.weather)
        )
    )


def hotel_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotels into districts by density, regardless of city names and cell boundaries."""
    return clusters.cluster_districts(
        get_hotel_positions(Dataset(spark, data_dir).hotels)
    )


def frost_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's connected frost regions and count the hotels in them."""
    data = Dataset(spark, data_dir)
    return clusters.find_frost_regions(daily_means(data.weather), data.hotels)


def weather_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly temperature map tiles at four zoom levels, each with its bounding box."""
    return tiles.build_temperature_pyramid(Dataset(spark, data_dir).weather)


def adaptive_geohash_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map tiles, subdividing dense areas so that each tile holds at most 50 hotels."""
    return tiles.build_adaptive_tiles(Dataset(spark, data_dir).hotels)


def approx_sites_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting sites in each 2-character geohash, per month and overall."""
    return sketches.estimate_sites_per_area(Dataset(spark, data_dir).weather)


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that account for at least 0.1% of all readings."""
    return cell_to_geohash(
        sketches.find_busiest_cells(Dataset(spark, data_dir).weather)
    )
