"""Temperature time series queries for cells, hotels, cities and countries."""

from pyspark.sql import DataFrame, SparkSession

from thermotel.functions.geohash import CELLS
from thermotel.operators import hotel_reports, series, sketches
from thermotel.operators.cells import filter_by_cells, cell_to_geohash
from thermotel.operators.hotel_reports import (
    get_distinct_hotel_cells,
    join_hotels_by_cell,
)
from thermotel.operators.hotels import get_hotel_positions, placed_hotels
from thermotel.operators.weather import daily_means
from thermotel.plans.common import load_geocoded_hotels
from thermotel.sources.dataset import Dataset


def hotel_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's monthly mean, min, max, frost days and hot days, including geocoded hotels."""
    data = Dataset(spark, data_dir)
    per_cell = series.compute_monthly_climate(daily_means(data.weather))
    return cell_to_geohash(
        join_hotels_by_cell(
            get_distinct_hotel_cells(load_geocoded_hotels(data)), per_cell
        )
    )


def place_temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly temperatures at hotel locations to city, country and global level."""
    data = Dataset(spark, data_dir)
    return hotel_reports.rollup_by_place(
        load_geocoded_hotels(data), daily_means(data.weather)
    )


def hotels_top_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hotels per country and month with the widest range between their warmest and coldest day."""
    data = Dataset(spark, data_dir)
    return hotel_reports.rank_temperature_ranges(
        data.hotels, _compute_hotel_cell_daily_means(data)
    )


def hotel_rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's daily temperature with its trailing seven-day mean and day-over-day change."""
    data = Dataset(spark, data_dir)
    return join_hotels_by_cell(
        get_hotel_positions(data.hotels),
        series.with_rolling_weekly_mean(_compute_hotel_cell_daily_means(data)),
    ).drop("cell")


def hotel_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's weekly and cumulative heating and cooling degree days, for energy planning."""
    data = Dataset(spark, data_dir)
    return join_hotels_by_cell(
        get_hotel_positions(data.hotels),
        series.compute_degree_days(_compute_hotel_cell_daily_means(data)),
    ).drop("cell")


def hotel_temperature_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's frost spells and heat waves: three or more consecutive days below 0 or above 30 °C."""
    data = Dataset(spark, data_dir)
    return join_hotels_by_cell(
        get_hotel_positions(data.hotels),
        series.find_temperature_spells(_compute_hotel_cell_daily_means(data)),
    ).drop("cell")


def weather_daily_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's daily means, with gaps of up to seven days filled by linear interpolation."""
    return cell_to_geohash(
        series.fill_gaps(daily_means(Dataset(spark, data_dir).weather))
    )


def weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a cell was unusually warm or cold compared with its previous four weeks."""
    return cell_to_geohash(
        series.detect_anomalies(daily_means(Dataset(spark, data_dir).weather))
    )


def cell_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's linear temperature trend in degrees per day."""
    return cell_to_geohash(
        series.fit_linear_trends(daily_means(Dataset(spark, data_dir).weather))
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per 3-character geohash and month."""
    return sketches.estimate_temperature_quantiles(Dataset(spark, data_dir).weather)


def approx_similar_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cell with hotels, suggest five others with similar temperatures as alternative destinations."""
    similar = sketches.find_similar_climates(
        _compute_hotel_cell_daily_means(Dataset(spark, data_dir))
    )
    return cell_to_geohash(
        similar.select(
            "cell",
            "place",
            CELLS.geohash("other_cell").alias("other_geohash"),
            "distance_c",
        )
    )


def _compute_hotel_cell_daily_means(data: Dataset) -> DataFrame:
    """Compute daily means for cells with hotels. Spark pushes the filter down to the readings, before the first shuffle."""
    return filter_by_cells(daily_means(data.weather), placed_hotels(data.hotels))
