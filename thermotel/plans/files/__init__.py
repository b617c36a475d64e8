"""Entry points for the file I/O jobs, with the input tables staged in the formats they expect."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from thermotel.jobs.geojson import export_geojson, read_geojson
from thermotel.jobs.quarantine import quarantine_hotel_lines, quarantine_weather
from thermotel.jobs.resumable import run_resumable
from thermotel.plans.common import build_recorded_geocoding
from thermotel.schemas import READING_COLUMNS
from thermotel.sources.dataset import Dataset
from thermotel.sources.files import Folder
from thermotel.sources.hotel_csv import read_hotels_csv, write_hotel_lines
from thermotel.sources.scratch import create_scratch_folder
from thermotel.sources.weather import (
    get_date_range_partitions,
    read_weather,
    read_weather_period,
    write_weather,
)

HOLIDAY_DATE_RANGE = (dt.date(2023, 12, 25), dt.date(2024, 1, 7))
BACKFILL_DATE_RANGE = (dt.date(2024, 1, 15), dt.date(2024, 2, 14))


def scan_hotels_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw hotel lines as CSV files. Fields that fail to parse are null."""
    return read_hotels_csv(
        spark,
        _stage_hotel_files(
            Dataset(spark, data_dir), create_scratch_folder(spark, "csv")
        ),
    )


def scan_weather_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all weather readings, inferring the schema from the Parquet files."""
    return read_weather(spark, f"{data_dir}/weather.parquet")


def scan_weather_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the two weeks of weather around New Year 2024, scanning only the matching date partitions."""
    weather_path = _stage_weather_partitions(
        Dataset(spark, data_dir), create_scratch_folder(spark, "weather")
    )
    return read_weather_period(spark, weather_path, *HOLIDAY_DATE_RANGE)


def hotel_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid hotel lines into a typed table and return the quarantined lines with rejection reasons."""
    data = Dataset(spark, data_dir)
    scratch = create_scratch_folder(spark, "lines")
    return quarantine_hotel_lines(
        data.hotel_lines, scratch.path_of("hotels"), scratch.path_of("quarantine")
    )


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid readings partitioned by date and return the quarantined rows with rejection reasons."""
    scratch = create_scratch_folder(spark, "readings")
    return quarantine_weather(
        Dataset(spark, data_dir).weather,
        scratch.path_of("weather"),
        scratch.path_of("quarantine"),
    )


def _stage_hotel_files(data: Dataset, scratch: Folder) -> str:
    write_hotel_lines(data.hotel_lines, scratch.path_of("hotels"))
    return scratch.path_of("hotels")


def _stage_weather_partitions(data: Dataset, scratch: Folder) -> str:
    write_weather(data.weather, scratch.path_of("weather"))
    return scratch.path_of("weather")
