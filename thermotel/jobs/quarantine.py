"""Validate input before use: load the valid rows and quarantine the rest with a ``reason``.

Each job evaluates its rules in two scans instead of caching the input, and fails if an output path exists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.functions.readings import rejection_reason
from thermotel.operators.hotel_quality import validate_hotel_lines
from thermotel.sources.files import require_paths_absent
from thermotel.sources.weather import write_weather


def quarantine_hotel_lines(
    lines: DataFrame, hotels_path: str, quarantine_path: str
) -> DataFrame:
    """Write the valid ``raw_line`` values as a typed hotel table; return the rejected lines read from quarantine."""
    require_paths_absent(lines.sparkSession, hotels_path, quarantine_path)
    validated = validate_hotel_lines(lines)
    validated.filter(F.col("reason").isNull()).select("hotel.*").write.parquet(
        hotels_path
    )
    return _write_quarantine(validated.drop("hotel"), quarantine_path)


def quarantine_weather(
    weather: DataFrame, weather_path: str, quarantine_path: str
) -> DataFrame:
    """Write the valid readings partitioned by date; return the rejected readings read from quarantine."""
    require_paths_absent(weather.sparkSession, weather_path, quarantine_path)
    validated = weather.withColumn("reason", rejection_reason())
    write_weather(
        validated.filter(F.col("reason").isNull()).drop("reason"), weather_path
    )
    return _write_quarantine(validated, quarantine_path)


def _write_quarantine(validated: DataFrame, path: str) -> DataFrame:
    validated.filter(F.col("reason").isNotNull()).write.parquet(path)
    return validated.sparkSession.read.schema(validated.schema).parquet(path)
