"""Entry points that run the streaming jobs against recorded logs.

Each log is replayed into a source directory in two batches. Like a scheduled job, the stream starts after
each batch and stops once all available data is processed, so the second run resumes from the checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from thermotel.plans.common import build_recorded_geocoding
from thermotel.sources.dataset import Dataset, split_into_batches
from thermotel.sources.scratch import create_scratch_folder
from thermotel.streaming import hotels, monitoring, weather
from thermotel.streaming.base import ParquetStreamSource, StreamJob

NUM_DELIVERIES = 2


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, geohash and store valid feed messages, and quarantine invalid ones."""
    return _replay(weather.WeatherIngest, Dataset(spark, data_dir).weather_feed)


def stream_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily cell means from the feed. Each day is finalized after one week."""
    return _replay(weather.DailyWeatherStream, Dataset(spark, data_dir).weather_feed)


def stream_latest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest temperature per cell. Late-arriving readings never overwrite newer ones."""
    return _replay(weather.LatestTemperature, Dataset(spark, data_dir).weather_feed)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed metrics: volume, redeliveries, invalid readings and late-arriving readings."""
    return _replay(monitoring.FeedHealth, Dataset(spark, data_dir).weather_feed)


def stream_site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect site outages longer than 36 hours and report when each site recovered."""
    return _replay(monitoring.SiteOutages, Dataset(spark, data_dir).weather_feed)


def stream_hotel_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich geocoded hotels with the feed's daily cell means, updating them as readings arrive."""
    data = Dataset(spark, data_dir)
    job_factory = partial(
        hotels.HotelWeatherStream,
        hotels=data.hotels,
        geocoding=build_recorded_geocoding(data),
    )
    return _replay(job_factory, data.weather_feed)


def stream_hotel_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current coordinates of each hotel in the change log, geocoding changes as they arrive."""
    data = Dataset(spark, data_dir)
    return _replay(
        partial(hotels.HotelGeocodeStream, geocoding=build_recorded_geocoding(data)),
        data.hotel_changes,
    )


def stream_frost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert per hotel and frost onset date, retracting alerts invalidated by late-arriving readings."""
    data = Dataset(spark, data_dir)
    return _replay(partial(hotels.FrostAlerts, hotels=data.hotels), data.weather_feed)


def stream_new_listing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new or updated listing to the temperatures reported in its cell over the next 24 hours."""
    data = Dataset(spark, data_dir)
    return _replay(hotels.NewListingWeather, data.hotel_changes, data.weather_feed)


def _replay(
    job_factory: Callable[[SparkSession, str], StreamJob], *logs: DataFrame
) -> DataFrame:
    spark = logs[0].sparkSession
    scratch = create_scratch_folder(spark, "stream")
    sources = [
        ParquetStreamSource(spark, scratch.path_of(f"inbox-{i}"), log.schema)
        for i, log in enumerate(logs)
    ]
    job = job_factory(spark, scratch.path_of("job"))
    for batches in zip(*(split_into_batches(log, NUM_DELIVERIES) for log in logs)):
        for source, batch_df in zip(sources, batches):
            source.deliver(batch_df)
        job.catch_up(*(source.stream() for source in sources))
    return job.result()
