"""Every streaming job must produce the same result despite failed runs and out-of-order input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.fakes import SpyGeocoder
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_reference_query,
    parent_dirs,
    open_duckdb,
    rows,
)
from thermotel import schemas
from thermotel.geocoding.lookup import Geocoding
from thermotel.geocoding.service import RecordedService
from thermotel.plans.common import build_recorded_geocoding
from thermotel.sources.dataset import Dataset
from thermotel.streaming import hotels, monitoring, weather
from thermotel.streaming.base import ParquetStreamSource

JOBS = {
    "stream_weather_ingest": lambda data, path: weather.WeatherIngest(data.spark, path),
    "stream_weather_daily": lambda data, path: weather.DailyWeatherStream(
        data.spark, path
    ),
    "stream_latest_temperature": lambda data, path: weather.LatestTemperature(
        data.spark, path
    ),
    "stream_feed_health": lambda data, path: monitoring.FeedHealth(data.spark, path),
    "stream_site_outages": lambda data, path: monitoring.SiteOutages(data.spark, path),
    "stream_hotel_weather": lambda data, path: hotels.HotelWeatherStream(
        data.spark, path, data.hotels, build_recorded_geocoding(data)
    ),
    "stream_hotel_geocode": lambda data, path: hotels.HotelGeocodeStream(
        data.spark, path, build_recorded_geocoding(data)
    ),
    "stream_frost_alerts": lambda data, path: hotels.FrostAlerts(
        data.spark, path, data.hotels
    ),
    "stream_new_listing_weather": lambda data, path: hotels.NewListingWeather(
        data.spark, path
    ),
}


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def get_input_logs(name, data):
    changes = (
        data.hotel_changes,
        "changed_at >= TIMESTAMP_NTZ'2024-01-10' AND change_id <> 12",
    )
    feed = (data.weather_feed, "day(sent_at) IN (9, 11) OR avg_tmpr_c = -1")
    return {
        "stream_hotel_geocode": [changes],
        "stream_new_listing_weather": [changes, feed],
    }.get(name, [feed])


def run_with_mishaps(name, data, folder):
    """Run a job on some of the newest rows first, fail the remaining batch before it commits, then restart."""
    logs = get_input_logs(name, data)
    sources = [
        ParquetStreamSource(data.spark, f"{folder}/inbox-{i}", log_df.schema)
        for i, (log_df, _) in enumerate(logs)
    ]

    def catch_up(job):
        job.catch_up(*(source.stream() for source in sources))
        return job

    for source, (log_df, is_early) in zip(sources, logs):
        source.deliver(log_df.filter(is_early).distinct())
    catch_up(JOBS[name](data, f"{folder}/job"))

    for source, (log_df, is_early) in zip(sources, logs):
        source.deliver(log_df.exceptAll(log_df.filter(is_early).distinct()))
    failing_job = JOBS[name](data, f"{folder}/job")
    original_process = failing_job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise ConnectionError

    failing_job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        catch_up(failing_job)
    return catch_up(JOBS[name](data, f"{folder}/job"))


@pytest.fixture(scope="module")
def finished(data, tmp_path_factory):
    """Run the jobs concurrently, since query planning dominates their runtime."""
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                run_with_mishaps, name, data, tmp_path_factory.mktemp(name)
            )
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_reference_after_out_of_order_input_and_batch_replay(
    finished, data, name
):
    assert_same_rows(
        finished[name].result().result(),
        run_reference_query(open_duckdb(data.folder), name),
    )


def test_rejected_messages_are_quarantined_once(finished):
    quarantined_df = finished["stream_weather_ingest"].result().quarantine.read()
    assert rows(quarantined_df.select("reason")) == [
        ("date",),
        ("date",),
        ("position",),
    ]
    too_late_df = finished["stream_weather_daily"].result().too_late.read()
    assert rows(too_late_df.select("month", "day")) == [(1, 16)] * 4 + [(2, 29)]


def test_late_reading_retracts_frost_alert(spark, data, tmp_path):
    job = hotels.FrostAlerts(spark, str(tmp_path), data.hotels)
    feed_df = data.weather_feed.filter("lat = 45 AND month = 3 AND day <= 2")
    job.process(feed_df.filter("avg_tmpr_c <= 0"), "first")
    assert rows(job.result().select("id", "mean_c", "previous_c")) == [(1, -1.0, 0.0)]
    job.process(feed_df.filter("avg_tmpr_c > 0"), "second")
    assert job.result().isEmpty()


def test_hotels_are_geocoded_once_across_restarts(spark, data, tmp_path):
    geocoder = SpyGeocoder(RecordedService(data.geocoder_responses))
    for _ in range(2):
        hotels.HotelWeatherStream(
            spark, str(tmp_path), data.hotels, Geocoding(geocoder, data.countries)
        )
    assert geocoder.asked and len(geocoder.asked) == len(set(geocoder.asked))


def test_small_batch_does_not_rewrite_older_outage_or_position_files(data, tmp_path):
    outages_job = JOBS["stream_site_outages"](data, str(tmp_path / "outages"))
    outages_job.process(outages_job.prepare(data.weather_feed), "all")
    files_before = list_data_files(tmp_path / "outages")
    outages_job.process(
        outages_job.prepare(data.weather_feed.filter("day(sent_at) = 11")), "one day"
    )
    assert (
        parent_dirs(files_before - list_data_files(tmp_path / "outages"))
        == {"activity/date=20240311"}
        < parent_dirs(files_before)
    )

    geocode_job = JOBS["stream_hotel_geocode"](data, str(tmp_path / "positions"))
    geocode_job.process(data.hotel_changes.filter("change_id % 2 = 0"), "even")
    files_before = set((tmp_path / "positions").rglob("*.parquet"))
    geocode_job.process(data.hotel_changes.filter("change_id % 2 = 1"), "odd")
    assert files_before < set((tmp_path / "positions").rglob("*.parquet"))


def test_running_stream_picks_up_new_files(spark, data, tmp_path):
    source = ParquetStreamSource(
        spark, f"{tmp_path}/inbox", schemas.WEATHER_FEED_SCHEMA
    )
    job = weather.LatestTemperature(spark, f"{tmp_path}/job")
    source.deliver(data.weather_feed.filter("lat > 0"))
    query = job.start(source.stream(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        source.deliver(data.weather_feed.filter("lat <= 0"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(),
        run_reference_query(open_duckdb(data.folder), "stream_latest_temperature"),
    )
