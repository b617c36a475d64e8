"""Streaming jobs that produce hotel-level results."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.functions.dates import date_key, date_parts, reading_date
from thermotel.functions.readings import is_usable
from thermotel.geocoding.lookup import Geocoding
from thermotel.operators.cells import cell_to_geohash
from thermotel.operators.hotel_reports import join_hotels_by_cell
from thermotel.operators.hotels import get_hotel_positions, placed_hotels
from thermotel.operators.listing_windows import aggregate_weather_after_listing
from thermotel.operators.series import find_frost_onsets
from thermotel.operators.weather import usable_readings
from thermotel.schemas import DATE_SCHEMA, HOTEL_COLUMNS
from thermotel.sources.partitioned import Partition, PartitionedTable
from thermotel.sources.scratch import materialize
from thermotel.stores.catalog import GeocodedCatalog
from thermotel.stores.daily import DailyStore
from thermotel.stores.deliveries import DeliveryLog
from thermotel.stores.enriched import EnrichedStore
from thermotel.streaming.base import StreamJob


class HotelWeatherStream(StreamJob):
    """Run the enrichment as a stream, overwriting the date partitions in ``result/`` that each batch affects.

    Hotels are geocoded only once per job directory, when the job is first initialized.
    """

    def __init__(
        self, spark: SparkSession, path: str, hotels: DataFrame, geocoding: Geocoding
    ):
        super().__init__(spark, path)
        self.store = EnrichedStore(spark, path, keep_unmatched=False)
        self.store.catalog.load(hotels, geocoding)

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        self.store.add_readings(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.store.result.read()


class HotelGeocodeStream(StreamJob):
    """Maintain the current position of every hotel in the change log, geocoding changes that lack one."""

    def __init__(self, spark: SparkSession, path: str, geocoding: Geocoding):
        super().__init__(spark, path)
        self.geocoding = geocoding
        self.catalog = GeocodedCatalog(spark, self.folder.path_of("hotels"))

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        self.catalog.merge(batch_df, self.geocoding)

    def result(self) -> DataFrame:
        return cell_to_geohash(
            self.catalog.hotels().select(*HOTEL_COLUMNS, "cell", "change_id", "source")
        )


class FrostAlerts(StreamJob):
    """Maintain an alert per hotel and frost onset: a freezing day in its cell after a non-freezing day.

    A day's alerts depend on its own mean and the previous day's. Each batch therefore recomputes the alerts
    for every updated date and the following day, which also retracts alerts that are no longer valid.
    """

    def __init__(self, spark: SparkSession, path: str, hotels: DataFrame):
        super().__init__(spark, path)
        self.positions = materialize(get_hotel_positions(hotels))
        self.messages = DeliveryLog(spark, self.folder.path_of("messages"))
        self.daily = DailyStore(spark, self.folder.path_of("daily"))
        schema = f"id BIGINT, reading_date DATE, geohash STRING, mean_c DOUBLE, previous_c DOUBLE, {DATE_SCHEMA}"
        self.alerts = PartitionedTable(spark, self.folder.path_of("alerts"), schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_usable())

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        updated_dates = {
            dt.date(*day)
            for day in self.daily.add(self.messages.admit(batch_df, batch_id), batch_id)
        }
        if not updated_dates:
            return
        affected_dates = updated_dates | _shift_dates(updated_dates, 1)
        means_df = self.daily.means(
            _to_day_partitions(affected_dates | _shift_dates(updated_dates, -1))
        )
        daily_df = means_df.select(
            "cell",
            reading_date().alias("reading_date"),
            F.col("avgTempC").alias("mean_c"),
        )
        onsets_df = find_frost_onsets(daily_df).filter(
            date_key("reading_date").isin(*map(_to_date_key, affected_dates))
        )
        alerts_df = cell_to_geohash(
            join_hotels_by_cell(self.positions, onsets_df)
        ).withColumns(date_parts("reading_date"))
        self.alerts.replace(alerts_df, _to_day_partitions(affected_dates))

    def result(self) -> DataFrame:
        return self.alerts.read().drop("year", "month", "day")


class NewListingWeather(StreamJob):
    """Join the change log to the weather feed, aggregating each listing's cell temperatures over the next 24 hours.

    Start the job with both streams, change log first. A native stream-stream join would have to drop late rows
    or keep unbounded state for both streams. Instead, each side is written to a date-partitioned log, and each
    batch recomputes the listings for the dates it can affect.
    """

    _WINDOW = dt.timedelta(days=1)
    _LISTINGS = "change_id BIGINT, changed_at TIMESTAMP_NTZ, id BIGINT, cell BIGINT"
    _MESSAGES = (
        "message_id BIGINT, sent_at TIMESTAMP_NTZ, cell BIGINT, avg_tmpr_c DOUBLE"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.listings = DeliveryLog(
            spark,
            self.folder.path_of("listings"),
            self._LISTINGS,
            "change_id",
            "changed_at",
        )
        self.messages = DeliveryLog(
            spark, self.folder.path_of("messages"), self._MESSAGES
        )
        schema = (
            "change_id BIGINT, id BIGINT, geohash STRING, messages BIGINT, mean_c DOUBLE, "
            "first_sent_at TIMESTAMP_NTZ, date INT"
        )
        self.joined = PartitionedTable(
            spark, self.folder.path_of("joined"), schema, ["date"]
        )

    def prepare(self, changes_df: DataFrame, feed_df: DataFrame) -> DataFrame:
        listings_df = placed_hotels(changes_df.filter(~F.col("is_deleted"))).select(
            "change_id", "changed_at", "id", "cell"
        )
        messages_df = usable_readings(feed_df).select(
            "message_id", "sent_at", "cell", "avg_tmpr_c"
        )
        return listings_df.unionByName(messages_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        change_dates = _dates(
            self.listings.record(
                batch_df.filter(F.col("change_id").isNotNull()), batch_id
            )
        )
        sent_dates = _dates(
            self.messages.record(
                batch_df.filter(F.col("message_id").isNotNull()), batch_id
            )
        )
        affected_dates = change_dates | sent_dates | _shift_dates(sent_dates, -1)
        if not affected_dates:
            return
        listings_df = self.listings.read(_to_date_key_partitions(affected_dates))
        messages_df = self.messages.read(
            _to_date_key_partitions(affected_dates | _shift_dates(affected_dates, 1))
        )
        joined_df = cell_to_geohash(
            aggregate_weather_after_listing(listings_df, messages_df, self._WINDOW)
        )
        self.joined.replace(
            joined_df.withColumn("date", date_key("changed_at")),
            _to_date_key_partitions(affected_dates),
        )

    def result(self) -> DataFrame:
        return self.joined.read().drop("date")


def _shift_dates(dates: Collection[dt.date], days: int) -> set[dt.date]:
    ordinals = (date.toordinal() + days for date in dates)
    return {
        dt.date.fromordinal(n) for n in ordinals if 1 <= n <= dt.date.max.toordinal()
    }


def _to_day_partitions(dates: Collection[dt.date]) -> set[Partition]:
    return {(date.year, date.month, date.day) for date in dates}


def _to_date_key(date: dt.date) -> int:
    return date.year * 10_000 + date.month * 100 + date.day


def _to_date_key_partitions(dates: Collection[dt.date]) -> set[Partition]:
    return {(_to_date_key(date),) for date in dates}


def _dates(partitions: Collection[Partition]) -> set[dt.date]:
    return {
        dt.date(key // 10_000, key // 100 % 100, key % 100) for (key,) in partitions
    }
