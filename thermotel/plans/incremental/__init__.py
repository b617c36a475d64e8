"""Incremental loads that initialize a store from the base tables, apply the logs and read back the result."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from thermotel.geocoding.cache import CachedGeocoder
from thermotel.jobs import compaction
from thermotel.jobs.nightly import CHANGES, FEED, NightlyLoad
from thermotel.operators.cells import cell_to_geohash
from thermotel.operators.hotels import needs_geocoding
from thermotel.plans.common import build_recorded_geocoding
from thermotel.schemas import READING_COLUMNS
from thermotel.sources.dataset import Dataset, split_into_batches
from thermotel.sources.scratch import materialize, create_scratch_folder
from thermotel.sources.weather import read_weather, write_weather
from thermotel.stores.catalog import Catalog
from thermotel.stores.daily import DailyStore
from thermotel.stores.deliveries import DeliveryLog
from thermotel.stores.enriched import EnrichedStore, PartitionLimitReached
from thermotel.stores.readings import ReadingStore

NUM_CHANGE_BATCHES = 2


def hotel_weather_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the enriched table with new and late-arriving readings, rewriting only the affected dates."""
    data = Dataset(spark, data_dir)
    store = _build_enriched_store(data)
    store.add_readings(data.weather_feed, batch="feed")
    return store.result.read()


def hotel_weather_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply hotel inserts, location updates and deletes to the enriched table, recomputing only changed hotels."""
    data = Dataset(spark, data_dir)
    store = _build_enriched_store(data)
    store.apply_hotel_changes(data.hotel_changes, build_recorded_geocoding(data))
    return store.result.read()


def hotel_weather_nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two nightly loads of hotel changes and readings, recovering from one update interrupted halfway."""
    data = Dataset(spark, data_dir)
    scratch = create_scratch_folder(spark, "nightly")
    nightly = NightlyLoad(
        spark,
        scratch.path_of("store"),
        scratch.path_of("inbox"),
        build_recorded_geocoding(data),
    )
    nightly.store.load(data.hotels, nightly.geocoding, data.weather)
    for table, log_df in ((CHANGES, data.hotel_changes), (FEED, data.weather_feed)):
        for night, batch_df in enumerate(split_into_batches(log_df, 2)):
            batch_df.write.parquet(nightly.inbox.path_of(f"{table}/night-{night}"))

    first_changes, first_readings, second_changes, _ = nightly.pending()
    nightly.apply(first_changes)
    with suppress(PartitionLimitReached):
        nightly.apply(first_readings, share=0.5)
    nightly.apply(second_changes)
    nightly.run()
    return nightly.store.result.read()


def hotel_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the hotel catalog batch by batch, in arrival order."""
    data = Dataset(spark, data_dir)
    catalog = Catalog(spark, create_scratch_folder(spark, "catalog").path_of("hotels"))
    catalog.load(data.hotels)
    for changes in split_into_batches(data.hotel_changes, NUM_CHANGE_BATCHES):
        catalog.merge(changes)
    return catalog.hotels()


def weather_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed in daily batches, compact the store in two runs and report row and file counts per date."""
    data = Dataset(spark, data_dir)
    scratch = create_scratch_folder(spark, "compaction")
    path = scratch.path_of("weather")
    delivery_log = DeliveryLog(spark, scratch.path_of("messages"))
    write_weather(data.weather, path)
    for sent_date in sorted(delivery_log.record(data.weather_feed, "feed")):
        write_weather(
            delivery_log.read({sent_date}).select(*READING_COLUMNS), path, mode="append"
        )

    files_before = materialize(compaction.file_inventory(spark, path))
    compaction.compact(spark, path, share=0.5)
    compaction.compact(spark, path)
    return compaction.compaction_report(
        read_weather(spark, path), files_before, compaction.file_inventory(spark, path)
    )


def weather_revisions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed message for each site and day into the stored readings."""
    data = Dataset(spark, data_dir)
    store = ReadingStore(spark, create_scratch_folder(spark, "revisions").path)
    store.load(data.weather)
    store.revise(data.weather_feed)
    return store.readings()


def weather_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored daily cell means, one batch per sent date."""
    data = Dataset(spark, data_dir)
    store = DailyStore(spark, create_scratch_folder(spark, "daily").path_of("daily"))
    store.load(data.weather)
    store.add_by_sending_day(data.weather_feed)
    return cell_to_geohash(store.means())


def geocode_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the geocoder cache from the gazetteer, then resolve cache misses for hotels that need geocoding."""
    data = Dataset(spark, data_dir)
    geocoding = build_recorded_geocoding(data)
    cache = CachedGeocoder(
        spark,
        create_scratch_folder(spark, "cache").path_of("answers"),
        geocoding.geocoder,
    )
    cache.seed(data.gazetteer)
    cache.fill(geocoding.queries(data.hotels.filter(needs_geocoding())))
    return cache.entries().drop("outcome")


def _build_enriched_store(data: Dataset) -> EnrichedStore:
    store = EnrichedStore(
        data.spark, create_scratch_folder(data.spark, "enriched").path
    )
    store.load(data.hotels, build_recorded_geocoding(data), data.weather)
    return store
