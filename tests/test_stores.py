"""Tests for store idempotency, out-of-order updates and recovery from partial failures."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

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
from thermotel.operators.cells import cell_to_geohash
from thermotel.plans.common import build_recorded_geocoding
from thermotel.sources.dataset import Dataset
from thermotel.sources.partitioned import PartitionedTable, build_partition_filter
from thermotel.stores.catalog import Catalog
from thermotel.stores.daily import DailyStore
from thermotel.stores.deliveries import DeliveryLog
from thermotel.stores.enriched import EnrichedStore
from thermotel.stores.readings import ReadingStore


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="module")
def sql(odd_dir):
    connection = open_duckdb(odd_dir)
    return lambda query: run_reference_query(connection, query)


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "value INT, part INT", ["part"])
    table.initialize(
        lambda: spark.createDataFrame(
            [(10, 1), (20, 2), (30, None), (40, 4)], table.schema
        )
    )
    return table


def dies(*_, **__):
    raise ConnectionError


def incremented(stored):
    return stored.filter("value <> 30").withColumn("value", F.col("value") + 1)


def test_update_rewrites_or_empties_target_partitions_once_per_batch(table, tmp_path):
    untouched_files = {
        file for file in list_data_files(tmp_path) if file.startswith("part=4")
    }
    for _ in range(2):
        table.update({(1,), (2,), (None,)}, incremented, batch="a/b")
        assert rows(table.read()) == [(11, 1), (21, 2), (40, 4)]
    assert untouched_files <= list_data_files(tmp_path) and not list(
        tmp_path.glob("_pending-*")
    )


def test_next_update_recovers_from_failed_partition_swap(table, tmp_path, monkeypatch):
    def delete_partition_and_fail(*_):
        for file in (tmp_path / "part=1").iterdir():
            file.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_overwrite", delete_partition_and_fail)
        table.update({(1,), (2,)}, incremented, batch="first")
    table.update({(1,), (2,)}, incremented, batch="first")
    table.update({(1,)}, incremented, batch="second")
    assert rows(table.read()) == [(12, 1), (21, 2), (30, None), (40, 4)]


def test_recovering_failed_update_does_not_revert_later_replace(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_overwrite", dies)
        table.update({(1,), (2,)}, incremented)
    table.replace(spark.createDataFrame([(99, 1)], table.schema), {(1,)})
    table.recover()
    assert rows(table.read()) == [(21, 2), (30, None), (40, 4), (99, 1)]


def test_failed_transform_leaves_table_unchanged(table, tmp_path):
    files_before = list_data_files(tmp_path)
    with pytest.raises(Exception, match="no good"):
        table.update(
            {(1,)},
            lambda stored: stored.withColumn("value", F.raise_error("no good")),
            batch="first",
        )
    assert (
        list_data_files(tmp_path) == files_before
        and not table.has_applied("first")
        and not list(tmp_path.glob("_pending-*"))
    )


def test_initialize_is_idempotent_and_never_overwrites_existing_data(
    spark, table, tmp_path
):
    table.initialize(lambda: pytest.fail("computed again"))
    other_table = PartitionedTable(
        spark, str(tmp_path / "_other"), "value INT, part INT", ["part"]
    )
    other_table.create(table.read())
    with pytest.raises(FileExistsError):
        other_table.initialize(table.read)


@pytest.mark.parametrize(
    "wanted",
    [[], [(1, 2)], [(None, None), (None, -1), (1, None), (1, 1), (1, 2), (2, 1)]],
)
def test_partition_filter_is_null_safe(spark, wanted):
    values = (None, -1, 1, 2)
    df = spark.createDataFrame([(a, b) for a in values for b in values], "a INT, b INT")
    assert set(rows(df.filter(build_partition_filter(["a", "b"], wanted)))) == set(
        wanted
    )


def test_uninitialized_store_rejects_updates(spark, data, tmp_path):
    with pytest.raises(FileNotFoundError):
        EnrichedStore(spark, str(tmp_path)).add_readings(data.weather_feed, "first")
    assert not list(tmp_path.iterdir())


def test_catalog_merge_handles_out_of_order_changes(spark, data, sql, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    catalog.load(data.hotels)
    is_new = "changed_at >= TIMESTAMP_NTZ'2024-01-10' OR change_id IN (3, 19)"
    catalog.merge(data.hotel_changes.filter(is_new))
    catalog.merge(data.hotel_changes.filter(f"NOT ({is_new})"))
    assert_same_rows(catalog.hotels(), sql("hotel_catalog_upsert"))
    files_before = list_data_files(tmp_path)
    catalog.merge(data.hotel_changes)
    assert list_data_files(tmp_path) == files_before


def test_small_batch_rewrites_no_catalog_files_until_compaction(
    spark, data, sql, tmp_path
):
    catalog = Catalog(spark, str(tmp_path))
    catalog.batches_per_compaction = 2
    catalog.load(data.hotels)
    initial_files = list_data_files(tmp_path)
    catalog.merge(data.hotel_changes.filter("change_id % 2 = 0"))
    assert list_data_files(tmp_path) == initial_files
    catalog.merge(data.hotel_changes)
    assert list_data_files(tmp_path) != initial_files
    assert_same_rows(catalog.hotels(), sql("hotel_catalog_upsert"))
    assert_same_rows(catalog.table.read(), catalog.versions().toArrow())


def test_interrupted_compaction_does_not_restore_stale_versions(
    spark, data, tmp_path, monkeypatch
):
    catalog = Catalog(spark, str(tmp_path))
    catalog.load(data.hotels.limit(0))
    for day in (1, 2, 3):
        change = (day, dt.datetime(2024, 1, day), False, 5, f"Name {day}", *[None] * 5)
        catalog.merge(spark.createDataFrame([change], schemas.HOTEL_CHANGES_SCHEMA))
    original_replace = PartitionedTable.replace
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            PartitionedTable, "replace", lambda *args: dies(original_replace(*args))
        )
        catalog.compact()
    assert rows(catalog.hotels().select("name")) == [("Name 3",)]


def test_catalog_keeps_initial_bucket_count(spark, data, sql, tmp_path):
    Catalog(spark, str(tmp_path), buckets=3).load(data.hotels)
    with pytest.raises(ValueError, match="3 buckets"):
        Catalog(spark, str(tmp_path), buckets=4).merge(data.hotel_changes)
    reopened = Catalog(spark, str(tmp_path))
    reopened.merge(data.hotel_changes)
    reopened.compact()
    assert_same_rows(reopened.hotels(), sql("hotel_catalog_upsert"))
    assert parent_dirs(list_data_files(tmp_path)) == {
        "bucket=0",
        "bucket=1",
        "bucket=2",
    }


def test_out_of_order_revisions_rewrite_only_affected_partitions(
    spark, data, sql, tmp_path
):
    store = ReadingStore(spark, str(tmp_path))
    store.load(data.weather)
    initial_files = list_data_files(tmp_path / "readings")
    store.revise(data.weather_feed.filter("message_id % 2 = 0"))
    store.revise(data.weather_feed)
    assert_same_rows(store.readings(), sql("weather_revisions_upsert"))
    rewritten_partitions = parent_dirs(
        initial_files - list_data_files(tmp_path / "readings")
    )
    assert rewritten_partitions == {
        "year=2024/month=1/day=16",
        "year=2024/month=2/day=29",
    }
    assert store.set_aside.read().count() == 3
    files_before = list_data_files(tmp_path)
    store.revise(data.weather_feed)
    assert list_data_files(tmp_path) == files_before


def test_replaying_a_send_date_is_idempotent(spark, data, sql, tmp_path):
    store = DailyStore(spark, str(tmp_path))
    store.load(data.weather)
    store.add_by_sending_day(data.weather_feed.filter("day(sent_at) = 9"))
    store.add_by_sending_day(data.weather_feed)
    assert_same_rows(cell_to_geohash(store.means()), sql("weather_daily_merge"))


def test_send_date_split_across_batches_counts_messages_once_after_failure(
    spark, data, sql, tmp_path, monkeypatch
):
    store = DailyStore(spark, str(tmp_path))
    store.load(data.weather)
    store.add_by_sending_day(data.weather_feed.filter("message_id % 3 = 0"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DailyStore, "add", dies)
        store.add_by_sending_day(data.weather_feed.filter("message_id % 3 = 1"))
    store.add_by_sending_day(data.weather_feed)
    assert_same_rows(cell_to_geohash(store.means()), sql("weather_daily_merge"))


def test_feed_with_too_many_partitions_is_rejected_before_being_logged(
    spark, data, sql, tmp_path
):
    store = DailyStore(spark, str(tmp_path))
    store.load(data.weather)
    # Synthetic messages, each with a distinct year.
    malformed_df = spark.range(100_001).selectExpr(
        "id + 1000000 AS message_id",
        "TIMESTAMP_NTZ'2024-03-09 12:00:00' AS sent_at",
        "int(id) AS year",
    )
    malformed_df = malformed_df.unionByName(
        data.weather_feed.limit(0), allowMissingColumns=True
    )
    with pytest.raises(ValueError, match="different values of year, month, day"):
        store.add_by_sending_day(malformed_df)
    store.add_by_sending_day(data.weather_feed)
    assert_same_rows(cell_to_geohash(store.means()), sql("weather_daily_merge"))


def test_delivery_log_compacts_hot_partitions_without_losing_messages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("thermotel.stores.deliveries.BATCHES_PER_COMPACTION", 3)
    schema = "message_id BIGINT, sent_at TIMESTAMP_NTZ"
    log = DeliveryLog(spark, str(tmp_path), schema)
    hot_date = dt.datetime(2024, 3, 9)
    cold_date = dt.datetime(2024, 3, 8)

    def admit_messages(batch_id, *messages):
        return [
            message_id
            for message_id, _ in rows(
                log.admit(spark.createDataFrame(messages, schema), batch_id)
            )
        ]

    assert admit_messages("first", (0, cold_date), (1, hot_date)) == [0, 1]
    initial_files = list_data_files(tmp_path)
    assert admit_messages("second", (1, hot_date), (2, hot_date)) == [2]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_overwrite", dies)
        admit_messages("third", (3, hot_date))
    assert admit_messages("third", (3, hot_date)) == [3]
    assert len(list_data_files(tmp_path)) == 2 and parent_dirs(
        initial_files & list_data_files(tmp_path)
    ) == {"date=20240308"}
    assert admit_messages("second", (1, hot_date), (2, hot_date)) == [2]
    assert admit_messages(
        "fourth", (0, cold_date), (1, hot_date), (3, hot_date), (4, hot_date)
    ) == [4]


@pytest.fixture
def enriched(spark, data, tmp_path):
    geocoder = SpyGeocoder(RecordedService(data.geocoder_responses))
    store = EnrichedStore(spark, str(tmp_path))
    store.load(data.hotels, Geocoding(geocoder, data.countries), data.weather)
    geocoder.asked.clear()
    return store, geocoder


def test_late_readings_rewrite_only_affected_partitions_and_count_once(
    spark, data, sql, enriched, tmp_path
):
    store, geocoder = enriched
    initial_files = list_data_files(tmp_path / "result")
    store.add_readings(data.weather_feed.filter("month = 1"), "january")
    assert parent_dirs(initial_files - list_data_files(tmp_path / "result")) == {
        "year=2024/month=1/day=16"
    }

    assert store.result.read().filter("id = 3 AND year IS NULL").count() == 1
    store.add_readings(data.weather_feed.filter("lat = -33"), "new site")
    assert store.result.read().filter("id = 3 AND year IS NULL").isEmpty()

    for batch_id in ("january", "january", "all once more"):
        store.add_readings(data.weather_feed, batch_id)
    assert_same_rows(store.result.read(), sql("hotel_weather_late_refresh"))
    assert not geocoder.asked


def test_hotel_changes_geocode_only_latest_versions_and_ignore_stale_changes(
    spark, data, sql, enriched
):
    store, geocoder = enriched
    geocoding = Geocoding(geocoder, data.countries)
    store.apply_hotel_changes(data.hotel_changes, geocoding)
    stale_changes = [
        (
            99,
            dt.datetime(2023, 1, 1),
            False,
            100,
            "Back again",
            "QA",
            "Oro",
            None,
            None,
            None,
        )
    ]
    replayed_df = data.hotel_changes.union(
        spark.createDataFrame(stale_changes, schemas.HOTEL_CHANGES_SCHEMA)
    )
    store.apply_hotel_changes(replayed_df, geocoding)
    assert_same_rows(store.result.read(), sql("hotel_weather_apply_changes"))
    assert sorted(geocoder.asked) == ["just in time, Oro", "refused, Oro"]


def test_hotel_changes_rewrite_only_affected_partitions(
    spark, data, enriched, tmp_path
):
    store, _ = enriched

    def apply_and_get_rewritten_partitions(*change):
        files_before = list_data_files(tmp_path / "result")
        store.apply_hotel_changes(
            spark.createDataFrame([change], schemas.HOTEL_CHANGES_SCHEMA),
            build_recorded_geocoding(data),
        )
        return parent_dirs(files_before ^ list_data_files(tmp_path / "result"))

    changed_at = dt.datetime(2024, 1, 1)
    assert not apply_and_get_rewritten_partitions(
        1, changed_at, True, 987_654, None, None, None, None, None, None
    )
    change_without_weather = (
        2,
        changed_at,
        False,
        3,
        "Renamed",
        "QA",
        "Oro",
        None,
        -60.0,
        100.0,
    )
    null_partition = "/".join(
        f"{column}=__HIVE_DEFAULT_PARTITION__" for column in schemas.DATE_PARTS
    )
    assert apply_and_get_rewritten_partitions(*change_without_weather) == {
        null_partition
    }
    assert not apply_and_get_rewritten_partitions(*change_without_weather)
