"""Tests for the nightly load and compaction under failures and replays. All test data is synthetic."""

import datetime as dt
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.fakes import SpyGeocoder, constant_geocoder
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_reference_query,
    parent_dirs,
    open_duckdb,
    rows,
    create_df,
)
from thermotel import schemas
from thermotel.geocoding.lookup import Geocoding
from thermotel.jobs.compaction import compact
from thermotel.jobs.nightly import CHANGES, FEED, InboxBatch, NightlyLoad
from thermotel.plans.incremental import weather_store_compaction
from thermotel.sources import partitioned
from thermotel.sources.weather import write_weather
from thermotel.stores.enriched import PartitionLimitReached

HERE = (50.0, 10.0)
THERE = (20.0, 20.0)
MOMENT = dt.datetime(2024, 3, 2)


def test_nightly_load_survives_interruption_and_corrupt_batch_and_is_idempotent(
    spark, tmp_path
):
    geocoder = SpyGeocoder(constant_geocoder(*THERE))
    geocoding = Geocoding(
        geocoder, create_df(spark, [("QA", "Quarland")], schemas.COUNTRIES_SCHEMA)
    )
    nightly = NightlyLoad(spark, f"{tmp_path}/store", f"{tmp_path}/inbox", geocoding)
    hotels = create_df(
        spark,
        [(hotel_id, "Inn", "QA", "Oro", None, *HERE) for hotel_id in (1, 2)],
        schemas.HOTELS_SCHEMA,
    )
    weather_rows = [
        (*HERE, None, 10.0, 2024, 1, 1),
        (*HERE, None, 12.0, 2024, 1, 2),
        (*THERE, None, 30.0, 2024, 1, 2),
    ]
    nightly.store.load(
        hotels, geocoding, create_df(spark, weather_rows, schemas.WEATHER_SCHEMA)
    )

    def collect_result():
        return rows(nightly.store.result.read().select("id", "day", "avgTempC"))

    changes = create_df(
        spark,
        [(7, MOMENT, False, 2, "Inn", "QA", "Ys", None, None, None)],
        schemas.HOTEL_CHANGES_SCHEMA,
    )
    feed = create_df(
        spark,
        [(5, MOMENT, *THERE, None, 33.0, 2024, 1, 3)] * 2,
        schemas.WEATHER_FEED_SCHEMA,
    )
    changes.write.parquet(f"{tmp_path}/inbox/{CHANGES}/b")
    feed.write.parquet(f"{tmp_path}/inbox/{FEED}/b")
    with pytest.raises(PartitionLimitReached, match="1 of 2"):
        nightly.apply(InboxBatch("b", CHANGES), share=0.5)
    assert collect_result() == [(1, 1, 10.0), (1, 2, 12.0), (2, 2, 12.0)]
    nightly.apply(InboxBatch("b", FEED))

    # Batch "a" is deliberately corrupt; batch "c" is still being written (no _SUCCESS marker).
    for batch_name, file_names in (
        ("a", ["part.parquet", "_SUCCESS"]),
        ("c", ["part.parquet"]),
    ):
        (tmp_path / "inbox" / FEED / batch_name).mkdir()
        for file_name in file_names:
            (tmp_path / "inbox" / FEED / batch_name / file_name).write_text(
                "no Parquet"
            )
    assert nightly.pending() == [InboxBatch("a", FEED), InboxBatch("b", CHANGES)]
    with pytest.raises(RuntimeError, match="still pending: weather_feed/a$"):
        nightly.run()
    assert nightly.pending() == [InboxBatch("a", FEED)]
    assert collect_result() == [(1, 1, 10.0), (1, 2, 12.0), (2, 2, 30.0), (2, 3, 33.0)]

    files_before_replay = list_data_files(tmp_path / "store" / "result")
    for table in (CHANGES, FEED):
        nightly.apply(InboxBatch("b", table))
    assert list_data_files(tmp_path / "store" / "result") == files_before_replay
    assert geocoder.asked == ["Ys, Quarland"] and not list(tmp_path.rglob("_pending-*"))


def test_compaction_preserves_readings_and_writes_one_file_per_partition(
    spark, odd_dir
):
    report = weather_store_compaction(spark, odd_dir).toArrow()
    connection = open_duckdb(odd_dir)
    assert_same_rows(
        report.select(range(5)),
        run_reference_query(connection, "readings_per_partition"),
    )
    loads_per_partition = connection.sql(
        "SELECT year, month, day, count(*) FROM (SELECT year, month, day, NULL FROM weather"
        " UNION SELECT year, month, day, sent_at::DATE FROM weather_feed) GROUP BY ALL"
    )
    report_rows = [tuple(row.values()) for row in report.to_pylist()]
    assert {(*row[:3], row[5]) for row in report_rows} == set(
        loads_per_partition.fetchall()
    )
    assert all(
        bytes_before > 0 and files_after == 1
        for *_, bytes_before, files_after in report_rows
    )


@pytest.fixture(scope="module")
def appended(spark, tmp_path_factory):
    """Write a weather table in five appends and return its path.

    Day 1 has a single file, day 2 has many duplicate rows, and the last append adds a column.
    """
    path = str(tmp_path_factory.mktemp("appended") / "weather")
    for batch in range(5):
        readings = [(*HERE, None, 1.0, 2024, 1, 2)] * 200 + [
            (*HERE, float("nan"), float(batch), None, 1, None)
        ]
        df = create_df(
            spark,
            readings + [(*HERE, None, 1.0, 2024, 1, 1)] * (batch == 0),
            schemas.WEATHER_SCHEMA,
        )
        write_weather(
            df.withColumn("station name", F.lit("Oro")) if batch == 4 else df,
            path,
            mode="append",
        )
    return path


def content(spark, path):
    return repr(rows(spark.read.parquet(str(path), mergeSchema=True)))


def test_compaction_rewrites_only_fragmented_partitions_to_target_file_size(
    spark, appended, tmp_path
):
    store = shutil.copytree(appended, tmp_path / "weather")
    files_before = list_data_files(store)
    partition_dir = "year=2024/month=01/day=02"
    target_bytes = (
        sum(file.stat().st_size for file in (store / partition_dir).glob("*.parquet"))
        // 3
        + 1
    )
    assert compact(spark, str(store), target_bytes, share=0.5) == [(2024, 1, 2)]
    assert parent_dirs(files_before ^ list_data_files(store)) == {partition_dir}
    assert (
        Counter(str(Path(file).parent) for file in list_data_files(store))[
            partition_dir
        ]
        == 3
    )
    assert compact(spark, str(store), target_bytes) == [(None, 1, None)]
    assert content(spark, store) == content(spark, appended)


@pytest.mark.parametrize("same_run", [True, False])
def test_failed_compaction_recovers_without_data_loss_or_duplicates(
    spark, appended, tmp_path, monkeypatch, same_run
):
    store, baseline = (
        shutil.copytree(appended, tmp_path / name) for name in ("weather", "plain")
    )

    def delete_partition_and_fail(*_):
        shutil.rmtree(store / "year=2024/month=01/day=02")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            partitioned.PartitionedTable, "_overwrite", delete_partition_and_fail
        )
        compact(spark, str(store))
    if not same_run:
        monkeypatch.setattr(partitioned, "_own_updates", {})
    for path in (store, baseline):
        write_weather(
            create_df(spark, [(*THERE, None, 9.0, 2024, 1, 2)], schemas.WEATHER_SCHEMA),
            str(path),
            "append",
        )
    compact(spark, str(store), partitions_per_step=1)

    assert content(spark, store) == content(spark, baseline)
    assert len(list_data_files(store)) == 3 and compact(spark, str(store)) == []
    assert (
        len(list(store.glob("_pending-*/published")))
        == len(list(store.glob("_pending-*")))
        == (not same_run)
    )
