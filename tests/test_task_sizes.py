"""Tests for the safeguards that bound per-task memory, spill and shuffle size, using small synthetic inputs."""

import datetime as dt
import re
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import list_data_files, parent_dirs, rows, create_df
from thermotel import schemas
from thermotel.geocoding.lookup import Geocoding
from thermotel.geocoding.service import RecordedService
from thermotel.jobs.compaction import compact, compaction_report, file_inventory
from thermotel.models.countries import predict_countries
from thermotel.operators.hotels import get_hotel_positions
from thermotel.operators.interpolation import compute_distance_weighted_means
from thermotel.sources.partitioned import PartitionedTable
from thermotel.sources.scratch import concurrent_output_writers
from thermotel.sources.weather import read_weather, write_weather
from thermotel.stores.daily import DailyStore
from thermotel.stores.deliveries import DeliveryLog
from thermotel.stores.enriched import EnrichedStore

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def shuffle_keys(df):
    """Return one list per hash shuffle in the plan: its partitioning columns followed by its partition count."""
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\), ", plan)
    return [re.sub(r"#\d+L?", "", keys).split(", ") for keys in shuffles]


@pytest.fixture
def sorted_writes(monkeypatch):
    """Record, for each partitioned write, whether concurrent writers are off, so Spark sorts by partition columns."""
    sort_flags = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        sort_flags.append(writer._spark.conf.get(MAX_WRITERS_CONF) == "0")
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return sort_flags


@pytest.fixture
def hotels(spark):
    return create_df(
        spark,
        [(hotel_id, "inn", "AA", "town", "street", 1.0, 1.0) for hotel_id in (1, 2)],
        schemas.HOTELS_SCHEMA,
    )


@pytest.fixture
def weather(spark):
    return create_df(
        spark,
        [(1.0, 1.0, 50.0, 10.0, 2024, 1, day) for day in (1, 2)],
        schemas.WEATHER_SCHEMA,
    )


@pytest.fixture
def geocoding(spark):
    responses_df, countries_df = (
        create_df(spark, [], schema)
        for schema in (schemas.GEOCODER_RESPONSES_SCHEMA, schemas.COUNTRIES_SCHEMA)
    )
    return Geocoding(RecordedService(responses_df), countries_df)


def get_compression_codecs(directory):
    footers = (
        pq.read_metadata(Path(directory, name)) for name in list_data_files(directory)
    )
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def test_enriched_store_load_writes_zstd_without_sorting(
    spark, tmp_path, hotels, weather, geocoding, sorted_writes
):
    store = EnrichedStore(spark, str(tmp_path))
    store.load(hotels, geocoding, weather)
    assert set(sorted_writes) == {False} and get_compression_codecs(
        tmp_path / "result"
    ) == {"ZSTD"}
    assert rows(store.result.read().select("id", "day")) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]


@pytest.mark.parametrize(("small_bytes", "most_ids"), [(0, 10), (1 << 20, 10), (0, 0)])
def test_unchanged_hotels_are_preserved_regardless_of_file_size(
    spark, tmp_path, monkeypatch, hotels, weather, geocoding, small_bytes, most_ids
):
    monkeypatch.setattr("thermotel.sources.partitioned.SMALL_FILE_BYTES", small_bytes)
    monkeypatch.setattr("thermotel.stores.enriched.MAX_BROADCAST_IDS", most_ids)
    store = EnrichedStore(spark, str(tmp_path))
    store.load(hotels, geocoding, weather)
    name_changes = [
        (
            1,
            dt.datetime(2024, 1, 1),
            False,
            2,
            "lodge",
            "AA",
            "town",
            "street",
            1.0,
            1.0,
        )
    ]
    store.apply_hotel_changes(
        create_df(spark, name_changes, schemas.HOTEL_CHANGES_SCHEMA), geocoding
    )
    expected = [
        (hotel_id, name, day)
        for hotel_id, name in ((1, "inn"), (2, "lodge"))
        for day in (1, 2)
    ]
    assert rows(store.result.read().select("id", "name", "day")) == expected


def test_retained_rows_are_shuffled_only_from_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("thermotel.sources.partitioned.SMALL_FILE_BYTES", 4_000)
    table = PartitionedTable(
        spark, str(tmp_path / "table"), "value BIGINT, part INT", ["part"]
    )
    table.create(
        spark.range(0, 5_000, 1, 1).selectExpr("xxhash64(id) AS value", "1 AS part"),
        arranged=True,
    )
    table.create(
        spark.range(0, 6, 1, 6).selectExpr("id AS value", "2 AS part"),
        "append",
        arranged=True,
    )
    retained_df = table.carried_over({(1,), (2,)}, lambda df: df.filter("value <> 0"))
    task_counts = rows(
        retained_df.selectExpr("part", "spark_partition_id() AS task")
        .groupBy("part", "task")
        .count()
    )
    assert [(part, count) for part, _, count in task_counts] == [
        (1, 5_000),
        (2, 5),
    ] and task_counts[0][1] != task_counts[1][1]


def test_late_readings_are_written_without_sorting(
    spark, tmp_path, hotels, weather, geocoding, sorted_writes
):
    store = EnrichedStore(spark, str(tmp_path))
    store.load(hotels, geocoding, weather)
    sorted_writes.clear()
    late_readings = [(1, dt.datetime(2024, 1, 9), 1.0, 1.0, 68.0, 20.0, 2024, 1, 2)]
    store.add_readings(
        create_df(spark, late_readings, schemas.WEATHER_FEED_SCHEMA), "late"
    )
    assert set(sorted_writes) == {False}
    assert rows(store.result.read().filter("id = 1").select("day", "avgTempC")) == [
        (1, 10.0),
        (2, 15.0),
    ]


def test_weighted_means_are_not_shuffled_by_date(hotels, weather):
    means_df = compute_distance_weighted_means(get_hotel_positions(hotels), weather)
    assert shuffle_keys(means_df) and not any(
        "reading_date" in keys for keys in shuffle_keys(means_df)
    )
    assert rows(means_df) == [
        (hotel_id, dt.date(2024, 1, day), 1, 10.0)
        for hotel_id in (1, 2)
        for day in (1, 2)
    ]


def test_write_handles_more_partitions_than_open_writers_and_restores_conf(
    spark, tmp_path, sorted_writes
):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), "id BIGINT, part INT", ["part"]
    )
    table.create(
        spark.range(0, 120, 1, 1).selectExpr("id", "id % 40 AS part"), arranged=True
    )
    assert sorted_writes == [False] and spark.conf.get(MAX_WRITERS_CONF) == "0"
    assert sorted(rows(table.read())) == [
        (row_id, row_id % 40) for row_id in range(120)
    ]
    assert len(parent_dirs(list_data_files(table.folder.path))) == 40


def test_compaction_skips_sort_and_report_partitions_scale_with_row_count(
    spark, tmp_path, monkeypatch, weather, sorted_writes
):
    store_path = str(tmp_path)
    for _ in range(2):
        write_weather(weather, store_path, mode="append")
    compact(spark, store_path)
    assert sorted_writes == [False] * 3
    monkeypatch.setattr("thermotel.operators.skew.ROWS_PER_TASK", 2)
    readings_df = read_weather(spark, store_path).crossJoin(spark.range(50).select())
    inventory = file_inventory(spark, store_path)
    report_df = compaction_report(readings_df, inventory, inventory)
    assert ["_lot", "101"] in shuffle_keys(report_df)
    assert rows(
        report_df.select("day", "row_count", "distinct_rows", "files_after")
    ) == [(1, 100, 1, 1), (2, 100, 1, 1)]


def test_overlapping_writes_restore_conf_after_last_exit(spark):
    first = concurrent_output_writers(spark)
    second = concurrent_output_writers(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MAX_WRITERS_CONF) != "0"
    assert spark.conf.get(MAX_WRITERS_CONF) == "0"


def test_vote_aggregation_partitions_scale_with_vote_count(spark, monkeypatch, written):
    monkeypatch.setattr("thermotel.operators.skew.ROWS_PER_TASK", 10)
    hotels_df = create_df(
        spark,
        [(n, None, "AA", None, None, n / 10, 1.0) for n in range(20)],
        schemas.HOTELS_SCHEMA,
    )
    predict_countries(
        hotels_df, create_df(spark, [("AA", "A")], schemas.COUNTRIES_SCHEMA)
    )
    *_, votes_df, predictions_df = written
    # Each of the 16 training hotels contributes a vote to 9 tiles on each of 5 grids.
    assert [
        "_lot",
        str(max(16 * 9 * 5 // 10 + 1, spark.sparkContext.defaultParallelism)),
    ] in shuffle_keys(votes_df)
    assert any(keys[0] == "_lot" for keys in shuffle_keys(predictions_df))
    assert rows(predictions_df.select("predicted_country")) == [("AA",)] * 4


def test_refresh_shuffle_stays_within_bypass_merge_threshold(
    spark, tmp_path, hotels, weather, geocoding, written
):
    store = EnrichedStore(spark, str(tmp_path))
    store.load(hotels, geocoding, weather)
    late_readings = [(1, dt.datetime(2024, 1, 9), 1.0, 1.0, 68.0, 20.0, 2024, 1, 2)]
    store.add_readings(
        create_df(spark, late_readings, schemas.WEATHER_FEED_SCHEMA), "late"
    )
    result_dfs = [df for df in written if {"name", "avgTempC"} <= set(df.columns)]
    partition_counts = [
        int(keys[-1])
        for df in result_dfs
        for keys in shuffle_keys(df)
        if "stretch" in keys
    ]
    assert partition_counts and max(partition_counts) <= int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    assert rows(store.result.read().filter("id = 1").select("day", "avgTempC")) == [
        (1, 10.0),
        (2, 15.0),
    ]


def make_hotel_days_df(spark, num_hotels, num_days, num_partitions=1):
    """Build hotel-day rows at a single position, with each partition holding all days for a subset of hotels."""
    text_exprs = (f"'x' AS {name}" for name in schemas.HOTEL_TEXT_COLUMNS)
    hotels_df = spark.range(0, num_hotels, 1, num_partitions).selectExpr(
        "id", *text_exprs, "1D AS latitude", "1D AS longitude"
    )
    hotel_days_df = hotels_df.selectExpr(
        "*", "2024 AS year", "1 AS month", f"explode(sequence(1, {num_days})) AS day"
    )
    return hotel_days_df.selectExpr("*", "0D AS avgTempF", "double(day) AS avgTempC")


def test_enriched_store_stays_clustered_by_cell_after_hotel_changes(
    spark, tmp_path, geocoding
):
    hotel_rows = [
        (hotel_id, "inn", "AA", "town", "street", float(hotel_id % 5), 1.0)
        for hotel_id in range(60)
    ]
    readings = [(float(site), 1.0, 50.0, float(site), 2024, 1, 1) for site in range(6)]
    store = EnrichedStore(spark, str(tmp_path))
    store.load(
        create_df(spark, hotel_rows, schemas.HOTELS_SCHEMA),
        geocoding,
        create_df(spark, readings, schemas.WEATHER_SCHEMA),
    )
    position_changes = [
        (1, dt.datetime(2024, 1, 1), False, 7, "inn", "AA", "town", "street", 5.0, 1.0)
    ]
    store.apply_hotel_changes(
        create_df(spark, position_changes, schemas.HOTEL_CHANGES_SCHEMA), geocoding
    )
    for name in list_data_files(tmp_path / "result"):
        run_values = [
            mean
            for mean, _ in groupby(
                pq.ParquetFile(tmp_path / "result" / name)
                .read()["avgTempC"]
                .to_pylist()
            )
        ]
        assert len(run_values) == len(set(run_values))
    expected = [
        (hotel_id, 5 if hotel_id == 7 else hotel_id % 5) for hotel_id in range(60)
    ]
    assert sorted(rows(store.result.read().select("id", "avgTempC"))) == expected


def test_feed_deduplication_partitions_scale_with_row_count(
    spark, tmp_path, monkeypatch, written
):
    monkeypatch.setattr("thermotel.operators.skew.ROWS_PER_TASK", 2)
    messages = [
        (message_id, dt.datetime(2024, 1, 9), 1.0, 1.0, 68.0, 20.0, 2024, 1, 2)
        for message_id in (None, *range(39))
    ]
    log = DeliveryLog(spark, str(tmp_path / "log"))
    log.record(create_df(spark, messages * 2, schemas.WEATHER_FEED_SCHEMA), "late")
    assert [
        "_lot",
        str(max(41, spark.sparkContext.defaultParallelism)),
    ] in shuffle_keys(written[-1])
    assert not any("message_id" in keys for keys in shuffle_keys(written[-1]))
    assert rows(log.read()) == rows(
        create_df(spark, messages, schemas.WEATHER_FEED_SCHEMA)
    )


def test_daily_aggregation_partitions_scale_with_row_count(
    spark, tmp_path, monkeypatch, weather, written
):
    monkeypatch.setattr("thermotel.operators.skew.ROWS_PER_TASK", 2)
    store = DailyStore(spark, str(tmp_path))
    store.load(weather)
    written.clear()
    store.add(weather.crossJoin(spark.range(39).select()), "late")
    assert [
        "_lot",
        str(max(41, spark.sparkContext.defaultParallelism)),
    ] in shuffle_keys(written[0])
    assert rows(store.means().select("day", "readings", "avgTempC")) == [
        (1, 40, 10.0),
        (2, 40, 10.0),
    ]
