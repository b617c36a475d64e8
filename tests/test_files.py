"""Test file readers, writers and file-based batch jobs."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.support import assert_same_rows, list_data_files, parent_dirs, rows
from thermotel import schemas
from thermotel.jobs.quarantine import quarantine_hotel_lines, quarantine_weather
from thermotel.sources import scratch
from thermotel.sources.dataset import Dataset
from thermotel.sources.hotel_csv import (
    has_seven_fields,
    read_hotel_lines,
    read_hotels_csv,
    write_hotel_lines,
)
from thermotel.sources.partitioned import PartitionedTable
from thermotel.sources.weather import read_weather, read_weather_period, write_weather

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="module")
def inputs(data, tmp_path_factory):
    """Write the edge-case tables as hotel CSV and date-partitioned weather, and return both paths."""
    input_dir = tmp_path_factory.mktemp("inputs")
    write_hotel_lines(data.hotel_lines, str(input_dir / "hotels"))
    write_weather(data.weather, str(input_dir / "weather"))
    return str(input_dir / "hotels"), str(input_dir / "weather")


@pytest.mark.parametrize("size", [20_000, 21_000])
def test_csv_reader_preserves_all_fields_of_long_lines(spark, tmp_path, size):
    street = "x" * size
    addresses = {
        f'"{street}, Oro"': f"{street}, Oro",
        f'"{street}, a, b, Oro"': f"{street}, a, b, Oro",
        f'"{street} \\"Inn, a, b\\", Oro"': f'{street} "Inn, a, b", Oro',
        f'"{"," * size}"': "," * size,
    }
    lines = [
        f"{hotel_id},Inn,US,Oro,{field},41.5,-91.5"
        for hotel_id, field in enumerate(addresses)
    ]
    (tmp_path / "hotels.csv").write_text(
        "\n".join([*lines, f'9,Inn,US,Oro,"a, b",41.5,-91.5{"," * size}'])
    )
    expected = [
        (hotel_id, "Inn", "US", "Oro", address, 41.5, -91.5)
        for hotel_id, address in enumerate(addresses.values())
    ]
    assert rows(read_hotels_csv(spark, str(tmp_path))) == [
        *expected,
        (9, "Inn", "US", "Oro", "a, b", 41.5, -91.5),
    ]
    validation_df = read_hotel_lines(spark, str(tmp_path)).select(
        F.left("raw_line", F.lit(1)), has_seven_fields("raw_line")
    )
    assert rows(validation_df) == [
        ("0", True),
        ("1", True),
        ("2", True),
        ("3", True),
        ("9", False),
    ]


def test_csv_reader_tolerates_malformed_lines(spark, tmp_path):
    # Synthetic, deliberately corrupted lines.
    lines = [
        b"1,a,b,c,d,1,2" + b"," * 30_000,
        b'2,"never closed,b,c,d,1,2',
        b"3,\xff\xfe,b,c,d,1,2",
        b"4,a,b,c,d,1,2\r",
    ]
    (tmp_path / "hotels.csv").write_bytes(b"\n".join(lines))
    hotels = read_hotels_csv(spark, str(tmp_path)).collect()
    assert [(row.id, row.longitude) for row in hotels] == [
        (1, 2.0),
        (2, None),
        (3, 2.0),
        (4, 2.0),
    ]
    rejected_df = quarantine_hotel_lines(
        read_hotel_lines(spark, str(tmp_path)), f"{tmp_path}/_good", f"{tmp_path}/_bad"
    )
    reasons_df = rejected_df.select(F.substring("raw_line", 1, 1), "reason")
    assert rows(reasons_df) == [("1", "field_count"), ("2", "field_count")]


def test_partitioned_weather_round_trip(spark, data, inputs):
    partitions = parent_dirs(list_data_files(inputs[1]))
    assert {
        "year=2024/month=01/day=05",
        f"year=2024/month={NULL_PARTITION}/day=05",
        "year=0999/month=01/day=01",
    } <= partitions
    assert_same_rows(read_weather(spark, inputs[1]), data.weather.toArrow())


def test_reads_string_and_all_null_date_columns(spark, tmp_path):
    string_dates_df = spark.createDataFrame(
        [(1.0, 2.0, 3.0, 4.0, "2024", "02", "x")],
        schemas.WEATHER_SCHEMA.replace("INT", "STRING"),
    )
    string_dates_df.write.parquet(f"{tmp_path}/flat")
    write_weather(read_weather(spark, f"{tmp_path}/flat"), f"{tmp_path}/folders")
    assert rows(read_weather(spark, f"{tmp_path}/folders")) == [
        (1.0, 2.0, 3.0, 4.0, 2024, 2, None)
    ]


def test_read_weather_period_prunes_partitions(spark, data, tmp_path):
    write_weather(
        data.weather.filter("year = 2024 AND month = 1 AND day <= 3"),
        str(tmp_path / "weather"),
    )
    for file in (tmp_path / "weather").glob("*/*/day=0[01]/*.parquet"):
        file.write_text("made unreadable for the test")
    period_df = read_weather_period(
        spark, str(tmp_path / "weather"), dt.date(2024, 1, 2), dt.date(2024, 1, 9)
    )
    assert rows(period_df.select("day").distinct()) == [(2,), (3,)]
    assert read_weather_period(
        spark, str(tmp_path / "weather"), dt.date(2025, 1, 1), dt.date(2025, 1, 1)
    ).isEmpty()


def test_accepted_and_rejected_rows_reconcile_with_input(spark, data, tmp_path):
    rejected_df = quarantine_weather(
        data.weather, f"{tmp_path}/weather", f"{tmp_path}/bad_weather"
    )
    assert_same_rows(
        read_weather(spark, f"{tmp_path}/weather").union(rejected_df.drop("reason")),
        data.weather.toArrow(),
    )

    rejected_df = quarantine_hotel_lines(
        data.hotel_lines, f"{tmp_path}/hotels", f"{tmp_path}/bad_lines"
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/hotels")
    assert accepted_df.dtypes == data.hotels.dtypes
    assert (
        accepted_df.count() + rejected_df.count()
        == data.hotel_lines.filter("trim(raw_line) <> ''").count()
    )
    with pytest.raises(FileExistsError):
        quarantine_weather(data.weather, f"{tmp_path}/new", f"{tmp_path}/bad_weather")
    assert not (tmp_path / "new").exists()


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    with scratch.scratch_scope():
        (file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
        file = Path(file.removeprefix("file:"))
        assert file.exists() and checkpoint_dir in file.parents
    assert checkpoint_dir.exists() and not file.exists()


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.an.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.get_checkpoint_dir(spark)


def test_materialize_step_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def step():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    with scratch.shuffle_cleanup_enabled(spark):
        assert rows(scratch.materialize_step(spark, step)) == [(1,), (2,)]
    assert not Path(
        intermediate_dfs[0].inputFiles()[0].removeprefix("file://")
    ).exists()
