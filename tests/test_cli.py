import shutil

import pytest
from pyspark.sql import SparkSession

from tests.support import assert_same_rows, run_reference_query, open_duckdb, rows
from thermotel import cli
from thermotel.schemas import HOTEL_COLUMNS
from thermotel.sources.dataset import Dataset
from thermotel.sources.hotel_csv import write_hotel_lines


@pytest.fixture
def stops(spark, monkeypatch):
    """Stub out SparkSession.stop and record the CLI's calls to it, since other tests still need the session."""
    calls = []
    monkeypatch.setattr(SparkSession, "stop", lambda session: calls.append(session))
    return calls


@pytest.fixture(scope="module")
def inputs(spark, odd_dir, tmp_path_factory):
    hotels_path = str(tmp_path_factory.mktemp("csv") / "hotels")
    write_hotel_lines(Dataset(spark, odd_dir).hotel_lines, hotels_path)
    weather_path = f"{odd_dir}/weather.parquet"
    countries_path = f"{odd_dir}/countries.parquet"
    return [
        "--hotels",
        hotels_path,
        "--weather",
        weather_path,
        "--countries",
        countries_path,
    ]


def test_stops_session_on_failure(odd_dir, inputs, stops, tmp_path):
    with pytest.raises(FileExistsError):
        cli.main(
            [
                "enrich",
                *inputs,
                "--gazetteer",
                f"{odd_dir}/gazetteer.parquet",
                "--output",
                str(tmp_path),
            ]
        )
    assert len(stops) == 1


def test_stream_and_query_commands_match_reference(spark, odd_dir, stops, tmp_path):
    Dataset(spark, odd_dir).weather_feed.write.parquet(f"{tmp_path}/feed")
    cli.main(
        [
            "stream",
            "health",
            "--feed",
            f"{tmp_path}/feed",
            "--store",
            f"{tmp_path}/health",
        ]
    )
    hourly_df = spark.read.parquet(f"{tmp_path}/health/hours").drop("date")
    assert_same_rows(
        hourly_df, run_reference_query(open_duckdb(odd_dir), "stream_feed_health")
    )
    cli.main(
        [
            "query",
            "hotels_located",
            "--tables",
            odd_dir,
            "--output",
            f"{tmp_path}/located",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/located"),
        run_reference_query(open_duckdb(odd_dir), "hotels_located"),
    )


def test_history_and_master_commands_process_hotel_csv(
    spark, odd_dir, inputs, stops, tmp_path
):
    hotel_args = inputs[:2]
    changes_path = f"{odd_dir}/hotel_changes.parquet"
    cli.main(
        [
            "history",
            *hotel_args,
            "--changes",
            changes_path,
            "--output",
            f"{tmp_path}/history",
        ]
    )
    versions_df = (
        spark.read.parquet(f"{tmp_path}/history")
        .filter("id IN (1, 780)")
        .select("id", "version", "change_id")
    )
    assert rows(versions_df) == [(1, 1, None), (780, 1, 13), (780, 2, 14)]
    output_args = [
        arg
        for name in ("output", "ids", "quarantine")
        for arg in (f"--{name}", f"{tmp_path}/{name}")
    ]
    cli.main(
        [
            "master",
            *hotel_args,
            *output_args,
            "--gazetteer",
            f"{odd_dir}/gazetteer.parquet",
        ]
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/output")
        .filter("master_id = 1")
        .select("row_count")
    ) == [(2,)]
