"""Test the enrichment against hand-computed results on small inputs, and check its query plans."""

import re

import pytest

from tests.fakes import constant_geocoder
from tests.support import data_dir, rows, scanned_tables
from thermotel import schemas
from thermotel.geocoding.lookup import Geocoding
from thermotel.operators.cells import cell_to_geohash
from thermotel.operators.hotels import get_located_hotels, repair_hotels
from thermotel.operators.weather import compute_daily_weather
from thermotel.plans import enrichment
from thermotel.sources.countries import iso_countries

HOTEL_WITH_COORDS = (1, "Prairie Inn", "US", "Tiffin", "5 Corn Rd", 41.75, -91.625)
HOTEL_WITHOUT_COORDS = (2, "Airport Lodge", "US", "Reston", "9 Runway Blvd", None, None)
READINGS = [
    (41.7, -91.6, 64.5, 18.0, "2016", "2", "1"),
    (49.0, -110.6, 62.0, 16.75, "2016", "2", "1"),
    (49.0, -110.6, 61.0, 16.25, "2016", "2", "1"),
    (49.0, -110.6, 62.0, None, "2016", "3", "5"),
]


@pytest.fixture
def hotels(spark):
    return spark.createDataFrame(
        [HOTEL_WITH_COORDS, HOTEL_WITHOUT_COORDS], schemas.HOTELS_SCHEMA
    )


@pytest.fixture
def weather(spark):
    return spark.createDataFrame(
        READINGS, schemas.WEATHER_SCHEMA.replace("INT", "STRING")
    )


@pytest.fixture
def geocoding(spark):
    return Geocoding(constant_geocoder(64.0, 110.0), iso_countries(spark))


def test_each_hotel_is_either_located_or_repaired(hotels, geocoding):
    assert rows(cell_to_geohash(get_located_hotels(hotels))) == [
        (*HOTEL_WITH_COORDS, "9zqv")
    ]
    assert rows(cell_to_geohash(repair_hotels(hotels, geocoding))) == [
        (*HOTEL_WITHOUT_COORDS[:5], 64.0, 110.0, "y7qh")
    ]
    assert repair_hotels(hotels.filter("id = 1"), geocoding).isEmpty()


def test_daily_means_preserve_string_dates_and_ignore_nulls_per_column(weather):
    assert rows(cell_to_geohash(compute_daily_weather(weather))) == [
        ("2016", "2", "1", "9zqv", 64.5, 18.0),
        ("2016", "2", "1", "c89q", 61.5, 16.5),
        ("2016", "3", "5", "c89q", 62.0, None),
    ]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [enrichment.geohash_points, enrichment.weather_daily])
def test_codegen_methods_stay_within_jit_size_limit(spark, query):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        execution = query(spark, data_dir("sf0.001"))._jdf.queryExecution()
        generated_code = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # The JVM interprets methods larger than 8,000 bytes instead of JIT-compiling them.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8_000
    )


def test_recorded_responses_scan_is_pruned_to_geometry(spark, written):
    enrichment.hotels_repaired(spark, data_dir("sf0.001"))
    (responses_df,) = (
        df for df in written if "geocoder_responses.parquet" in scanned_tables(df)
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        responses_df._jdf.queryExecution(), "formatted"
    )
    assert "geometry" in plan and "formatted:string" not in plan
