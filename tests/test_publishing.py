"""Tests for history, the master catalog, run comparison and export, using synthetic rows and hand-computed results."""

import datetime as dt
import json
import math

import pytest

from tests.fakes import SpyGeocoder, constant_geocoder
from tests.support import rows, create_df
from thermotel import schemas
from thermotel.geocoding.lookup import Geocoding
from thermotel.jobs.master import write_master_catalog

NAN = math.nan


def hotel(hotel_id, name, latitude=None, longitude=None, city=None):
    return hotel_id, name, None, city, None, latitude, longitude


def test_master_catalog_deduplicates_hotels_and_geocodes_only_golden_records(
    spark, tmp_path
):
    hotels = [
        (3, "Mill Inn", "", None, None, 0.0, 0.0),
        (3, "Mill Inn", "QA", "Lost", "1 Weg", None, None),
        (5, "mill  inn", None, "Oro", None, 0.0, 0.0),
        (5, "mill  inn", None, "Oro", None, 0.0, 0.0),
        (8, "Mill Inns", "QA", None, None, 0.0, 0.001),
        (9, "Lodge", "QA", "Ys", None, None, 1.0),
        (9, "Lodge", "QA", None, None, 95.0, 1.0),
        (10, None, None, None, None, None, None),
        (None, "Mill Inn", None, None, None, 0.0, 0.0),
    ]
    geocoder = SpyGeocoder(constant_geocoder(45.0, 0.0))
    paths = [str(tmp_path / name) for name in ("catalog", "ids", "aside")]
    geocoding = Geocoding(
        geocoder, create_df(spark, [("QA", "Quarland")], schemas.COUNTRIES_SCHEMA)
    )
    assert rows(
        write_master_catalog(
            create_df(spark, hotels, schemas.HOTELS_SCHEMA), *paths, geocoding
        )
    ) == [
        (10, None, None, None, None, None, None, None, 1, 1),
        (3, "mill  inn", None, "Oro", None, 0.0, 0.0, "s000", 3, 5),
        (9, "Lodge", "QA", "Ys", None, 45.0, 0.0, "u000", 1, 2),
    ]
    assert dict(spark.read.parquet(paths[1]).collect()) == {
        3: 3,
        5: 3,
        8: 3,
        9: 9,
        10: 10,
    }
    assert rows(spark.read.parquet(paths[2])) == hotels[-1:] and geocoder.asked == [
        "Ys, Quarland"
    ]
    with pytest.raises(FileExistsError):
        write_master_catalog(
            create_df(spark, hotels, schemas.HOTELS_SCHEMA),
            f"{tmp_path}/other",
            *paths[1:],
            geocoding,
        )


def make_hotel_day(hotel_row, celsius, date=(2024, 1, 1)):
    return *hotel_row, *date, None, celsius
