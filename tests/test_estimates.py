"""Check that approximate results stay within their error bounds relative to exact results."""

import datetime as dt
import random

import numpy as np
import pytest

from tests.support import data_dir, run_reference_query, open_duckdb
from thermotel.operators.sketches import find_similar_climates, estimate_sites_per_area
from thermotel.plans import climate, spatial
from thermotel.plans.definitions import build_sql


@pytest.fixture(params=["edge_cases", "sample"])
def folder(request, odd_dir):
    return odd_dir if request.param == "edge_cases" else data_dir("sf0.01")


def test_sites_per_area(spark, folder):
    exact = open_duckdb(folder).sql(
        f"""SELECT left(geohash, 2), year, month, count(*), count(DISTINCT (lat, lng))
            FROM ({build_sql("located_readings")})
            WHERE geohash IS NOT NULL AND reading_date IS NOT NULL
            GROUP BY GROUPING SETS ((left(geohash, 2), year, month), (left(geohash, 2)))"""
    )
    exact = {row[:4]: row[4] for row in exact.fetchall()}
    estimated = {
        row[:4]: row.sites
        for row in spatial.approx_sites_per_area(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_sites_per_area_at_high_cardinality(spark):
    columns = (
        "1 + id % 200000 / 1e5 AS lat",
        "1D AS lng",
        "2024 year",
        "1 month",
        "1 day",
    )
    sites_df = spark.range(400_000).selectExpr(*columns)
    assert [
        row.sites for row in estimate_sites_per_area(sites_df).collect()
    ] == pytest.approx([200_000] * 2, rel=0.05)


def test_temperature_quantiles(spark, folder):
    values = open_duckdb(folder).sql(
        f"SELECT left(geohash, 3), year, month, list(avg_tmpr_c) FROM ({build_sql('usable_readings')}) GROUP BY ALL"
    )
    values = {row[:3]: np.array(row[3]) for row in values.fetchall()}
    estimated = climate.approx_temperature_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in estimated) == sorted(values)
    for row in estimated:
        group = values[row[:3]]
        assert (
            row.readings == len(group)
            and group.min() <= row.p05_c <= row.p50_c <= row.p95_c <= group.max()
        )
        for p, estimate in zip((0.05, 0.5, 0.95), row[4:]):
            assert (group < estimate).sum() <= (p + 0.01) * len(group) + 1
            assert (group <= estimate).sum() >= (p - 0.01) * len(group) - 1


def assert_approx_nearest_neighbors(matches, profiles):
    cells = list(profiles)
    points = np.array(list(profiles.values()))
    neighbors = {cell: [] for cell in cells}
    for cell, _, neighbor, distance in sorted(matches):
        assert distance == pytest.approx(
            np.linalg.norm(np.subtract(profiles[cell], profiles[neighbor])), abs=1e-9
        )
        neighbors[cell].append((distance, neighbor))
    for cell, point in zip(cells, points):
        exact_distances = np.sort(np.linalg.norm(points - point, axis=1))[1:6]
        assert (
            len({neighbor for _, neighbor in neighbors[cell]} - {cell})
            == len(neighbors[cell])
            == len(exact_distances)
        )
        assert [distance for distance, _ in neighbors[cell]] == pytest.approx(
            exact_distances, abs=0.035
        )


def test_similar_climates(spark, folder):
    connection = open_duckdb(folder)
    hotel_geohashes = set(
        run_reference_query(connection, "placed_hotels")["geohash"].to_pylist()
    )
    profiles = connection.sql(f"""SELECT geohash, avg(mean_c), min(mean_c), max(mean_c)
            FROM ({build_sql("daily_means")}) GROUP BY ALL HAVING count(*) >= 28""")
    profiles = {
        row[0]: row[1:] for row in profiles.fetchall() if row[0] in hotel_geohashes
    }
    assert_approx_nearest_neighbors(
        climate.approx_similar_climates(spark, folder).collect(), profiles
    )


def test_similar_climates_with_many_identical_profiles(spark):
    rng = random.Random(5)
    means = (
        [20.0] * 300
        + [rng.gauss(20, 0.5) for _ in range(300)]
        + [rng.uniform(-80, 50) for _ in range(300)]
    )
    amplitudes = [1.0] * 300 + [rng.uniform(0, 3) for _ in range(600)]
    daily_rows = [
        (cell, dt.date(2024, 1, 1 + day), mean + amplitude * (-1) ** day)
        for cell, (mean, amplitude) in enumerate(zip(means, amplitudes))
        for day in range(28)
    ]
    daily_df = spark.createDataFrame(
        daily_rows, "cell BIGINT, reading_date DATE, mean_c DOUBLE"
    )
    profiles = {
        cell: (mean, mean - amplitude, mean + amplitude)
        for cell, (mean, amplitude) in enumerate(zip(means, amplitudes))
    }
    assert_approx_nearest_neighbors(find_similar_climates(daily_df).collect(), profiles)
