"""Operators that partition a single date by tile must produce correct results across tile boundaries."""

import datetime
import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import reference_components
from thermotel.functions.geohash import CELLS
from thermotel.operators import clusters
from thermotel.operators.components import connected_components
from thermotel.operators.interpolation import fill_from_neighbours

DAY = datetime.date(2024, 1, 15)
GRID_SIZE = 2**CELLS.column_bits
DAILY_SCHEMA = "cell BIGINT, reading_date DATE, mean_c DOUBLE"
EDGE_OFFSETS = [(0, 1), (1, 0)]
NEIGHBORHOOD_OFFSETS = [(north, east) for north in (-1, 0, 1) for east in (-1, 0, 1)]
# (row, column) positions of tile corners, including the 180th meridian and both poles.
CORNERS = [
    (512, 512),
    (256, 0),
    (768, 128),
    (0, 384),
    (GRID_SIZE - 1, 0),
    (256, 640),
    (512, 896),
    (768, 768),
]


@pytest.fixture
def unmerged_tasks(spark):
    """Disable AQE partition coalescing, which would put these few rows into one task regardless of their keys."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def offset_cells(cell, offsets):
    row, column = divmod(cell, GRID_SIZE)
    return [
        (row + north) * GRID_SIZE + (column + east) % GRID_SIZE
        for north, east in offsets
        if 0 <= row + north < GRID_SIZE
    ]


def sample_cells_near_corners(fraction, seed):
    rng = random.Random(seed)
    offsets = [(north, east) for north in range(-9, 9) for east in range(-9, 9)]
    return [
        cell
        for row, column in CORNERS
        for cell in offset_cells(row * GRID_SIZE + column, offsets)
        if rng.random() < fraction
    ]


def test_interpolation_crosses_tile_boundaries_and_parallelizes_single_date(
    spark, unmerged_tasks
):
    target_cells = sample_cells_near_corners(0.3, seed=1)
    values = {
        cell: float(cell % 41) for cell in sample_cells_near_corners(0.015, seed=2)
    }
    daily_df = spark.createDataFrame(
        [(cell, DAY, value) for cell, value in values.items()], DAILY_SCHEMA
    )
    estimates_df = fill_from_neighbours(
        spark.createDataFrame([(cell,) for cell in target_cells], "cell BIGINT"),
        daily_df,
    )
    actual = estimates_df.withColumn("task", F.spark_partition_id()).collect()

    rings = {}
    for ring in range(1, 5):
        frontier = {
            neighbor
            for cell in values
            for neighbor in offset_cells(cell, NEIGHBORHOOD_OFFSETS)
        } - values.keys()
        values |= {
            cell: fmean(
                values[neighbor]
                for neighbor in offset_cells(cell, NEIGHBORHOOD_OFFSETS)
                if neighbor in values
            )
            for cell in frontier
        }
        rings |= dict.fromkeys(frontier, ring)

    assert sorted((row.cell, row.ring) for row in actual) == sorted(
        (c, rings[c]) for c in target_cells if c in rings
    )
    assert {row.ring for row in actual} == {1, 2, 3, 4}
    assert [row.mean_c for row in actual] == pytest.approx(
        [values[row.cell] for row in actual]
    )
    assert len({row.task for row in actual}) > 4


def test_frost_clustering_crosses_tile_boundaries_and_parallelizes_single_date(
    spark, unmerged_tasks, monkeypatch
):
    partition_counts = []

    def spy_connected_components(edges):
        partition_counts.append(edges.select(F.spark_partition_id()).distinct().count())
        return connected_components(edges)

    monkeypatch.setattr(clusters, "connected_components", spy_connected_components)
    frost_temps = {
        cell: -1.0 - cell % 29 for cell in sample_cells_near_corners(0.6, seed=3)
    }
    daily_df = spark.createDataFrame(
        [(cell, DAY, value) for cell, value in frost_temps.items()], DAILY_SCHEMA
    )
    # One hotel on each side of the equator and the prime meridian.
    hotels = [(1, 0.1, 0.1), (2, -0.1, 0.1), (3, 0.1, -0.1), (4, -0.1, -0.1)]
    hotel_cells = set(
        offset_cells(512 * GRID_SIZE + 512, [(0, 0), (-1, 0), (0, -1), (-1, -1)])
    )
    regions_df = clusters.find_frost_regions(
        daily_df,
        spark.createDataFrame(hotels, "id BIGINT, latitude DOUBLE, longitude DOUBLE"),
    )

    expected_regions = reference_components(
        (cell, neighbor)
        for cell in frost_temps
        for neighbor in [cell, *offset_cells(cell, EDGE_OFFSETS)]
        if neighbor in frost_temps
    )
    assert sorted(
        (row.cells, row.min_c, row.hotel_count) for row in regions_df.collect()
    ) == sorted(
        (
            len(region),
            min(frost_temps[cell] for cell in region),
            len(region & hotel_cells),
        )
        for region in expected_regions
    )
    assert hotel_cells & frost_temps.keys() and partition_counts[0] > 4
