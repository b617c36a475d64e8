import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import rows
from thermotel.functions.geohash import ALPHABET, CELLS, Grid
from thermotel.operators.cells import with_geohash


def reference_geohash(lat: float, lng: float, precision: int) -> str:
    ranges, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for bit_index in range(5 * precision):
        bounds = ranges[bit_index % 2]
        value = (lng, lat)[bit_index % 2]
        midpoint = sum(bounds) / 2
        bits += "1" if value >= midpoint else "0"
        bounds[value < midpoint] = midpoint
    return "".join(ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, len(bits), 5))


def hashes(spark, points, precision=4, schema="lat DOUBLE, lng DOUBLE", strict=False):
    df = with_geohash(
        spark.createDataFrame(points, schema), precision=precision, strict=strict
    )
    return [row.geohash for row in df.collect()]


def test_published_examples(spark):
    assert hashes(spark, [(57.64911, 10.40744)], 11) == ["u4pruydqqvj"]
    assert hashes(spark, [(42.6, -5.6)], 5) == ["ezs42"]


def test_midpoints_map_to_northeast_cell_and_corners_stay_in_bounds(spark):
    points = [
        (0.0, 0.0),
        (-0.0, -0.0),
        (-1e-20, -1e-20),
        (-5e-324, -5e-324),
        (90.0, 180.0),
        (-90.0, -180.0),
    ]
    assert hashes(spark, points) == ["s000", "s000", "7zzz", "7zzz", "zzzz", "0000"]


def test_float_columns_are_encoded_at_single_precision(spark):
    assert hashes(spark, [(44.999999, 10.0)]) == ["spzp"]
    assert hashes(spark, [(44.999999, 10.0)], schema="lat FLOAT, lng FLOAT") == ["u0p0"]


def test_invalid_coordinates_return_null_geohash(spark):
    assert (
        hashes(
            spark,
            [
                (None, 10.0),
                (10.0, None),
                (91.0, 10.0),
                (math.nan, 10.0),
                (0.0, -math.inf),
            ],
        )
        == [None] * 5
    )


@pytest.mark.parametrize("lat", [91.0, math.nan])
def test_strict_mode_fails_on_invalid_but_not_on_missing_coordinates(spark, lat):
    assert hashes(spark, [(None, 10.0), (0.0, 0.0)], strict=True) == [None, "s000"]
    with pytest.raises(Exception, match="invalid position"):
        hashes(spark, [(lat, 10.0)], strict=True)


@pytest.mark.parametrize("precision", [0, 13])
def test_rejects_out_of_range_precision(precision):
    with pytest.raises(ValueError):
        Grid(precision)


def test_all_precisions_match_reference_at_and_near_cell_boundaries(spark):
    boundaries = [(-90 + n * 180 / 1024, -180 + n * 360 / 1024) for n in range(1, 1024)]
    points = [
        (math.nextafter(lat, lat + d), math.nextafter(lng, lng - d))
        for lat, lng in boundaries
        for d in (-1, 0, 1)
    ]
    df = spark.createDataFrame(points, "lat DOUBLE, lng DOUBLE")
    for precision in range(1, 13):
        df = with_geohash(df, precision=precision, into=f"hash_{precision}")
    for lat, lng, *geohashes in df.collect():
        assert geohashes == [
            reference_geohash(lat, lng, 12)[:precision] for precision in range(1, 13)
        ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    points=st.lists(
        st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=100, max_size=200
    )
)
def test_point_lies_within_its_cell_and_parent_cell(spark, points):
    fine_grid, coarse_grid = Grid(7), Grid(2)
    df = spark.createDataFrame(points, "lat DOUBLE, lng DOUBLE").withColumn(
        "cell", fine_grid.cell("lat", "lng")
    )
    df = df.withColumn("parent", fine_grid.parent("cell", coarse_grid))
    bbox_columns = fine_grid.bounds("cell").values()
    result_df = df.select(
        "lat",
        "lng",
        fine_grid.geohash("cell"),
        coarse_grid.geohash("parent"),
        *bbox_columns,
    )
    for lat, lng, geohash, parent, south, west, north, east in result_df.collect():
        assert (geohash, parent) == (
            reference_geohash(lat, lng, 7),
            reference_geohash(lat, lng, 2),
        )
        assert south <= lat <= north and west <= lng <= east


@pytest.mark.parametrize(
    ("position", "wanted"),
    [
        ((90.0, 180.0), "bpbn bpbp zzzw zzzx zzzy zzzz"),
        ((-90.0, -180.0), "0000 0001 0002 0003 pbpb pbpc"),
        ((0.0, 0.0), "7zzz ebpb ebpc kpbp kpbr s000 s001 s002 s003"),
        ((None, 0.0), ""),
    ],
)
def test_neighbors_wrap_across_antimeridian_but_not_poles(spark, position, wanted):
    cell_df = spark.createDataFrame([position], "lat DOUBLE, lng DOUBLE").withColumn(
        "cell", CELLS.cell("lat", "lng")
    )
    neighbors_df = cell_df.select(F.explode(CELLS.around("cell")).alias("cell")).select(
        CELLS.geohash("cell")
    )
    assert rows(neighbors_df) == [(geohash,) for geohash in wanted.split()]
