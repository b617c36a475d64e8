"""Clustering based on connected components: duplicate listings, hotel districts and frost regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import round_for_comparison
from thermotel.functions.geohash import CELLS, Grid
from thermotel.functions.text import normalize_without_spaces
from thermotel.operators.components import connected_components
from thermotel.operators.hotels import placed_hotels
from thermotel.operators.proximity import (
    build_connectivity_edges,
    join_within_distance,
    with_microcluster,
)
from thermotel.operators.skew import salted_join
from thermotel.operators.typos import group_one_edit_matches
from thermotel.sources.scratch import materialize

_POSITION_COLUMNS = ["latitude", "longitude"]
# 32 tiles of 32,768 cells each: large enough that few regions cross a tile boundary.
_FROST_TILE_GRID = Grid(1)


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in ``edges`` with its component's smallest id (``group_id``) and ``group_size``."""
    members = connected_components(edges).withColumnRenamed("node", "id")
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(members, groups, "component").drop("component")


def find_duplicate_groups(hotels: DataFrame, max_km: float = 0.2) -> DataFrame:
    """Return the ids of duplicate hotel listings, with their ``group_id`` and ``group_size``.

    Two listings match if they lie within ``max_km`` and their names, ignoring case and spaces, are at most
    one edit apart. Matches are grouped transitively. ``family`` is the blocking key: each name has its own block
    and may share others with spelling variants. All names in a block match, so only distance needs checking.
    """
    listings = (
        placed_hotels(hotels)
        .select(
            "id", *_POSITION_COLUMNS, normalize_without_spaces("name").alias("text")
        )
        .filter(F.col("id").isNotNull() & (F.col("text") != ""))
    )
    fuzzy_blocks = salted_join(
        listings, group_one_edit_matches(listings.select("text").distinct()), "text"
    )
    # Fuzzy blocking keys start with a 1-based position, so the "0:" prefix can't collide with them.
    exact_blocks = listings.withColumn("family", F.concat(F.lit("0:"), "text"))
    block_members = materialize(exact_blocks.unionByName(fuzzy_blocks).drop("text"))
    edges = build_connectivity_edges(block_members, max_km, within=["family"])
    return _label_components(edges.filter(F.col("src") != F.col("dst")))


def cluster_districts(
    positions: DataFrame, max_km: float = 0.3, min_neighbours: int = 4
) -> DataFrame:
    """Cluster hotel positions with DBSCAN, and return each ``id`` with its ``role`` and ``district_id``.

    A ``core`` hotel has at least ``min_neighbours`` others within ``max_km``. Neighbouring cores share a
    district, identified by their smallest id. A ``border`` hotel takes the smallest ``district_id`` among its
    core neighbours. All other hotels are ``noise``.

    Hotels in a dense microcluster are cores without any pairwise comparison. Neighbours are counted only for the
    few hotels in each sparse microcluster, so the number of pairs grows linearly however dense a city is.
    """
    points = positions.groupBy(*_POSITION_COLUMNS).agg(
        F.min("id").alias("id"), F.count("*").alias("hotels")
    )
    points = with_microcluster(points, max_km)
    microcluster_density = points.groupBy("huddle").agg(
        (F.sum("hotels") > min_neighbours).alias("is_packed")
    )
    points = materialize(
        salted_join(points, microcluster_density, "huddle").drop("huddle")
    )

    sparse_points = points.filter(~F.col("is_packed")).select(
        F.col("id").alias("sparse_id"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lng"),
    )
    neighbourhoods = join_within_distance(
        points.drop("is_packed"), sparse_points, max_km
    ).groupBy(F.col("sparse_id").alias("id"))
    neighbourhoods = neighbourhoods.agg(
        (F.sum("hotels") > min_neighbours).alias("is_surrounded")
    )
    is_core = F.col("is_packed") | F.col("is_surrounded")
    points = materialize(
        points.join(neighbourhoods, "id", "left").select(
            "id", *_POSITION_COLUMNS, is_core.alias("is_core")
        )
    )

    core_points = points.filter("is_core").drop("is_core")
    labelled_cores = core_points.join(
        _label_components(build_connectivity_edges(core_points, max_km)), "id"
    )
    core_points = materialize(
        labelled_cores.select(
            *_POSITION_COLUMNS, F.col("group_id").alias("district_id")
        )
    )
    non_core_points = points.filter(~F.col("is_core")).select(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lng")
    )
    border_points = (
        join_within_distance(core_points, non_core_points, max_km)
        .groupBy(F.col("lat").alias("latitude"), F.col("lng").alias("longitude"))
        .agg(F.min("district_id").alias("district_id"))
    )
    roles = core_points.withColumn("role", F.lit("core")).unionByName(
        border_points.withColumn("role", F.lit("border"))
    )
    assignments = salted_join(
        positions.select("id", *_POSITION_COLUMNS), roles, _POSITION_COLUMNS, "left"
    )
    return assignments.select(
        "id", F.coalesce("role", F.lit("noise")).alias("role"), "district_id"
    )


def find_frost_regions(daily: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return each day's connected regions of cells below freezing, with their size, lowest mean and hotel count.

    Cells are connected if they share a side, including across the antimeridian. A region is identified by its
    smallest geohash.
    """
    day_offset = F.unix_date("reading_date").cast("long") * CELLS.size
    frost_cells = materialize(
        daily.filter(round_for_comparison("mean_c") < 0).withColumn(
            "node", day_offset + F.col("cell")
        )
    )

    # Each cell emits its four sides, keyed by the cell south or west of the side. Cells sharing a key form an edge.
    sides = [
        F.struct(
            CELLS.shifted("cell", north, east).alias("anchor"),
            F.lit(is_horizontal).alias("is_level"),
        )
        for north, east, is_horizontal in (
            (0, 0, True),
            (-1, 0, True),
            (0, 0, False),
            (0, -1, False),
        )
    ]
    # Partition edges by date and tile, so the first contraction pass leaves only links across tile boundaries.
    edges = (
        frost_cells.select("reading_date", "node", F.inline(F.array(*sides)))
        .filter(F.col("anchor").isNotNull())
        .withColumn("tile", CELLS.parent("anchor", _FROST_TILE_GRID))
        .repartition("reading_date", "tile")
        .groupBy("reading_date", "tile", "anchor", "is_level")
        .agg(F.min("node").alias("src"), F.max("node").alias("dst"))
    )
    labelled_cells = frost_cells.join(connected_components(edges), "node")

    regions = labelled_cells.groupBy("reading_date", "component").agg(
        F.min(CELLS.geohash("cell")).alias("region_id"),
        F.count("*").alias("cells"),
        F.min("mean_c").alias("min_c"),
    )
    hotel_counts = _count_hotels_per_region(
        labelled_cells.select("cell", "component"), hotels
    )
    return (
        regions.join(hotel_counts, "component", "left")
        .drop("component")
        .fillna({"hotel_count": 0})
    )


def _count_hotels_per_region(region_cells: DataFrame, hotels: DataFrame) -> DataFrame:
    """Count distinct hotel ids per ``component``. Single-cell ids, the vast majority, are pre-aggregated by cell."""
    hotel_cells = (
        placed_hotels(hotels).filter(F.col("id").isNotNull()).select("id", "cell")
    )
    is_multi_cell = F.min("cell") != F.max("cell")
    hotel_extents = hotel_cells.groupBy("id").agg(
        F.min("cell").alias("cell"), is_multi_cell.alias("is_scattered")
    )
    counts_per_cell = (
        hotel_extents.filter(~F.col("is_scattered"))
        .groupBy("cell")
        .agg(F.count("*").alias("hotels"))
    )
    multi_cell_hotels = hotel_cells.distinct().join(
        hotel_extents.filter("is_scattered"), "id", "left_semi"
    )

    single_cell_counts = region_cells.join(counts_per_cell, "cell").select(
        "component", "hotels"
    )
    multi_cell_ids = (
        salted_join(multi_cell_hotels, region_cells, "cell")
        .select("component", "id")
        .distinct()
    )
    return (
        single_cell_counts.unionByName(
            multi_cell_ids.select("component", F.lit(1).alias("hotels"))
        )
        .groupBy("component")
        .agg(F.sum("hotels").alias("hotel_count"))
    )
