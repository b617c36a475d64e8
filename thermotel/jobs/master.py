"""Deduplicate the catalog into one geocoded master record per hotel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import nulls_last_key, sum_columns
from thermotel.functions.earth import lacks_valid_position
from thermotel.geocoding.lookup import Geocoding
from thermotel.operators.cells import cell_to_geohash
from thermotel.operators.clusters import find_duplicate_groups
from thermotel.operators.hotels import prepare_hotels
from thermotel.schemas import HOTEL_COLUMNS, HOTEL_FIELDS, HOTEL_TEXT_COLUMNS
from thermotel.sources.files import require_paths_absent
from thermotel.sources.scratch import materialize, scratch_scope


def write_master_catalog(
    hotels: DataFrame,
    catalog_path: str,
    id_map_path: str,
    quarantine_path: str,
    geocoding: Geocoding,
) -> DataFrame:
    """Write the master catalog, the ``id`` to ``master_id`` mapping, and the rows with a null id. Return the catalog.

    Ids are merged if their listings are duplicates, based on their source coordinates. Geocoding runs after
    deduplication, so no lookup is wasted on a dropped row. Fails if any output path exists. The catalog is written
    last, so its presence implies that the other two outputs are complete.
    """
    spark = hotels.sparkSession
    require_paths_absent(spark, catalog_path, id_map_path, quarantine_path)
    with scratch_scope():
        listings = materialize(select_best_listings(hotels))
        geocoded = cell_to_geohash(
            prepare_hotels(materialize(build_master_records(listings)), geocoding)
        )
        catalog = geocoded.select(
            "master_id", *HOTEL_FIELDS, "geohash", "id_count", "row_count"
        )
        hotels.filter(F.col("id").isNull()).write.parquet(quarantine_path)
        listings.select("id", "master_id").write.parquet(id_map_path)
        catalog.write.parquet(catalog_path)
    return spark.read.schema(catalog.schema).parquet(catalog_path)


def select_best_listings(hotels: DataFrame) -> DataFrame:
    """Return the best row per id with its ``row_count`` and ``master_id``, the smallest id in its duplicate group."""
    per_id = (
        hotels.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(_best_row_agg(), F.count("*").alias("row_count"))
    )
    with_groups = per_id.join(find_duplicate_groups(hotels), "id", "left")
    return with_groups.select(
        "best.*", "row_count", F.coalesce("group_id", "id").alias("master_id")
    )


def build_master_records(listings: DataFrame) -> DataFrame:
    """Reduce :func:`select_best_listings` to the best row per ``master_id``, with ``id_count`` and total ``row_count``."""
    counts = F.count("*").alias("id_count"), F.sum("row_count").alias("row_count")
    records = listings.groupBy("master_id").agg(_best_row_agg(), *counts)
    return records.select("master_id", "best.*", "id_count", "row_count")


def _best_row_agg() -> Column:
    """Select the best row: prefer a valid position, then the most non-empty text fields, then the smallest values."""
    non_empty_count = sum_columns(
        F.when(F.col(name) != "", 1).otherwise(0) for name in HOTEL_TEXT_COLUMNS
    )
    sort_key = F.struct(
        lacks_valid_position("latitude", "longitude"),
        -non_empty_count,
        nulls_last_key(*HOTEL_COLUMNS),
    )
    return F.min_by(F.struct(*HOTEL_COLUMNS), sort_key).alias("best")
