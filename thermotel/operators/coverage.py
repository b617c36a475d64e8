"""Coverage metrics for the join between hotels and weather readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import first_matching_label
from thermotel.functions.dates import day_bit, day_block, reading_date
from thermotel.functions.earth import is_valid_position
from thermotel.functions.geohash import Grid
from thermotel.functions.readings import has_valid_position_and_date
from thermotel.operators.hotel_reports import get_distinct_hotel_cells
from thermotel.operators.hotels import placed_hotels
from thermotel.operators.skew import salted_join
from thermotel.operators.weather import assign_reading_cells, usable_readings
from thermotel.sources.scratch import materialize


def _join_row_count() -> Column:
    """Return a cell's left join row count: one row per hotel row and day, or per hotel row if it has no weather."""
    return F.col("hotel_rows") * F.greatest("days", F.lit(1))


def compute_hotel_coverage(prepared_hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Return covered days, missing days and a ``status`` per id and cell, relative to all dates with usable weather."""
    date_bitmaps = materialize(
        usable_readings(weather)
        .groupBy("cell", day_block("reading_date").alias("block"))
        .agg(
            F.bit_or(day_bit("reading_date")).alias("dates"),
            F.min("reading_date").alias("first_date"),
            F.max("reading_date").alias("last_date"),
        )
    )
    day_count = F.coalesce(F.sum(F.bit_count("dates")), F.lit(0))
    total_days = (
        date_bitmaps.groupBy("block")
        .agg(F.bit_or("dates").alias("dates"))
        .select(day_count)
        .first()[0]
    )
    cell_coverage = date_bitmaps.groupBy("cell").agg(
        day_count.alias("days"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    days_covered = F.coalesce("days", F.lit(0))
    status = first_matching_label(
        [
            (F.col("cell").isNull(), "no_position"),
            (days_covered == 0, "no_weather"),
            (days_covered < total_days, "partial"),
        ],
        otherwise="full",
    )
    return salted_join(
        get_distinct_hotel_cells(prepared_hotels), cell_coverage, "cell", "left"
    ).select(
        "id",
        "cell",
        days_covered.alias("days_covered"),
        (total_days - days_covered).alias("days_missing"),
        "first_date",
        "last_date",
        status.alias("status"),
    )


def compute_cell_coverage(hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the hotel rows, readings, sites, dates and expected join output rows for each cell."""
    site_bitmaps = (
        weather.filter(is_valid_position("lat", "lng"))
        .withColumn("date", reading_date())
        .groupBy("lat", "lng", day_block("date").alias("block"))
        .agg(F.count("*").alias("readings"), F.bit_or(day_bit("date")).alias("dates"))
    )
    # Use grouping sets to count distinct sites and distinct dates in a single scan.
    site_keys = ["cell", "lat", "lng"]
    block_keys = ["cell", "block"]
    is_site_row = F.col("lat").isNotNull()
    weather_counts = (
        assign_reading_cells(site_bitmaps)
        .groupingSets([site_keys, block_keys], "cell", "lat", "lng", "block")
        .agg(F.sum("readings").alias("readings"), F.bit_or("dates").alias("dates"))
        .select(
            "cell",
            F.when(is_site_row, F.col("readings")).alias("readings"),
            F.when(is_site_row, 1).alias("sites"),
            F.when(~is_site_row, F.bit_count("dates")).alias("days"),
        )
    )
    hotel_counts = placed_hotels(hotels).select("cell", F.lit(1).alias("hotel_rows"))
    count_columns = ("hotel_rows", "readings", "sites", "days")
    kind = first_matching_label(
        [
            (F.col("readings") == 0, "hotels_only"),
            (F.col("hotel_rows") == 0, "weather_only"),
        ],
        "both",
    )
    return (
        weather_counts.unionByName(hotel_counts, allowMissingColumns=True)
        .groupBy("cell")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
        .withColumns({"joined_rows": _join_row_count(), "kind": kind})
    )


def sweep_geohash_precision(
    hotels: DataFrame, weather: DataFrame, max_precision: int = 8
) -> DataFrame:
    """Count the hotel cells, weather cells, matched hotels and join output rows at each geohash precision."""
    finest_grid = Grid(max_precision)
    parent_cells = (
        F.struct(
            F.lit(precision).alias("hash_length"),
            finest_grid.parent("finest", Grid(precision)).alias("cell"),
        )
        for precision in range(1, max_precision + 1)
    )
    exploded_parents = F.inline(F.array(*parent_cells))
    # Pre-aggregate at the finest precision so that only aggregated rows are replicated to the other precisions.
    day_counts = (
        weather.filter(has_valid_position_and_date())
        .withColumn("date", reading_date())
        .groupBy(
            finest_grid.cell("lat", "lng").alias("finest"),
            day_block("date").alias("block"),
        )
        .agg(F.bit_or(day_bit("date")).alias("dates"))
        .select(exploded_parents, "block", "dates")
        .groupBy("hash_length", "cell", "block")
        .agg(F.bit_count(F.bit_or("dates")).alias("days"))
        .select("hash_length", "cell", "days", F.lit(0).alias("hotel_rows"))
    )
    hotel_rows = (
        placed_hotels(hotels)
        .select(finest_grid.cell("latitude", "longitude").alias("finest"))
        .select(exploded_parents, F.lit(0).alias("days"), F.lit(1).alias("hotel_rows"))
    )
    metrics = {
        "hotel_cells": F.count_if(F.col("hotel_rows") > 0),
        "weather_cells": F.count_if(F.col("days") > 0),
        "matched_hotels": F.sum(F.when(F.col("days") > 0, F.col("hotel_rows"))),
        "joined_rows": F.sum(_join_row_count()),
    }
    metrics_by_precision = (
        day_counts.unionByName(hotel_rows)
        .groupBy("hash_length", "cell")
        .agg(F.sum("days").alias("days"), F.sum("hotel_rows").alias("hotel_rows"))
        .groupBy("hash_length")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    all_precisions = hotels.sparkSession.range(1, max_precision + 1).select(
        F.col("id").cast("int").alias("hash_length")
    )
    return all_precisions.join(metrics_by_precision, "hash_length", "left").fillna(
        0, subset=list(metrics)
    )
