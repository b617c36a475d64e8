"""Data quality checks for catching hotel catalog errors before they affect the enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import first_matching_label
from thermotel.functions.earth import distance_km, is_valid_position
from thermotel.functions.text import is_blank
from thermotel.geocoding.addresses import country_code
from thermotel.geocoding.lookup import Geocoding
from thermotel.operators.hotels import (
    has_coordinates,
    get_located_hotels,
    placed_hotels,
    repair_hotels,
    with_cell,
)
from thermotel.operators.ordering import compute_exact_quantiles
from thermotel.operators.proximity import find_k_nearest
from thermotel.operators.skew import salted_join
from thermotel.operators.weather import assign_reading_cells
from thermotel.schemas import HOTEL_COLUMNS
from thermotel.sources.hotel_csv import has_seven_fields, parse_hotel_line

_POSITION_COLUMNS = ["latitude", "longitude"]


def validate_hotel_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``raw_line`` into a ``hotel`` struct and add a rejection ``reason``, null if valid.

    Missing or unparseable coordinates do not cause a rejection, since the hotel can be geocoded.
    """
    hotel = F.col("hotel")
    out_of_range = ~hotel["latitude"].between(-90, 90) | ~hotel["longitude"].between(
        -180, 180
    )
    reason = first_matching_label(
        [
            (~has_seven_fields("raw_line"), "field_count"),
            (hotel["id"].isNull(), "no_id"),
            (out_of_range, "out_of_range"),
        ]
    )
    return (
        lines.filter(~is_blank("raw_line"))
        .withColumn("hotel", parse_hotel_line("raw_line"))
        .withColumn("reason", reason)
    )


def find_id_conflicts(hotels: DataFrame) -> DataFrame:
    """Return duplicate ids with their ``differing`` columns and counts of rows, distinct ``versions`` and ``cells``."""
    versions = (
        hotels.filter(F.col("id").isNotNull())
        .groupBy(*HOTEL_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    # A column differs if it has multiple distinct values, or a mix of null and non-null values.
    differing_columns = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in HOTEL_COLUMNS[1:]
    ]
    grouped_by_id = with_cell(versions).groupBy("id")
    return grouped_by_id.agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.concat_ws(",", *differing_columns).alias("differing"),
        F.count_distinct("cell").alias("cells"),
    ).filter(F.col("row_count") > 1)


def find_coordinate_outliers(
    hotels: DataFrame, max_km: float = 50, min_city_rows: int = 5
) -> DataFrame:
    """Return rows more than ``max_km`` from their city's median position, flagging likely swapped coordinates."""
    city_keys = ["town_country", "city"]
    city_hotels = (
        placed_hotels(hotels)
        .filter(F.col("country").isNotNull() & (F.col("city") != ""))
        .select(
            "id",
            "country",
            "city",
            *_POSITION_COLUMNS,
            country_code().alias("town_country"),
        )
    )
    median_specs = {"centre_lat": ("latitude", 0.5), "centre_lng": ("longitude", 0.5)}
    centres = compute_exact_quantiles(
        city_hotels, city_keys, median_specs, interpolate=False
    ).filter(F.col("rows") >= min_city_rows)
    swapped_km = distance_km("longitude", "latitude", "centre_lat", "centre_lng")
    return (
        salted_join(city_hotels, centres, city_keys)
        .select(
            "id",
            "country",
            "city",
            *_POSITION_COLUMNS,
            distance_km(*_POSITION_COLUMNS, "centre_lat", "centre_lng").alias(
                "distance_km"
            ),
            (is_valid_position("longitude", "latitude") & (swapped_km <= max_km)).alias(
                "looks_swapped"
            ),
        )
        .filter(F.col("distance_km") > max_km)
    )


def impute_cities(hotels: DataFrame, max_km: float = 10) -> DataFrame:
    """For each id and position without a city, impute ``city`` and ``country`` from the nearest hotel with a city."""
    valid_hotels = placed_hotels(hotels)
    missing_city = (
        valid_hotels.filter(F.col("id").isNotNull() & is_blank("city"))
        .select("id", *_POSITION_COLUMNS)
        .distinct()
    )
    label = F.struct(
        "city", F.col("country").isNull().alias("lacks_country"), "country"
    )
    known_cities = (
        valid_hotels.filter(~is_blank("city"))
        .groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
        .agg(F.min(label).alias("label"))
    )
    query_points = missing_city.select(*_POSITION_COLUMNS).distinct()
    nearest = find_k_nearest(
        query_points,
        known_cities,
        _POSITION_COLUMNS,
        1,
        max_km,
        ties=["label", "distance_km"],
    )
    nearest = nearest.select(
        *_POSITION_COLUMNS, "label.city", "label.country", "distance_km"
    )
    return salted_join(missing_city, nearest, _POSITION_COLUMNS, "left").select(
        "id", *_POSITION_COLUMNS, "city", "country", "distance_km"
    )


def reconcile_row_counts(
    hotels: DataFrame, weather: DataFrame, geocoding: Geocoding
) -> DataFrame:
    """Count each country's input rows by enrichment outcome, including dropped rows."""
    country = country_code().alias("country")
    repair_outcome = F.when(has_coordinates(), "repaired").otherwise("failed")
    outcomes = (
        get_located_hotels(hotels)
        .select(country, F.lit("located").alias("fate"), "cell")
        .union(repair_hotels(hotels, geocoding).select(country, repair_outcome, "cell"))
        .union(
            hotels.filter(F.col("id").isNull() & ~has_coordinates()).select(
                country, F.lit("dropped"), F.lit(None)
            )
        )
    )
    weather_cells = (
        assign_reading_cells(weather)
        .select("cell", F.lit(True).alias("has_weather"))
        .distinct()
    )
    row_count = F.col("count")
    return (
        outcomes.groupBy("country", "fate", "cell")
        .count()
        .join(weather_cells, "cell", "left")
        .groupBy("country")
        .agg(
            F.sum(row_count).alias("total"),
            *(
                F.sum(F.when(F.col("fate") == outcome, row_count).otherwise(0)).alias(
                    outcome
                )
                for outcome in ("located", "repaired", "failed", "dropped")
            ),
            F.sum(F.when(F.col("has_weather"), row_count).otherwise(0)).alias(
                "with_weather"
            ),
        )
    )
