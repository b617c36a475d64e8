"""Geocoding hit rate and accuracy by address type, computed from the service's recorded responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.functions.earth import distance_km, is_valid_position
from thermotel.functions.geohash import CELLS
from thermotel.geocoding.addresses import with_address_query
from thermotel.geocoding.service import judge_replies
from thermotel.operators.hotels import needs_geocoding, placed_hotels
from thermotel.operators.ordering import compute_exact_quantiles
from thermotel.operators.skew import salted_join
from thermotel.sources.scratch import materialize


def compute_hit_rates(
    hotels: DataFrame, countries: DataFrame, responses: DataFrame
) -> DataFrame:
    """Summarize the lookups for hotels that need geocoding, by ``rule`` and ``outcome``.

    ``hotel_rows`` minus ``queries`` is the number of requests saved by deduplicating the queries.
    """
    with_queries = with_address_query(hotels.filter(needs_geocoding()), countries)
    query_counts = with_queries.groupBy("rule", "address_query").agg(
        F.count("*").alias("hotel_rows")
    )
    classified = judge_replies(query_counts.join(responses, "address_query", "left"))
    outcome = F.when(F.col("address_query").isNull(), "no_query").otherwise(
        F.col("outcome")
    )
    return classified.groupBy("rule", outcome.alias("outcome")).agg(
        F.sum("hotel_rows").alias("hotel_rows"),
        F.count("address_query").alias("queries"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def accuracy(
    hotels: DataFrame, countries: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compare geocoded and known hotel positions per ``rule``: distance error and number of geohash cell matches."""
    with_queries = with_address_query(placed_hotels(hotels), countries)
    ground_truth = with_queries.select(
        "address_query", "rule", "latitude", "longitude", "cell"
    )
    geocoded = (
        judge_replies(responses)
        .filter(is_valid_position("lat", "lng"))
        .select("address_query", "lat", "lng")
    )
    pairs = salted_join(ground_truth, geocoded, "address_query")
    errors = materialize(
        pairs.select(
            "rule",
            distance_km("latitude", "longitude", "lat", "lng").alias("km"),
            (F.col("cell") == CELLS.cell("lat", "lng")).alias("same_cell"),
        )
    )
    quantiles = compute_exact_quantiles(
        errors, ["rule"], {"median_km": ("km", 0.5), "p90_km": ("km", 0.9)}
    )
    cell_matches = errors.groupBy("rule").agg(
        F.count_if("same_cell").alias("same_cell")
    )
    report = quantiles.join(cell_matches, "rule").withColumnRenamed("rows", "compared")
    return report.select("rule", "compared", "same_cell", "median_km", "p90_km")
