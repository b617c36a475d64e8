"""Entry points for address queries, geocoding backends and geocoding quality reports."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.geocoding import gazetteer, reports, web
from thermotel.geocoding.addresses import with_address_query, with_country_name
from thermotel.geocoding.lookup import Geocoding
from thermotel.operators import hotels
from thermotel.plans.common import build_recorded_geocoding
from thermotel.sources.dataset import Dataset

log = logging.getLogger(__name__)


def country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the display name for each hotel's country code."""
    data = Dataset(spark, data_dir)
    return with_country_name(data.hotels, data.countries).select(
        "id", "country", "country_name"
    )


def address_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's geocoding query and the rule used to build it."""
    data = Dataset(spark, data_dir)
    hotel_queries = with_address_query(data.hotels, data.countries)
    return hotel_queries.select(
        "id", "country", "city", "address", "rule", "address_query"
    )


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocoding outcome for each distinct hotel address, with coordinates on success."""
    data = Dataset(spark, data_dir)
    return build_recorded_geocoding(data).answers(data.hotels)


def geocode_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode hotels with missing coordinates via the service at ``GEOCODER_URL``, using ``GEOCODER_KEY``.

    If no URL is set, perform a dry run that lists the planned requests as ``not_sent``.
    """
    data = Dataset(spark, data_dir)
    url = os.environ.get(web.URL_ENV_VAR)
    if not url:
        log.warning("%s is not set, so no request is sent", web.URL_ENV_VAR)
    geocoding = Geocoding(web.web_service(url) if url else web.dry_run, data.countries)
    return geocoding.answers(data.hotels.filter(hotels.needs_geocoding()))


def geocode_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode hotels with missing coordinates offline. Queries with conflicting entries are marked ``ambiguous``."""
    data = Dataset(spark, data_dir)
    geocoding = Geocoding(gazetteer.Gazetteer(data.gazetteer), data.countries)
    geocoded = hotels.overwrite_coordinates(
        geocoding.locate(data.hotels.filter(hotels.needs_geocoding()))
    )
    outcome = F.coalesce("outcome", F.lit("miss")).alias("outcome")
    return geocoded.select("id", "address_query", outcome, "latitude", "longitude")


def gazetteer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gazetteer addresses rejected for conflicting coordinates, with the spread of those coordinates."""
    return gazetteer.find_conflicts(Dataset(spark, data_dir).gazetteer)


def geocode_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best gazetteer match within edit distance 1 for each hotel address that needs geocoding."""
    data = Dataset(spark, data_dir)
    geocoding = Geocoding(gazetteer.FuzzyGazetteer(data.gazetteer), data.countries)
    matches = geocoding.answers(data.hotels.filter(hotels.needs_geocoding()))
    return matches.select("address_query", "matched_text", "edits", "lat", "lng")


def geocode_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coordinate repair outcomes by address type, and the requests saved by deduplicating queries."""
    data = Dataset(spark, data_dir)
    return reports.compute_hit_rates(
        data.hotels, data.countries, data.geocoder_responses
    )


def geocode_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distance between geocoded and known hotel coordinates by address type."""
    data = Dataset(spark, data_dir)
    return reports.accuracy(data.hotels, data.countries, data.geocoder_responses)
