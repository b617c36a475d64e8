"""Geocode offline from a gazetteer: a table of ``address_query``, ``lat`` and ``lng`` from mixed sources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import first_matching_label
from thermotel.functions.earth import is_valid_position
from thermotel.functions.text import normalize_text
from thermotel.operators.skew import salted_join
from thermotel.operators.typos import find_one_edit_pairs


def filter_valid_entries(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.filter(
        F.col("address_query").isNotNull() & is_valid_position("lat", "lng")
    )


def deduplicate_entries(gazetteer: DataFrame) -> DataFrame:
    """Return one row per address with an ``ambiguous`` flag and, if unambiguous, its ``lat`` and ``lng``."""
    is_ambiguous = (F.min("lat") != F.max("lat")) | (F.min("lng") != F.max("lng"))
    coordinates = (
        F.when(~is_ambiguous, F.min(name)).alias(name) for name in ("lat", "lng")
    )
    return (
        filter_valid_entries(gazetteer)
        .groupBy("address_query")
        .agg(is_ambiguous.alias("ambiguous"), *coordinates)
    )


def find_conflicts(gazetteer: DataFrame) -> DataFrame:
    """Return the addresses rejected for conflicting positions, with the position count and bounding box."""
    return (
        filter_valid_entries(gazetteer)
        .distinct()
        .groupBy("address_query")
        .agg(
            F.count("*").alias("positions"),
            F.min("lat").alias("south"),
            F.min("lng").alias("west"),
            F.max("lat").alias("north"),
            F.max("lng").alias("east"),
        )
        .filter(F.col("positions") > 1)
    )


@dataclass(frozen=True)
class Gazetteer:
    """Exact-match geocoder. The outcome is ``hit``, ``miss``, or ``ambiguous`` if the entries conflict."""

    entries: DataFrame

    def __call__(self, queries: DataFrame) -> DataFrame:
        is_ambiguous = F.col("ambiguous")
        outcome = first_matching_label(
            [(is_ambiguous, "ambiguous"), (~is_ambiguous, "hit")], otherwise="miss"
        )
        joined = queries.join(
            deduplicate_entries(self.entries), "address_query", "left"
        )
        return joined.select("address_query", outcome.alias("outcome"), "lat", "lng")


@dataclass(frozen=True)
class FuzzyGazetteer:
    """Fuzzy-match geocoder that ignores case and whitespace and tolerates one typo.

    Results also include the ``matched_text`` and its edit distance, ``edits``. Matches are ranked by edit
    distance, then by text and position, so the result doesn't depend on the order of the entries.
    """

    entries: DataFrame

    def __call__(self, queries: DataFrame) -> DataFrame:
        entry = F.struct(F.col("address_query").alias("matched_text"), "lat", "lng")
        entries = filter_valid_entries(self.entries).withColumn(
            "text", normalize_text("address_query")
        )
        unique_entries = entries.groupBy("text").agg(F.min(entry).alias("entry"))
        normalized_queries = queries.withColumn("text", normalize_text("address_query"))

        query_texts = normalized_queries.select("text").distinct()
        exact_matches = query_texts.join(unique_entries, "text").select(
            "text", F.lit(0).alias("edits"), "entry"
        )
        fuzzy_matches = (
            find_one_edit_pairs(
                query_texts.join(unique_entries, "text", "left_anti"),
                unique_entries.select("text"),
            )
            .join(unique_entries.withColumnRenamed("text", "other_text"), "other_text")
            .groupBy("text")
            .agg(F.lit(1).alias("edits"), F.min("entry").alias("entry"))
        )
        outcome = F.when(F.col("edits").isNull(), "miss").otherwise("hit")
        joined = salted_join(
            normalized_queries, exact_matches.unionByName(fuzzy_matches), "text", "left"
        )
        return joined.select(
            "address_query", outcome.alias("outcome"), "edits", "entry.*"
        )
