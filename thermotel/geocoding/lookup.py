"""Geocode a table of hotels with any geocoder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.geocoding.addresses import distinct_queries, with_address_query
from thermotel.operators.skew import salted_join
from thermotel.sources.scratch import materialize

# A geocoder takes distinct, non-null ``address_query`` rows and returns one result for each.
# ``outcome`` is the lookup status; ``lat`` and ``lng`` are null if no position was found.
Geocoder = Callable[[DataFrame], DataFrame]
GEOCODE_RESULT_SCHEMA = "address_query STRING, outcome STRING, lat DOUBLE, lng DOUBLE"


@dataclass(frozen=True)
class Geocoding:
    """A geocoder and the country name lookup table used to build its queries."""

    geocoder: Geocoder
    countries: DataFrame

    def queries(self, hotels: DataFrame) -> DataFrame:
        return distinct_queries(with_address_query(hotels, self.countries))

    def answers(self, hotels: DataFrame) -> DataFrame:
        """Geocode each distinct query once. If either coordinate is missing, both are set to null."""
        has_coordinates = F.col("lat").isNotNull() & F.col("lng").isNotNull()
        coordinates = {
            name: F.when(has_coordinates, F.col(name)) for name in ("lat", "lng")
        }
        return self.geocoder(self.queries(hotels)).withColumns(coordinates)

    def locate(self, hotels: DataFrame) -> DataFrame:
        """Add each row's query and the geocoded ``outcome``, ``lat`` and ``lng``; all null if it has no query."""
        # Materialize, because the rows are reused to build the queries, to detect hot keys, and in the join.
        with_queries = materialize(with_address_query(hotels, self.countries))
        results = self.geocoder(distinct_queries(with_queries)).select(
            "address_query", "outcome", "lat", "lng"
        )
        return salted_join(
            with_queries, results, "address_query", "left", spread_by=hotels.columns
        )
