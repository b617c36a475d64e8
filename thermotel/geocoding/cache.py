"""A persistent cache of geocoding results that avoids paying for repeated lookups."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.functions.earth import is_valid_position
from thermotel.geocoding.gazetteer import deduplicate_entries
from thermotel.geocoding.lookup import GEOCODE_RESULT_SCHEMA, Geocoder
from thermotel.geocoding.service import LiveService
from thermotel.sources.files import Folder
from thermotel.sources.partitioned import create_empty_df
from thermotel.sources.scratch import split_into_chunks, materialize

_CACHE_SCHEMA = f"{GEOCODE_RESULT_SCHEMA}, source STRING"
LIVE_LOOKUPS_PER_COMMIT = 100_000


class CachedGeocoder:
    """A read-through cache that calls ``geocoder`` only for cache misses and saves results before returning them.

    The cache is append-only and entries are added only for uncached queries, so every step is idempotent.
    Failed lookups are cached if ``keep_failures`` is set, which suits a single resumable run; a long-lived
    cache omits them so they are retried.

    An interruption loses at most ``lookups_per_commit`` in-flight results. By default, only a live service is
    queried in chunks, because a join-based geocoder would rescan its whole table for each chunk.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        geocoder: Geocoder,
        keep_failures: bool = False,
        lookups_per_commit: int | None = None,
    ):
        self.folder = Folder(spark, path)
        self.geocoder = geocoder
        self.keep_failures = keep_failures
        is_live = isinstance(geocoder, LiveService)
        self.lookups_per_commit = lookups_per_commit or (
            LIVE_LOOKUPS_PER_COMMIT if is_live else sys.maxsize
        )

    def entries(self) -> DataFrame:
        """Read the cached results. ``source`` is ``saved`` for seeded entries and ``service`` for geocoded ones."""
        spark = self.folder.spark
        if not self.folder.exists():
            return create_empty_df(spark, _CACHE_SCHEMA)
        return spark.read.schema(_CACHE_SCHEMA).parquet(self.folder.path)

    def seed(self, gazetteer: DataFrame) -> None:
        """Seed the cache with gazetteer addresses that have exactly one valid position."""
        unambiguous = (
            deduplicate_entries(gazetteer)
            .filter(~F.col("ambiguous"))
            .withColumn("outcome", F.lit("ok"))
        )
        self._append(self._missing(unambiguous), "saved")

    def fill(self, queries: DataFrame) -> DataFrame:
        """Geocode and cache the misses among the distinct ``queries``. Return the results that were not cached."""
        is_cacheable = F.lit(self.keep_failures) | F.ifnull(
            is_valid_position("lat", "lng"), F.lit(False)
        )
        uncached = create_empty_df(self.folder.spark, GEOCODE_RESULT_SCHEMA)
        for chunk in split_into_chunks(
            self._missing(queries), "address_query", self.lookups_per_commit
        ):
            results = materialize(self.geocoder(chunk).select(*uncached.columns))
            self._append(results.filter(is_cacheable), "service")
            uncached = uncached.union(results.filter(~is_cacheable))
        return uncached

    def __call__(self, queries: DataFrame) -> DataFrame:
        """Return the same results as the wrapped geocoder, including those that were not cacheable."""
        uncached = self.fill(queries)
        return (
            self.entries()
            .drop("source")
            .join(queries, "address_query", "left_semi")
            .unionByName(uncached)
        )

    def _missing(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.entries().select("address_query"), "address_query", "left_anti"
        )

    def _append(self, results: DataFrame, source: str) -> None:
        entries = results.select(
            "address_query", "outcome", "lat", "lng", F.lit(source).alias("source")
        )
        entries.write.mode("append").parquet(self.folder.path)
