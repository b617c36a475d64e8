"""Hotel catalogs maintained from a change data capture (CDC) log whose changes may arrive out of order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.geocoding.lookup import Geocoding
from thermotel.operators.hotels import (
    has_coordinates,
    get_located_hotels,
    repair_hotels,
    union_hotels,
)
from thermotel.operators.ordering import latest
from thermotel.operators.skew import with_file_row_index
from thermotel.schemas import GEOCODED_HOTELS_SCHEMA, HOTELS_SCHEMA
from thermotel.sources.partitioned import PartitionedTable
from thermotel.sources.scratch import materialize, scratch_scope
from thermotel.stores.upsert import BucketedTable, get_newer_records, upsert

_VERSION_COLUMNS = ("changed_at", "change_id")
_CDC_METADATA_SCHEMA = "change_id BIGINT, changed_at TIMESTAMP_NTZ, is_deleted BOOLEAN"


class _VersionedHotels:
    """A hotel table that keeps the latest version of each changed id. Deletes are retained as tombstones, so
    an older change that arrives late can't restore a deleted hotel.

    Updates are merge-on-read: a batch only appends its newer versions to a small table of recent changes, which
    readers merge with the base table. :meth:`compact` rewrites the base table only once in many batches.
    """

    batches_per_compaction = 32

    def __init__(
        self, spark: SparkSession, path: str, schema: str, buckets: int | None
    ):
        self.table = BucketedTable(
            spark, path, f"{schema}, {_CDC_METADATA_SCHEMA}", ["id"], buckets
        )
        recent_schema = f"{schema}, {_CDC_METADATA_SCHEMA}, bucket INT, batch INT"
        self._recent = PartitionedTable(
            spark, self.table.folder.path_of("_recent"), recent_schema, ["batch"]
        )

    def hotels(self, apart: bool = False) -> DataFrame:
        """Return the current hotels. ``change_id`` is null for rows unchanged since the initial load.

        With ``apart``, exact duplicate rows are distinguished using :func:`with_file_row_index`.
        """
        return (
            self.versions(apart)
            .filter(~F.col("is_deleted"))
            .drop("changed_at", "is_deleted", "bucket")
        )

    def versions(self, apart: bool = False) -> DataFrame:
        """Return the current rows, including tombstones for deleted ids."""
        base_df = with_file_row_index(self.table.read()) if apart else self.table.read()
        if not self._recent.folder.exists():
            return base_df
        recent_df = latest(self._recent.read().drop("batch"), ["id"], _VERSION_COLUMNS)
        return base_df.join(recent_df, "id", "left_anti").unionByName(
            recent_df, allowMissingColumns=True
        )

    def compact(self) -> None:
        """Upsert the recent versions into the base table. Reads return the same rows before and after each step."""
        if batch_ids := self._recent_batches():
            upsert(
                self.table, self._recent.read().drop("batch"), ["id"], _VERSION_COLUMNS
            )
            # Truncate oldest first: a version left without its successor would shadow the newer one in the base table.
            for batch_id in sorted(batch_ids):
                self._recent.replace(self._recent.read(()), {(batch_id,)})

    def _recent_batches(self) -> set[int]:
        return {
            batch_id for (batch_id,) in self._recent.partitions_of(self._recent.read())
        }

    def _load(self, build_hotels: Callable[[], DataFrame]) -> None:
        cdc_defaults = {
            "change_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "is_deleted": F.lit(False),
        }
        self.table.initialize(
            lambda: self.table.with_bucket(build_hotels().withColumns(cdc_defaults))
        )

    def _merge(
        self, changes_df: DataFrame, enrich: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.table.recover()
        with scratch_scope():
            newer_df = materialize(
                get_newer_records(
                    self.table.with_bucket(changes_df),
                    self.versions(),
                    ["id"],
                    _VERSION_COLUMNS,
                )
            )
            if newer_df.isEmpty():
                return
            batch_id = max(self._recent_batches(), default=0) + 1
            self._recent.create(
                enrich(newer_df).withColumn("batch", F.lit(batch_id)), mode="append"
            )
        if batch_id >= self.batches_per_compaction:
            self.compact()


class Catalog(_VersionedHotels):
    """A hotel catalog that stores the source fields unmodified."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        super().__init__(spark, path, HOTELS_SCHEMA, buckets)

    def load(self, hotels: DataFrame) -> None:
        """Run the initial load from ``hotels``, unless the catalog is already loaded."""
        self._load(lambda: hotels)

    def merge(self, changes_df: DataFrame) -> None:
        self._merge(changes_df, lambda df: df)


class GeocodedCatalog(_VersionedHotels):
    """A hotel catalog with coordinates and ``cell``; ``source`` is ``given``, ``geocoded`` or ``failed``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        super().__init__(
            spark,
            path,
            f"{GEOCODED_HOTELS_SCHEMA}, cell BIGINT, source STRING",
            buckets,
        )

    def load(self, hotels: DataFrame, geocoding: Geocoding) -> None:
        """Geocode ``hotels`` and run the initial load. Makes no geocoder requests if the catalog is already loaded."""
        self._load(lambda: _geocode_hotels(hotels, geocoding))

    def merge(self, changes_df: DataFrame, geocoding: Geocoding) -> None:
        """Merge changes, geocoding only newer versions that lack a coordinate. Previous coordinates are never reused."""

        def geocode_changes(newer_df: DataFrame) -> DataFrame:
            geocoded_df = _geocode_hotels(
                newer_df.filter(~F.col("is_deleted")), geocoding
            )
            return geocoded_df.unionByName(
                newer_df.filter("is_deleted"), allowMissingColumns=True
            )

        self._merge(changes_df, geocode_changes)


def _geocode_hotels(hotels: DataFrame, geocoding: Geocoding) -> DataFrame:
    geocode_status = F.when(has_coordinates(), "geocoded").otherwise("failed")
    located_df = get_located_hotels(hotels).withColumn("source", F.lit("given"))
    return union_hotels(
        located_df,
        repair_hotels(hotels, geocoding).withColumn("source", geocode_status),
    )
