"""A persisted enrichment result, updated incrementally from late-arriving readings and hotel changes."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.geocoding.lookup import Geocoding
from thermotel.operators.cells import filter_by_cells
from thermotel.operators.enrichment import (
    attach_weather,
    attach_weather_by_date,
    without_weather,
)
from thermotel.operators.weather import assign_reading_cells
from thermotel.schemas import DATE_PARTS, HOTEL_COLUMNS
from thermotel.sources.partitioned import (
    Partition,
    PartitionedTable,
    rebalance_by_partition,
    sort_partitions,
    build_partition_filter,
)
from thermotel.sources.results import NO_DATE, result_table
from thermotel.sources.scratch import materialize, scratch_scope
from thermotel.stores.catalog import GeocodedCatalog
from thermotel.stores.daily import (
    DailyStore,
    get_day_partitions,
    validate_partition_count,
)
from thermotel.stores.deliveries import DeliveryLog

# Broadcast up to this many changed ids (32 MB). Above that, fall back to a shuffle join.
MAX_BROADCAST_IDS = 4_000_000


class PartitionLimitReached(Exception):
    """Raised when an update stops after writing its allowed fraction of partitions and must be rerun."""


class EnrichedStore:
    """The enriched table under ``result/``, stored alongside the small tables that it is derived from.

    Storing the geocoded hotels and daily totals lets an update avoid rereading historical readings or repeating
    geocoder lookups. Hotels with no weather data are omitted unless ``keep_unmatched`` is set.

    Result partitions are listed in a write-ahead manifest, then overwritten in place. If a run crashes before removing
    its manifest, the next readings or hotel update recomputes those partitions first. A ``partition_fraction`` below 1
    deliberately stops an update in the same state, raising :class:`PartitionLimitReached` after writing that fraction.
    """

    def __init__(self, spark: SparkSession, path: str, keep_unmatched: bool = True):
        self.result = result_table(spark, f"{path}/result")
        self.catalog = GeocodedCatalog(spark, f"{path}/hotels")
        self.daily = DailyStore(spark, f"{path}/daily")
        self.messages = DeliveryLog(spark, f"{path}/messages")
        self.keep_unmatched = keep_unmatched
        self._shown_changes = PartitionedTable(
            spark, f"{path}/shown_changes", "change_id BIGINT", []
        )

    def load(
        self,
        hotels: DataFrame,
        geocoding: Geocoding,
        weather_df: DataFrame | None = None,
    ) -> None:
        """Run the initial load, skipping any steps that an earlier call completed."""
        self.catalog.load(hotels, geocoding)
        if weather_df is not None:
            self.daily.load(weather_df)
        self.result.initialize(
            lambda: self._rows(self.daily.means(), self.keep_unmatched), arranged=True
        )

    def add_readings(
        self, feed_df: DataFrame, batch: str, partition_fraction: float = 1.0
    ) -> None:
        """Merge new messages into the daily totals and rewrite only the affected day partitions.

        ``batch`` labels the delivery in the log. Each message is counted once, even if redelivered under another label.
        """
        self._recover()
        validate_partition_count(feed_df)
        for sub_batch_id, new_readings_df in self.messages.admit_parts(
            feed_df, batch, self.daily.table.has_applied
        ):
            partitions = get_day_partitions(new_readings_df)
            with self._rewriting(partitions | {NO_DATE}):
                self.daily.add(new_readings_df, sub_batch_id)
                if self.keep_unmatched and self._gives_a_hotel_its_first_reading(
                    new_readings_df
                ):
                    partitions.add(NO_DATE)
                self._replace(partitions, self._rows_of, partition_fraction)

    def apply_hotel_changes(
        self,
        changes_df: DataFrame,
        geocoding: Geocoding,
        partition_fraction: float = 1.0,
    ) -> None:
        """Upsert or delete the rows of hotels with a newer version, rewriting only the affected partitions.

        Other hotels' rows are preserved unchanged. A replayed or stale change rewrites nothing.
        """
        self._recover()
        self.catalog.merge(changes_df, geocoding)
        with scratch_scope():
            versions_df = self.catalog.versions().filter(F.col("change_id").isNotNull())
            unapplied_df = materialize(
                versions_df.join(self._shown_changes.read(), "change_id", "left_anti")
            )
            if unapplied_df.isEmpty():
                return
            changed_ids_df, hotels = unapplied_df.select("id"), unapplied_df.filter(
                ~F.col("is_deleted")
            ).select(*HOTEL_COLUMNS, "cell")
            can_broadcast = unapplied_df.count() <= MAX_BROADCAST_IDS
            changed_ids_df = (
                F.broadcast(changed_ids_df) if can_broadcast else changed_ids_df
            )
            daily_df = filter_by_cells(self.daily.means(), hotels)
            enriched_df = attach_weather(hotels, daily_df, self.keep_unmatched)
            stale_df = self.result.read().join(changed_ids_df, "id", "left_semi")
            affected_partitions = self.result.partitions_of(
                stale_df.unionByName(enriched_df)
            )

            def build_updated_partitions(partitions: set[Partition]) -> DataFrame:
                unchanged_df = self.result.carried_over(
                    partitions, lambda df: df.join(changed_ids_df, "id", "left_anti")
                )
                updated_df = attach_weather_by_date(
                    hotels, daily_df, self.keep_unmatched
                ).filter(build_partition_filter(DATE_PARTS, partitions))
                return (
                    unchanged_df.unionByName(updated_df)
                    if can_broadcast
                    else rebalance_by_partition(
                        unchanged_df.unionByName(updated_df), DATE_PARTS
                    )
                )

            with self._rewriting(affected_partitions):
                self._replace(
                    affected_partitions, build_updated_partitions, partition_fraction
                )
            self._shown_changes.create(unapplied_df, mode="append", arranged=True)

    def _replace(
        self,
        partitions: set[Partition],
        build_df: Callable[[set[Partition]], DataFrame],
        partition_fraction: float,
    ) -> None:
        partitions_to_write = set(
            sort_partitions(partitions)[
                : max(1, int(partition_fraction * len(partitions)))
            ]
        )
        self.result.replace(
            build_df(partitions_to_write), partitions_to_write, arranged=True
        )
        if partitions_to_write != partitions:
            raise PartitionLimitReached(
                f"{len(partitions_to_write)} of {len(partitions)} partitions are written"
            )

    @contextmanager
    def _rewriting(self, partitions: Collection[Partition]) -> Iterator[None]:
        manifest_folder = self.result.folder.temporary("_rewriting")
        manifest_folder.write_json("days.json", list(partitions))
        yield
        manifest_folder.remove()

    def _recover(self) -> None:
        self._require_hotels()
        self.catalog.table.recover()
        self.daily.table.recover()
        for manifest_path in self.result.folder.glob("_rewriting-*/days.json"):
            if not self.result.folder.has(f"{manifest_path}.done"):
                partitions = {
                    tuple(partition)
                    for partition in self.result.folder.read_json(manifest_path)
                }
                self.result.replace(
                    self._rows_of(partitions), partitions, arranged=True
                )
                self.result.folder.touch(f"{manifest_path}.done")

    def _require_hotels(self) -> None:
        if not self.catalog.table.is_initialized():
            raise FileNotFoundError(
                f"{self.catalog.table.folder.path} must be loaded before it is updated"
            )

    def _hotels(self) -> DataFrame:
        return self.catalog.hotels(apart=True).select(
            *HOTEL_COLUMNS, "cell", "_position"
        )

    def _rows(self, daily_df: DataFrame, keep_unmatched: bool) -> DataFrame:
        hotels = self._hotels()
        return attach_weather_by_date(
            hotels, filter_by_cells(daily_df, hotels), keep_unmatched
        )

    def _rows_of(self, partitions: Collection[Partition]) -> DataFrame:
        enriched_df = self._rows(self.daily.means(partitions), keep_unmatched=False)
        if self.keep_unmatched and NO_DATE in partitions:
            return enriched_df.unionByName(
                without_weather(self._hotels(), self.daily.means())
            )
        return enriched_df

    def _gives_a_hotel_its_first_reading(self, new_readings_df: DataFrame) -> bool:
        """Return whether these are the first readings for any hotel's cell. They must already be in the daily totals."""
        new_counts_df = (
            assign_reading_cells(new_readings_df)
            .groupBy("cell")
            .agg(F.count("*").alias("readings"))
        )
        total_counts_df = (
            filter_by_cells(self.daily.means(), self._hotels())
            .groupBy("cell")
            .agg(F.sum("readings").alias("readings"))
        )
        return not total_counts_df.join(
            new_counts_df, ["cell", "readings"], "left_semi"
        ).isEmpty()
