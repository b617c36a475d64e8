"""Nightly incremental load: apply the batches that arrived since the last run to the stored result."""

import logging
from typing import NamedTuple

from pyspark.sql import SparkSession

from thermotel import schemas
from thermotel.geocoding.lookup import Geocoding
from thermotel.sources.files import Folder
from thermotel.stores.enriched import EnrichedStore

log = logging.getLogger(__name__)

CHANGES, FEED = "hotel_changes", "weather_feed"
_SCHEMAS = {CHANGES: schemas.HOTEL_CHANGES_SCHEMA, FEED: schemas.WEATHER_FEED_SCHEMA}


class InboxBatch(NamedTuple):
    """A batch of one of the two input tables. Names, such as dates, sort in arrival order."""

    name: str
    table: str

    @property
    def folder(self) -> str:
        return f"{self.table}/{self.name}"


class NightlyLoad:
    """Incrementally updates an initialized :class:`EnrichedStore` from an inbox of Parquet folders.

    Batches land in ``hotel_changes/<name>`` and ``weather_feed/<name>``, and are ready once they have a ``_SUCCESS``
    file. The inbox is never modified. A batch is marked as applied in the store only when the result fully reflects
    it, so one that fails midway stays pending. Batch order and redelivered rows don't affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        inbox_path: str,
        geocoding: Geocoding,
    ):
        self.store = EnrichedStore(spark, store_path)
        self.inbox = Folder(spark, inbox_path)
        self.geocoding = geocoding
        self._applied = Folder(spark, f"{store_path}/applied")

    def pending(self) -> list[InboxBatch]:
        """Return the complete batches that haven't been applied yet, oldest first."""
        success_markers = self.inbox.glob(
            *(f"{table}/*/_SUCCESS" for table in _SCHEMAS)
        )
        ready_folders = {marker.removesuffix("/_SUCCESS") for marker in success_markers}
        unapplied = (
            folder.split("/")
            for folder in ready_folders.difference(self._applied.glob("*/*"))
        )
        return sorted(InboxBatch(name, table) for table, name in unapplied)

    def apply(self, batch: InboxBatch, share: float = 1.0) -> None:
        """Apply one batch, even if it was already applied. See :class:`EnrichedStore` for ``share``."""
        df = self.inbox.spark.read.schema(_SCHEMAS[batch.table]).parquet(
            self.inbox.path_of(batch.folder)
        )
        if batch.table == CHANGES:
            self.store.apply_hotel_changes(df, self.geocoding, share)
        else:
            self.store.add_readings(df, batch.name, share)
        self._applied.touch(batch.folder)

    def run(self) -> list[InboxBatch]:
        """Apply and return all pending batches. A failed batch doesn't block the rest, but fails the run at the end."""
        pending, failures = self.pending(), {}
        for batch in pending:
            try:
                self.apply(batch)
            except Exception as error:
                log.warning("%s failed and stays pending: %s", batch.folder, error)
                failures[batch.folder] = error
        if failures:
            raise RuntimeError(f"still pending: {', '.join(failures)}") from next(
                iter(failures.values())
            )
        return pending
