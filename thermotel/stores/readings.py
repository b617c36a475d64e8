"""Raw readings store, where the latest message for a site and day overwrites the existing readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.functions.readings import has_valid_position_and_date
from thermotel.schemas import DATE_PARTS, READING_COLUMNS, WEATHER_FEED_SCHEMA
from thermotel.sources.partitioned import PartitionedTable
from thermotel.stores.deliveries import DeliveryLog
from thermotel.stores.upsert import upsert

_SITE_DAY_KEYS = ("lat", "lng", *DATE_PARTS)
_VERSION_COLUMNS = ("sent_at", "message_id")


class ReadingStore:
    """Date-partitioned readings in ``readings/``; messages with an invalid position or date go to ``set_aside/``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, f"{path}/readings", WEATHER_FEED_SCHEMA)
        self.set_aside = DeliveryLog(spark, f"{path}/set_aside")

    def load(self, weather_df: DataFrame) -> None:
        """Initialize the store with these readings. No-op if it is already initialized."""
        self.table.initialize(
            lambda: weather_df.withColumns(
                {name: F.lit(None) for name in _VERSION_COLUMNS}
            )
        )

    def revise(self, feed_df: DataFrame) -> None:
        """Upsert feed messages, rewriting only the date partitions with inserted or updated readings."""
        self.set_aside.record(
            feed_df.filter(~has_valid_position_and_date()), "revision"
        )
        upsert(
            self.table,
            feed_df.filter(has_valid_position_and_date()),
            _SITE_DAY_KEYS,
            _VERSION_COLUMNS,
        )

    def readings(self) -> DataFrame:
        """Return all readings; ``message_id`` is null for those unchanged since the initial load."""
        return self.table.read().select(*READING_COLUMNS, "message_id")
