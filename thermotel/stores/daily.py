"""Daily means per cell, updated incrementally without reprocessing historical readings."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from thermotel.operators.weather import (
    TOTALS_SCHEMA,
    merge_totals,
    compute_daily_totals,
    totals_to_means,
)
from thermotel.schemas import DATE_SCHEMA, DATE_PARTS
from thermotel.sources.partitioned import (
    Partition,
    PartitionedTable,
    get_distinct_partitions,
    build_partition_filter,
    count_rows_per_partition,
)
from thermotel.stores.deliveries import DeliveryLog


class DailyStore:
    """Sums and counts per day and cell, partitioned by month.

    The cost of a batch scales with its size plus the months that it touches, and the global grid caps a month at
    33 million rows. Late-arriving readings span weeks, so daily partitions would save little and create many
    small files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark,
            path,
            f"cell BIGINT, {TOTALS_SCHEMA}, {DATE_SCHEMA}",
            ["year", "month"],
        )
        self._messages = DeliveryLog(spark, self.table.folder.path_of("_messages"))

    def load(self, weather_df: DataFrame) -> None:
        """Run the initial load from ``weather_df``, unless the store is already loaded."""
        self.table.initialize(lambda: compute_daily_totals(weather_df))

    def add(self, readings_df: DataFrame, batch: str) -> set[Partition]:
        """Merge the readings into the totals, unless ``batch`` was already applied. Return the days that they cover."""
        counts_by_day = count_rows_per_partition(readings_df, DATE_PARTS)

        def merge_readings(existing_df: DataFrame) -> DataFrame:
            return merge_totals(
                existing_df,
                compute_daily_totals(readings_df),
                existing_df.count() + sum(counts_by_day.values()),
            )

        self.table.update(_get_month_partitions(counts_by_day), merge_readings, batch)
        return set(counts_by_day)

    def add_by_sending_day(self, feed_df: DataFrame) -> None:
        """Deduplicate a feed and merge it into the totals, as one batch per calendar day of ``sent_at``.

        Each message is counted exactly once, even if a day's data is split across calls, out of order or redelivered.
        """
        self.table.recover()
        validate_partition_count(feed_df)
        for batch, messages_df in self._messages.admit_parts(
            feed_df, "sent", self.table.has_applied, by_date=True
        ):
            self.add(messages_df, batch)

    def means(self, days: Collection[Partition] | None = None) -> DataFrame:
        """Return ``readings``, ``avgTempF`` and ``avgTempC`` per day and ``cell``, optionally filtered to ``days``."""
        if days is None:
            return totals_to_means(self.table.read())
        return totals_to_means(
            self.table.read(_get_month_partitions(days)).filter(
                build_partition_filter(DATE_PARTS, days)
            )
        )


def get_day_partitions(readings_df: DataFrame) -> set[Partition]:
    return get_distinct_partitions(readings_df, DATE_PARTS)


def validate_partition_count(feed_df: DataFrame) -> None:
    """Reject a feed with too many day partitions before it is logged. Once logged, it would fail every later delivery."""
    get_day_partitions(feed_df)


def _get_month_partitions(days: Collection[Partition]) -> set[Partition]:
    return {(year, month) for year, month, _ in days}
