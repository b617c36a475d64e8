"""Deduplicate redelivered messages, however late they arrive."""

import uuid
from collections.abc import Callable, Collection, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotel.functions.dates import date_key
from thermotel.operators.skew import BUCKET_COLUMN, repartition_by_bucket
from thermotel.schemas import WEATHER_FEED_SCHEMA
from thermotel.sources.partitioned import (
    Partition,
    PartitionedTable,
    count_rows_per_partition,
)

# Compact a date partition after this many batches, so a stream of small batches never has to open thousands of files.
BATCHES_PER_COMPACTION = 64


class DeliveryLog:
    """A deduplicated message log, partitioned by event date, that records which batch first delivered each message.

    Stateful streaming deduplication needs either a watermark, which drops late rows, or unbounded
    state. A redelivery is an exact duplicate with the same timestamp, so a batch only needs to be
    checked against the partitions for its own dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = WEATHER_FEED_SCHEMA,
        key: str = "message_id",
        time_column: str = "sent_at",
    ):
        self.table = PartitionedTable(
            spark, path, f"{schema}, batch STRING, date INT", ["date"]
        )
        self.key, self.time = key, time_column

    def record(self, df: DataFrame, batch: str) -> set[Partition]:
        """Append previously unseen rows to the log and return the date partitions of all input rows."""
        dated_df = df.withColumn("date", date_key(self.time))
        counts_by_date = count_rows_per_partition(dated_df, self.table.partition_by)
        dates = set(counts_by_date)
        deduplicated_df = self._each_once(dated_df, sum(counts_by_date.values()))
        self.table.append_missing(
            deduplicated_df.withColumn("batch", F.lit(batch)), self.key, dates
        )
        self.table.compact_after(BATCHES_PER_COMPACTION, dates)
        return dates

    def admit(self, df: DataFrame, batch: str) -> DataFrame:
        """Record the rows and return those first delivered by ``batch``. Replaying a batch returns the same rows."""
        logged_df = self.table.read(self.record(df, batch))
        return logged_df.filter(F.col("batch") == batch).drop("batch", "date")

    def admit_parts(
        self,
        df: DataFrame,
        batch: str,
        is_processed: Callable[[str], bool],
        by_date: bool = False,
    ) -> Iterator[tuple[str, DataFrame]]:
        """Record the rows and yield the id and messages of each unprocessed sub-batch logged on their dates.

        A sub-batch holds the messages first delivered by one call, split per date if ``by_date`` is set. Each call
        gets a unique id, so ``batch`` is only a label and may be reused. Sub-batches from failed calls are yielded
        too, because their rows are already logged and any redelivery would be dropped as a duplicate.
        """
        current_batch_id = f"{batch}-{uuid.uuid4().hex}"
        logged_df = self.table.read(self.record(df, current_batch_id))
        sub_batch_expr = (
            F.concat_ws("-", "batch", "date") if by_date else F.col("batch")
        )
        for sub_batch_id in sorted(
            sub_batch_id
            for (sub_batch_id,) in logged_df.select(sub_batch_expr).distinct().collect()
        ):
            if not is_processed(sub_batch_id):
                # A failed call may also have logged dates that aren't in the current input.
                source_df = (
                    logged_df
                    if by_date or sub_batch_id == current_batch_id
                    else self.table.read()
                )
                yield sub_batch_id, source_df.filter(
                    sub_batch_expr == sub_batch_id
                ).drop("batch", "date")

    def read(self, dates: Collection[Partition] | None = None) -> DataFrame:
        return self.table.read(dates).drop("batch", "date")

    def _each_once(self, df: DataFrame, row_count: int) -> DataFrame:
        """Deduplicate by key. Duplicates are rare, so ``dropDuplicates`` would hold most of a task's input in a hash table."""
        # Avoid row_number(), which would make Spark sort before the shuffle as well.
        is_duplicate = F.lag(F.lit(True), default=False).over(
            Window.partitionBy(BUCKET_COLUMN, self.key).orderBy(self.time)
        )
        return (
            repartition_by_bucket(df, [self.key], row_count)
            .withColumn("_copy", is_duplicate)
            .filter("NOT _copy")
            .drop(BUCKET_COLUMN, "_copy")
        )
