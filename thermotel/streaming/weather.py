"""Streaming jobs that ingest the weather feed and maintain temperature aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.functions.dates import reading_date
from thermotel.functions.readings import has_valid_position_and_date, rejection_reason
from thermotel.operators.cells import cell_to_geohash, with_geohash
from thermotel.operators.weather import usable_readings
from thermotel.schemas import WEATHER_FEED_SCHEMA
from thermotel.sources.partitioned import PartitionedTable
from thermotel.sources.scratch import materialize
from thermotel.stores.daily import DailyStore
from thermotel.stores.deliveries import DeliveryLog
from thermotel.stores.upsert import BucketedTable
from thermotel.streaming.base import StreamJob


class WeatherIngest(StreamJob):
    """Append deduplicated messages with their ``geohash`` to ``accepted/``, partitioned by reading date.

    Messages with an invalid position or date go to ``quarantine/``. Temperatures are not validated.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.accepted = PartitionedTable(
            spark,
            self.folder.path_of("accepted"),
            f"{WEATHER_FEED_SCHEMA}, geohash STRING",
        )
        self.quarantine = DeliveryLog(
            spark,
            self.folder.path_of("quarantine"),
            f"{WEATHER_FEED_SCHEMA}, reason STRING",
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        valid_df = batch_df.filter(has_valid_position_and_date())
        messages_df = with_geohash(valid_df.dropDuplicates(["message_id"]))
        self.accepted.append_missing(
            messages_df, "message_id", self.accepted.partitions_of(valid_df)
        )
        self.quarantine.record(
            batch_df.filter(~has_valid_position_and_date()).withColumn(
                "reason", rejection_reason()
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.accepted.read()


class DailyWeatherStream(StreamJob):
    """Maintain daily means per cell; messages sent over ``open_days`` after their reading date go to ``too_late/``.

    Lateness is based on a message's own ``sent_at`` rather than a watermark, so the result is independent of
    arrival time and batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str, open_days: int = 7):
        super().__init__(spark, path)
        self.open_days = open_days
        self.counted = DeliveryLog(spark, self.folder.path_of("messages"))
        self.too_late = DeliveryLog(spark, self.folder.path_of("too_late"))
        self.daily = DailyStore(spark, self.folder.path_of("daily"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_valid_position_and_date())

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        is_on_time = (
            F.datediff(F.col("sent_at").cast("date"), reading_date()) <= self.open_days
        )
        self.too_late.record(batch_df.filter(~is_on_time), batch_id)
        self.daily.add(
            self.counted.admit(batch_df.filter(is_on_time), batch_id), batch_id
        )

    def result(self) -> DataFrame:
        means_df = (
            self.daily.means()
            .withColumn("reading_date", reading_date())
            .withColumnRenamed("readings", "messages")
        )
        return cell_to_geohash(
            means_df.select("cell", "reading_date", "messages", "avgTempF", "avgTempC")
        )


class LatestTemperature(StreamJob):
    """Maintain the latest usable message per cell, ordered by reading date, ``sent_at``, then ``message_id``.

    State is bounded at one row per cell of the global grid, so no watermark is needed, and the max aggregation
    is unaffected by duplicates. Only the cells updated by a batch are upserted into the table.
    """

    output_mode = "update"
    _FIELDS = ("reading_date", "sent_at", "message_id", "avg_tmpr_c")
    # Table size is bounded by the number of grid cells, so the bucket count need not scale with the cluster.
    _BUCKETS = 8

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "cell BIGINT, reading_date DATE, sent_at TIMESTAMP_NTZ, message_id BIGINT, avg_tmpr_c DOUBLE"
        self.table = BucketedTable(
            spark, self.folder.path_of("latest"), schema, ["cell"], self._BUCKETS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_df = (
            usable_readings(stream_df)
            .groupBy("cell")
            .agg(F.max(F.struct(*self._FIELDS)).alias("newest"))
        )
        return self.table.with_bucket(latest_df.select("cell", "newest.*"))

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        # Evaluating the batch updates the state store, so materialize it to evaluate it exactly once.
        updates_df = materialize(batch_df)
        self.table.update(
            self.table.partitions_of(updates_df),
            lambda target_df: target_df.join(
                updates_df, "cell", "left_anti"
            ).unionByName(updates_df),
        )

    def result(self) -> DataFrame:
        return cell_to_geohash(self.table.read().drop("bucket"))
