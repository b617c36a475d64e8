"""Streaming jobs that monitor the weather feed."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotel.functions.dates import date_key, hour_start, hours_between, reading_date
from thermotel.functions.earth import is_valid_position
from thermotel.functions.readings import is_usable
from thermotel.sources.partitioned import PartitionedTable
from thermotel.stores.deliveries import DeliveryLog
from thermotel.streaming.base import StreamJob


class FeedHealth(StreamJob):
    """Count total deliveries and distinct, unusable and back-dated messages per hour of ``sent_at``."""

    _COUNTS = ("deliveries", "messages", "unusable", "back_dated")
    # Log only the columns needed to recount a message when a batch is replayed.
    _LOGGED = "message_id BIGINT, sent_at TIMESTAMP_NTZ, unusable INT, back_dated INT"

    def __init__(self, spark: SparkSession, path: str, timely_days: int = 2):
        super().__init__(spark, path)
        self.timely_days = timely_days
        self.messages = DeliveryLog(
            spark, self.folder.path_of("messages"), self._LOGGED
        )
        counts_schema = ", ".join(f"{name} BIGINT" for name in self._COUNTS)
        self.hours = PartitionedTable(
            spark,
            self.folder.path_of("hours"),
            f"hour_start TIMESTAMP_NTZ, {counts_schema}, date INT",
            ["date"],
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        group_cols = [
            hour_start("sent_at").alias("hour_start"),
            date_key("sent_at").alias("date"),
        ]
        delay_days = F.datediff(F.col("sent_at").cast("date"), reading_date())
        deliveries_df = batch_df.select(*group_cols, F.lit(1).alias("deliveries"))
        flagged_df = batch_df.select(
            "message_id",
            "sent_at",
            F.when(is_usable(), 0).otherwise(1).alias("unusable"),
            F.when(delay_days > self.timely_days, 1).alias("back_dated"),
        )
        deduplicated_df = self.messages.admit(flagged_df, batch_id)
        messages_df = deduplicated_df.select(
            *group_cols, F.lit(1).alias("messages"), "unusable", "back_dated"
        )

        def merge_counts(target_df: DataFrame) -> DataFrame:
            combined_df = target_df.unionByName(deliveries_df, allowMissingColumns=True)
            combined_df = combined_df.unionByName(messages_df, allowMissingColumns=True)
            sum_exprs = (
                F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in self._COUNTS
            )
            return combined_df.groupBy("hour_start", "date").agg(*sum_exprs)

        self.hours.update(
            self.hours.partitions_of(deliveries_df), merge_counts, batch_id
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("date")


class SiteOutages(StreamJob):
    """Detect gaps longer than ``max_silence`` in each site's messages, and whether the site recovered.

    The job stores each site's activity sessions rather than its outages. Any new message can be merged into
    them, so a late message shortens, splits or removes an outage, and a duplicate has no effect.
    Sessions are partitioned by date and combined on read, so a batch rewrites only its own date partitions.
    """

    _SITE = ("lat", "lng")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_silence: dt.timedelta = dt.timedelta(hours=36),
    ):
        super().__init__(spark, path)
        self.max_silence = max_silence
        schema = "lat DOUBLE, lng DOUBLE, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, date INT"
        self.activity = PartitionedTable(
            spark, self.folder.path_of("activity"), schema, ["date"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Any message can advance the feed's event time, so keep those with an invalid position under a null site.
        site_cols = (
            F.when(is_valid_position(*self._SITE), F.col(name)).alias(name)
            for name in self._SITE
        )
        return stream_df.select(*site_cols, "sent_at")

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        events_df = batch_df.withColumn("date", date_key("sent_at"))
        # A time bucket of half of max_silence cannot contain an outage, so its min and max timestamps suffice.
        bucket_hours = self.max_silence / dt.timedelta(hours=2)
        time_bucket = F.floor(
            hours_between(F.lit("1970-01-01").cast("timestamp_ntz"), "sent_at")
            / bucket_hours
        )
        sessions_df = events_df.groupBy(
            *self._SITE, "date", time_bucket.alias("slot")
        ).agg(F.min("sent_at").alias("first_seen"), F.max("sent_at").alias("last_seen"))
        self.activity.update(
            self.activity.partitions_of(events_df),
            lambda df: self._merged(df.unionByName(sessions_df.drop("slot"))),
        )

    def result(self) -> DataFrame:
        activity_df = self.activity.read()
        max_event_time = activity_df.select(F.max("last_seen")).scalar()
        resumed_at = F.lead("first_seen").over(
            Window.partitionBy(*self._SITE).orderBy("first_seen")
        )
        gaps_df = activity_df.filter(F.col("lat").isNotNull()).withColumn(
            "resumed_at", resumed_at
        )
        gaps_df = gaps_df.withColumn("until", F.coalesce("resumed_at", max_event_time))
        return gaps_df.filter(self._is_outage("last_seen", "until")).select(
            *self._SITE,
            "last_seen",
            "resumed_at",
            hours_between("last_seen", "until").alias("silent_hours"),
        )

    def _is_outage(self, start_col: str, end_col: str) -> Column:
        return F.col(end_col) - F.col(start_col) > F.lit(self.max_silence)

    def _merged(self, sessions_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self._SITE, "date").orderBy(
            "first_seen", "last_seen"
        )
        previous_last_seen = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        outage_count = F.count_if(self._is_outage("heard_until", "first_seen"))
        return (
            sessions_df.withColumn("heard_until", previous_last_seen)
            .withColumn(
                "spell",
                outage_count.over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .groupBy(*self._SITE, "date", "spell")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )
