"""Aggregate the temperatures reported in a listing's cell over a time window after the listing changed."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.functions.dates import hour_start
from thermotel.operators.cells import filter_by_cells
from thermotel.operators.ordering import with_prefix_sums
from thermotel.sources.scratch import materialize


def aggregate_weather_after_listing(
    listings: DataFrame, messages: DataFrame, window_duration: dt.timedelta
) -> DataFrame:
    """Add the ``messages`` count, ``mean_c`` and ``first_sent_at`` for each listing's ``cell`` and time window.

    The window starts at ``changed_at`` and excludes its end. A range join would pair every listing in a hot
    cell with every message of the day. Instead, prefix sums over time are computed once per cell, and each
    window's totals are the difference between the prefix sums at its end and its start.
    """
    listings = listings.withColumn(
        "ends_at", F.col("changed_at") + F.lit(window_duration)
    )
    window_bounds = listings.select(
        "cell", F.explode(F.array("changed_at", "ends_at")).alias("moment")
    )
    readings = filter_by_cells(messages, listings).select(
        "cell", F.col("sent_at").alias("moment"), "avg_tmpr_c"
    )
    timestamp_totals = (
        readings.unionByName(window_bounds, allowMissingColumns=True)
        .groupBy("cell", "moment")
        .agg(F.count("avg_tmpr_c").alias("reports"), F.sum("avg_tmpr_c").alias("sum_c"))
    )
    sum_exprs = {"reports_before": F.col("reports"), "sum_before": F.col("sum_c")}
    prefix_sums = materialize(
        with_prefix_sums(
            timestamp_totals, ["cell"], ["moment"], hour_start("moment"), sum_exprs
        )
    )

    def get_prefix_sums_at(bound_column: str) -> DataFrame:
        return prefix_sums.select(
            "cell",
            F.col("moment").alias(bound_column),
            F.struct(*sum_exprs).alias(f"{bound_column}_totals"),
        )

    # A window's first message has the same number of preceding messages as the window's start.
    first_messages = prefix_sums.filter(F.col("reports") > 0).select(
        "cell", "reports_before", F.col("moment").alias("first")
    )
    start_totals = F.col("changed_at_totals")
    end_totals = F.col("ends_at_totals")
    message_count = end_totals["reports_before"] - start_totals["reports_before"]
    return (
        listings.join(get_prefix_sums_at("changed_at"), ["cell", "changed_at"])
        .join(get_prefix_sums_at("ends_at"), ["cell", "ends_at"])
        .withColumn("reports_before", start_totals["reports_before"])
        .join(first_messages, ["cell", "reports_before"], "left")
        .select(
            *listings.drop("ends_at").columns,
            message_count.alias("messages"),
            F.try_divide(
                end_totals["sum_before"] - start_totals["sum_before"], message_count
            ).alias("mean_c"),
            F.when(message_count > 0, F.col("first")).alias("first_sent_at"),
        )
    )
