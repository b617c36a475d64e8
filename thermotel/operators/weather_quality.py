"""Detect the sensor problems and outages that make a cell's daily mean unreliable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import round_for_comparison
from thermotel.operators.hotels import placed_hotels
from thermotel.operators.ordering import compute_exact_quantiles
from thermotel.operators.series import find_date_runs, with_next_reading
from thermotel.operators.skew import salted_join
from thermotel.operators.weather import aggregate_site_days, usable_readings
from thermotel.sources.scratch import materialize

_CELL_DAY_KEYS = ["cell", "reading_date"]


def gaps(daily: DataFrame, hotels: DataFrame) -> DataFrame:
    """Find the missing date ranges between each cell's daily means, with the number of hotels in the cell."""
    date_ranges = with_next_reading(daily).select(
        "cell",
        F.date_add("reading_date", 1).alias("first_missing"),
        F.date_sub("next_date", 1).alias("last_missing"),
        (F.datediff("next_date", "reading_date") - 1).alias("days"),
    )
    hotel_counts = (
        placed_hotels(hotels)
        .groupBy("cell")
        .agg(F.count_distinct("id").alias("hotel_count"))
    )
    return (
        date_ranges.filter(F.col("days") > 0)
        .join(hotel_counts, "cell", "left")
        .fillna({"hotel_count": 0})
    )


def find_stuck_sites(weather: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive dates on which a site reported a constant value, ``stuck_c``."""
    constant_days = (
        aggregate_site_days(weather)
        .filter(F.col("min_c") == F.col("max_c"))
        .withColumnRenamed("min_c", "stuck_c")
    )
    runs = find_date_runs(constant_days, ["lat", "lng"], "stuck_c", min_days)
    return runs.select("lat", "lng", "first_date", "last_date", "days", "stuck_c")


def find_site_outliers(
    weather: DataFrame, max_difference_c: float = 8, min_sites: int = 3
) -> DataFrame:
    """Find the site-days that differ by more than ``max_difference_c`` from the median of their cell's sites."""
    # Means and medians lie between the min and max, so only cell-days with a wide range can contain outliers.
    temperature_range = F.max("avg_tmpr_c") - F.min("avg_tmpr_c")
    daily_ranges = (
        usable_readings(weather)
        .groupBy(*_CELL_DAY_KEYS)
        .agg(temperature_range.alias("span"))
    )
    wide_range_days = materialize(
        daily_ranges.filter(F.col("span") > max_difference_c).select(*_CELL_DAY_KEYS)
    )
    site_days = aggregate_site_days(weather).select(
        "lat", "lng", *_CELL_DAY_KEYS, "site_c"
    )
    candidates = materialize(
        site_days.join(wide_range_days, _CELL_DAY_KEYS, "left_semi")
    )
    medians = compute_exact_quantiles(
        candidates, _CELL_DAY_KEYS, {"median_c": ("site_c", 0.5)}
    ).filter(F.col("rows") >= min_sites)
    return (
        salted_join(candidates, medians, _CELL_DAY_KEYS)
        .filter(
            round_for_comparison(F.abs(F.col("site_c") - F.col("median_c")))
            > max_difference_c
        )
        .select(
            "lat",
            "lng",
            "reading_date",
            "cell",
            "site_c",
            "median_c",
            F.col("rows").alias("sites"),
        )
    )


def compute_site_balanced_means(weather: DataFrame) -> DataFrame:
    """Compute daily cell means with sites weighted equally, plus the plain mean and the top site's share of readings."""
    total_readings = F.sum("readings")
    return (
        aggregate_site_days(weather)
        .groupBy(*_CELL_DAY_KEYS)
        .agg(
            total_readings.alias("readings"),
            F.count("*").alias("sites"),
            F.avg("site_c").alias("balanced_c"),
            (F.sum(F.col("site_c") * F.col("readings")) / total_readings).alias(
                "plain_c"
            ),
            (F.max("readings") / total_readings).alias("top_site_share"),
        )
    )
