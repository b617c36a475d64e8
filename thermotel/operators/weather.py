"""Aggregate raw readings to one row per day and cell or site.

Weather is by far the largest table. Each function here is one scan with map-side aggregation, so even a site
that reports continuously contributes only one row per day and task to the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.functions.dates import reading_date
from thermotel.functions.geohash import CELLS, Grid
from thermotel.functions.readings import is_usable
from thermotel.operators.skew import BUCKET_COLUMN, repartition_by_bucket
from thermotel.schemas import DATE_PARTS

DAY_CELL_KEYS = (*DATE_PARTS, "cell")
TOTALS_SCHEMA = (
    "readings BIGINT, sum_f DOUBLE, count_f BIGINT, sum_c DOUBLE, count_c BIGINT"
)
_TOTALS_COLUMNS = ("readings", "sum_f", "count_f", "sum_c", "count_c")


def assign_reading_cells(weather: DataFrame, grid: Grid = CELLS) -> DataFrame:
    return weather.withColumn("cell", grid.cell("lat", "lng"))


def average_by_day(readings: DataFrame, place: str = "cell") -> DataFrame:
    """Compute ``avgTempF`` and ``avgTempC`` per day and ``place``, without validating the readings.

    Each mean ignores its own nulls and propagates NaN. Null date parts or ``place`` values are grouped together.
    """
    return readings.groupBy(*DATE_PARTS, place).agg(
        F.avg("avg_tmpr_f").alias("avgTempF"), F.avg("avg_tmpr_c").alias("avgTempC")
    )


def compute_daily_weather(weather: DataFrame, grid: Grid = CELLS) -> DataFrame:
    """Compute the mean °F and °C per cell and day. Unlike :func:`daily_means`, this does no validation."""
    return average_by_day(assign_reading_cells(weather, grid))


def compute_daily_totals(weather: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the sums and counts behind :func:`compute_daily_weather`. Unlike means, they can be merged incrementally."""
    return (
        assign_reading_cells(weather)
        .groupBy(*DAY_CELL_KEYS, *extra_keys)
        .agg(
            F.count("*").alias("readings"),
            F.sum("avg_tmpr_f").alias("sum_f"),
            F.count("avg_tmpr_f").alias("count_f"),
            F.sum("avg_tmpr_c").alias("sum_c"),
            F.count("avg_tmpr_c").alias("count_c"),
        )
    )


def merge_totals(left: DataFrame, right: DataFrame, row_count: int) -> DataFrame:
    """Sum two :func:`compute_daily_totals` results with at most ``row_count`` rows combined, in bounded partitions."""
    combined = repartition_by_bucket(left.unionByName(right), DAY_CELL_KEYS, row_count)
    return (
        combined.groupBy(BUCKET_COLUMN, *DAY_CELL_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _TOTALS_COLUMNS))
        .drop(BUCKET_COLUMN)
    )


def totals_to_means(totals: DataFrame) -> DataFrame:
    """Convert totals to the columns of :func:`compute_daily_weather`, plus the ``readings`` count."""
    return totals.select(
        *DAY_CELL_KEYS,
        "readings",
        F.try_divide("sum_f", "count_f").alias("avgTempF"),
        F.try_divide("sum_c", "count_c").alias("avgTempC"),
    )


def usable_readings(weather: DataFrame) -> DataFrame:
    """Keep readings with a valid position and date and a plausible °C value, and add ``cell`` and ``reading_date``."""
    return assign_reading_cells(weather.filter(is_usable())).withColumn(
        "reading_date", reading_date()
    )


def daily_means(weather: DataFrame) -> DataFrame:
    """Compute ``mean_c`` of the usable readings per ``cell`` and ``reading_date``. This is the input to all analyses."""
    return (
        usable_readings(weather)
        .groupBy("cell", "reading_date")
        .agg(F.avg("avg_tmpr_c").alias("mean_c"))
    )


def aggregate_site_days(weather: DataFrame) -> DataFrame:
    """Aggregate usable readings per site (``lat``, ``lng``) and ``reading_date``: count, mean (``site_c``), min and max."""
    celsius = F.col("avg_tmpr_c")
    per_day = (
        usable_readings(weather)
        .groupBy("lat", "lng", "reading_date")
        .agg(
            F.count("*").alias("readings"),
            F.avg(celsius).alias("site_c"),
            F.min(celsius).alias("min_c"),
            F.max(celsius).alias("max_c"),
        )
    )
    return assign_reading_cells(per_day)
