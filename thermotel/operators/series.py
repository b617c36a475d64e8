"""Time series operations on daily means (``cell``, ``reading_date``, ``mean_c``).

Each window covers one cell's or site's daily values, so its size is bounded by the number of days, regardless
of the number of readings. Frames are measured in calendar days, not rows, so missing dates count towards them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermotel.functions.columns import first_matching_label, round_for_comparison
from thermotel.functions.dates import year_and_month

FROST_THRESHOLD_C = 0
HEAT_THRESHOLD_C = 30
# Buildings are heated below this daily mean and cooled above it.
DEGREE_DAY_BASE_C = 18


def cell_date_window() -> WindowSpec:
    """Return a per-cell window ordered by day number, so that ``rangeBetween`` counts calendar days."""
    return Window.partitionBy("cell").orderBy(F.unix_date("reading_date"))


def lag_by_days(value: Column | str, days: int = 1) -> Column:
    """Return the cell's value exactly ``days`` calendar days earlier, or null if that date is missing."""
    return F.first(value).over(cell_date_window().rangeBetween(-days, -days))


def with_next_reading(daily: DataFrame) -> DataFrame:
    lead_columns = {
        "next_date": F.lead("reading_date").over(cell_date_window()),
        "next_c": F.lead("mean_c").over(cell_date_window()),
    }
    return daily.withColumns(lead_columns)


def find_date_runs(
    daily: DataFrame,
    keys: Sequence[str],
    state_column: str,
    min_days: int,
    *aggregates: Column,
) -> DataFrame:
    """Find runs of consecutive dates with the same ``state_column`` per key. Expects one row per key and date."""
    state_window = Window.partitionBy(*keys, state_column).orderBy("reading_date")
    # Gaps and islands: the date minus the row number is constant within a run, so it identifies the run.
    run_id = F.unix_date("reading_date") - F.row_number().over(state_window)
    date_count = F.count("*").over(
        state_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        daily.withColumns({"_run": run_id, "_dates": date_count})
        # A state with too few dates in total cannot have a long enough run, so drop it before grouping.
        .filter(F.col("_dates") >= min_days)
        .groupBy(*keys, state_column, "_run")
        .agg(
            F.min("reading_date").alias("first_date"),
            F.max("reading_date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            *aggregates,
        )
        .filter(F.col("days") >= min_days)
        .drop("_run")
    )


def fill_gaps(daily: DataFrame, max_days: int = 7) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_days`` in the daily means, flagging added rows as ``filled``."""
    days_to_next = F.datediff("next_date", "reading_date")
    step = F.col("step")
    mean = F.col("mean_c")
    steps = F.sequence(
        F.lit(0), F.when(days_to_next <= max_days + 1, days_to_next - 1).otherwise(0)
    )
    return (
        with_next_reading(daily)
        .withColumn("step", F.explode(steps))
        .select(
            "cell",
            F.date_add("reading_date", step).alias("reading_date"),
            F.when(step == 0, mean)
            .otherwise(mean + (F.col("next_c") - mean) * step / days_to_next)
            .alias("mean_c"),
            (step > 0).alias("filled"),
        )
    )


def with_rolling_weekly_mean(daily: DataFrame) -> DataFrame:
    """Add the trailing seven-day mean, including the current day, and the day-over-day change."""
    week_window = cell_date_window().rangeBetween(-6, 0)
    return daily.withColumns(
        {
            "days_in_window": F.count("*").over(week_window).cast("int"),
            "week_c": F.avg("mean_c").over(week_window),
            "change_c": F.col("mean_c") - lag_by_days("mean_c"),
        }
    )


def detect_anomalies(
    daily: DataFrame,
    history_days: int = 28,
    min_history_days: int = 14,
    min_stddev_c: float = 0.1,
    min_z_score: float = 3,
) -> DataFrame:
    """Return the days whose absolute z-score against the preceding ``history_days`` is at least ``min_z_score``."""
    history_window = cell_date_window().rangeBetween(-history_days, -1)
    z_score = F.try_divide(F.col("mean_c") - F.col("baseline_c"), F.col("spread_c"))
    return (
        daily.withColumns(
            {
                "known_days": F.count("*").over(history_window),
                "baseline_c": F.avg("mean_c").over(history_window),
                "spread_c": F.stddev_samp("mean_c").over(history_window),
            }
        )
        .withColumn("score", z_score)
        .filter(
            (F.col("known_days") >= min_history_days)
            & (round_for_comparison(F.abs("score")) >= min_z_score)
        )
        .filter(round_for_comparison("spread_c") >= min_stddev_c)
        .drop("known_days")
    )


def fit_linear_trends(daily: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares line to each cell's daily means and return its slope and its value on the last date."""
    day = F.unix_date("reading_date")
    slope = F.regr_slope("mean_c", day)
    return (
        daily.groupBy("cell")
        .agg(
            F.count("*").alias("days"),
            F.max("reading_date").alias("last_date"),
            F.avg("mean_c").alias("mean_c"),
            slope.alias("slope_c_per_day"),
            (F.avg("mean_c") + slope * (F.max(day) - F.avg(day))).alias(
                "fitted_last_c"
            ),
        )
        .filter(F.col("days") >= min_days)
    )


def find_temperature_spells(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each cell's runs of ``frost`` or ``heat`` days, with the most extreme daily mean as ``peak_c``."""
    mean = round_for_comparison("mean_c")
    kind = first_matching_label(
        [(mean < FROST_THRESHOLD_C, "frost"), (mean > HEAT_THRESHOLD_C, "heat")]
    )
    extreme_days = daily.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    peak = F.when(F.col("kind") == "frost", F.min("mean_c")).otherwise(F.max("mean_c"))
    runs = find_date_runs(
        extreme_days, ["cell"], "kind", min_days, peak.alias("peak_c")
    )
    return runs.select("cell", "first_date", "last_date", "kind", "days", "peak_c")


def compute_degree_days(daily: DataFrame) -> DataFrame:
    """Compute heating and cooling degree days per cell and week (starting Monday), with running totals."""
    excess = F.col("mean_c") - DEGREE_DAY_BASE_C
    weekly = daily.groupBy(
        "cell", F.trunc("reading_date", "week").alias("week_start")
    ).agg(
        F.count("*").cast("int").alias("days"),
        F.sum(F.when(excess < 0, -excess).otherwise(0.0)).alias("heating"),
        F.sum(F.when(excess > 0, excess).otherwise(0.0)).alias("cooling"),
    )
    cumulative_window = (
        Window.partitionBy("cell")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return weekly.withColumns(
        {
            f"{name}_to_date": F.sum(name).over(cumulative_window)
            for name in ("heating", "cooling")
        }
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("days"),
        F.avg("mean_c").alias("mean_c"),
        F.min("mean_c").alias("min_c"),
        F.max("mean_c").alias("max_c"),
    ]


def compute_monthly_climate(daily: DataFrame) -> DataFrame:
    """Aggregate daily means per cell and month: count, mean, min, max, and the number of frost and hot days."""
    mean = round_for_comparison("mean_c")
    return daily.groupBy("cell", *year_and_month("reading_date")).agg(
        *_summary_aggregates(),
        F.count_if(mean < FROST_THRESHOLD_C).alias("frost_days"),
        F.count_if(mean > HEAT_THRESHOLD_C).alias("hot_days"),
    )


def compute_climate_profiles(daily: DataFrame, min_days: int = 28) -> DataFrame:
    """Compute ``mean_c``, ``min_c`` and ``max_c`` of the daily means for cells with at least ``min_days`` of data."""
    return (
        daily.groupBy("cell")
        .agg(*_summary_aggregates())
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def find_frost_onsets(daily: DataFrame) -> DataFrame:
    """Find the frost days that directly follow a frost-free day, with that day's mean as ``previous_c``."""
    with_previous = daily.withColumn("previous_c", lag_by_days("mean_c"))
    return with_previous.filter(
        (round_for_comparison("mean_c") < FROST_THRESHOLD_C)
        & (round_for_comparison("previous_c") >= FROST_THRESHOLD_C)
    )
