"""Temperature reports by hotel and by location.

Hotels in the same cell share the same weather, so metrics are computed once per cell and then joined to
the hotels. No window or aggregation runs at the hotel-day grain.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotel.functions.columns import first_matching_label, round_for_comparison
from thermotel.functions.geohash import CELLS
from thermotel.geocoding.addresses import country_code
from thermotel.operators.hotels import get_hotel_positions, placed_hotels
from thermotel.operators.ordering import top_n_per_key
from thermotel.operators.series import compute_monthly_climate
from thermotel.operators.skew import salted_join


def join_hotels_by_cell(hotels: DataFrame, cell_metrics: DataFrame) -> DataFrame:
    """Join ``cell_metrics`` to hotels on ``cell``, repeating each row for every hotel ``id`` in the cell."""
    joined = salted_join(hotels.select("id", "cell"), cell_metrics, "cell")
    return joined.select("id", *cell_metrics.columns)


def get_distinct_hotel_cells(prepared_hotels: DataFrame) -> DataFrame:
    """Return the distinct ``id`` and ``cell`` pairs, dropping null ids but keeping null cells."""
    return (
        prepared_hotels.filter(F.col("id").isNotNull()).select("id", "cell").distinct()
    )


def rollup_by_place(prepared_hotels: DataFrame, daily: DataFrame) -> DataFrame:
    """Roll up the monthly mean temperature, weighted by hotel-days, to the city, country and world ``level``."""
    hotel_counts = prepared_hotels.groupBy(
        country_code().alias("country"), "city", "cell"
    ).agg(F.count("*").alias("hotels"))
    weighted = salted_join(
        hotel_counts, compute_monthly_climate(daily), "cell"
    ).withColumn("weight", F.col("hotels") * F.col("days"))
    month_keys = ["year", "month"]
    grouping_sets = [
        [*month_keys, "country", "city"],
        [*month_keys, "country"],
        month_keys,
    ]
    level = first_matching_label(
        [(F.grouping("city") == 0, "city"), (F.grouping("country") == 0, "country")],
        "world",
    )
    return (
        weighted.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            F.sum("weight").alias("hotel_days"),
            (F.sum(F.col("weight") * F.col("mean_c")) / F.sum("weight")).alias(
                "mean_c"
            ),
        )
        .select("level", "country", "city", *month_keys, "hotel_days", "mean_c")
    )


def rank_temperature_ranges(
    hotels: DataFrame, daily: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` hotels per country and month by the range between their warmest and coldest day."""
    hotel_cells = placed_hotels(hotels).filter(F.col("id").isNotNull())
    hotel_cells = hotel_cells.select(
        country_code().alias("country"), "cell", "id"
    ).distinct()
    # Hotels in the same cell tie and id is the tiebreaker, so only a cell's top_n smallest ids can qualify.
    candidates = top_n_per_key(hotel_cells, ["country", "cell"], ["id"], top_n).drop(
        "place"
    )
    cell_ranges = compute_monthly_climate(daily).select(
        "cell", "year", "month", (F.col("max_c") - F.col("min_c")).alias("range_c")
    )
    group_keys = ["country", "year", "month"]
    max_ranges = (
        candidates.join(cell_ranges, "cell")
        .groupBy(*group_keys, "id")
        .agg(F.max("range_c").alias("range_c"))
    )
    ranked = top_n_per_key(
        max_ranges, group_keys, [round_for_comparison("range_c").desc(), "id"], top_n
    )
    return ranked.select(*group_keys, "place", "id", "range_c")


def build_position_history(hotels: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each hotel's ``cell``, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Open-ended bounds are null. The latest change of a day applies to the whole day, so an id has at most one row
    per date. Periods in which a hotel is deleted or has no valid position are omitted.
    """
    cell = F.when(~F.col("is_deleted"), CELLS.cell("latitude", "longitude"))
    latest_daily_changes = (
        changes.groupBy("id", F.col("changed_at").cast("date").alias("valid_from"))
        .agg(
            F.max(F.struct("changed_at", "change_id", cell.alias("cell"))).alias("last")
        )
        .select("id", "valid_from", "last.change_id", "last.cell")
    )
    versions = latest_daily_changes.unionByName(
        get_hotel_positions(hotels).select("id", "cell"), allowMissingColumns=True
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))
    )
    return versions.withColumn("valid_to", valid_to).filter(F.col("cell").isNotNull())


def join_weather_point_in_time(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Join each hotel to the daily mean of its cell as of each date, according to :func:`build_position_history`."""
    date = F.col("reading_date")
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    return (
        salted_join(history, daily, "cell")
        .filter(
            (valid_from.isNull() | (valid_from <= date))
            & (valid_to.isNull() | (date < valid_to))
        )
        .select("id", "reading_date", "cell", "change_id", "mean_c")
    )
