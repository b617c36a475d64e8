"""Date expressions for tables that store year, month and day in separate, unvalidated columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotel.functions.columns import ColumnOrName, as_column
from thermotel.schemas import DATE_PARTS


def reading_date() -> Column:
    """Build a date from the numeric or string ``year``, ``month`` and ``day`` columns, or null if invalid.

    The parts are validated arithmetically because ``make_date`` throws on dates like 30 February in ANSI mode.
    """
    year, month, day = (F.col(part).try_cast("int") for part in DATE_PARTS)
    is_leap_year = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = (
        F.when(month == 2, 28 + is_leap_year.cast("int"))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    is_valid = (
        year.between(1, 9999) & month.between(1, 12) & day.between(1, days_in_month)
    )
    return F.make_date(F.when(is_valid, year), month, day)


def date_parts(date: ColumnOrName) -> dict[str, Column]:
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def year_and_month(date: ColumnOrName) -> list[Column]:
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def date_key(timestamp: ColumnOrName) -> Column:
    """Convert a date or timestamp to a yyyymmdd integer for use as a partition value."""
    return (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return as_column(timestamp).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)").cast(
        "double"
    ) / 3600


def day_block(date: ColumnOrName) -> Column:
    """Return the index of the 64-day block containing the date.

    Together with :func:`day_bit`, this encodes a set of dates as one 64-bit bitmap per block. Distinct dates
    can then be counted with ``bit_or`` and ``bit_count``, shuffling one row per block instead of one per day.
    """
    return F.shiftright(F.unix_date(date), 6)


def day_bit(date: ColumnOrName) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.unix_date(date).bitwiseAND(63)
    )
