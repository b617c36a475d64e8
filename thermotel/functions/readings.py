"""Validation rules for weather readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotel.functions.columns import first_matching_label, round_for_comparison
from thermotel.functions.dates import reading_date
from thermotel.functions.earth import is_valid_position, lacks_valid_position

# Inclusive bounds for plausible daily mean temperatures.
PLAUSIBLE_RANGE_C = (-90, 60)
PLAUSIBLE_RANGE_F = (-130, 140)
MAX_UNIT_MISMATCH_F = 1


def has_valid_position_and_date() -> Column:
    """Check that a reading has valid coordinates and a valid date. Never returns null."""
    return (is_valid_position("lat", "lng") & reading_date().isNotNull()).eqNullSafe(
        True
    )


def is_usable() -> Column:
    """Return true for valid coordinates, a valid date and a plausible Celsius value; false or null otherwise."""
    return (
        F.col("avg_tmpr_c").between(*PLAUSIBLE_RANGE_C)
        & is_valid_position("lat", "lng")
        & reading_date().isNotNull()
    )


def unit_mismatch_f() -> Column:
    """Return the absolute difference between the Fahrenheit value and the Celsius value converted to Fahrenheit."""
    return F.abs(F.col("avg_tmpr_f") - (1.8 * F.col("avg_tmpr_c") + 32))


def rejection_reason() -> Column:
    """Return the reason to exclude a reading from averages, or null if valid. One null temperature is allowed."""
    fahrenheit = F.col("avg_tmpr_f")
    celsius = F.col("avg_tmpr_c")
    mismatch = unit_mismatch_f()
    return first_matching_label(
        [
            (lacks_valid_position("lat", "lng"), "position"),
            (reading_date().isNull(), "date"),
            (fahrenheit.isNull() & celsius.isNull(), "no_temperature"),
            (
                ~celsius.between(*PLAUSIBLE_RANGE_C)
                | ~fahrenheit.between(*PLAUSIBLE_RANGE_F),
                "implausible",
            ),
            # Rounding is slow, so short-circuit on the unrounded comparison first.
            (
                (mismatch > MAX_UNIT_MISMATCH_F)
                & (round_for_comparison(mismatch) > MAX_UNIT_MISMATCH_F),
                "unit_mismatch",
            ),
        ]
    )
