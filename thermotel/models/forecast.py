"""Forecast each cell's mean temperature for the next day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.models.evaluation import ModelResult, evaluate_rmse
from thermotel.models.linear import fit_least_squares
from thermotel.operators.series import cell_date_window, lag_by_days
from thermotel.sources.scratch import materialize

_LAGS = range(2, 8)
# Temperatures rarely change by more than this in a few days. A larger jump is more likely a faulty reading.
_FEATURE_CLIP_C = 5.0
_FEATURES = (*(f"lag_{days}" for days in _LAGS), "to_week", "to_month", "spike")


def forecast_next_day(daily: DataFrame, test_days: int = 14) -> ModelResult:
    """Train on all but the last ``test_days`` dates, and return one-day-ahead forecasts for those dates.

    A single autoregressive model is shared by all cells. It predicts the change from the previous day, so with
    zero weights it reduces to a persistence forecast, which is also the evaluation baseline.
    """
    examples = materialize(_build_features(daily))
    epoch_day = F.unix_date("reading_date")
    is_test = (
        epoch_day > (examples.select(F.max(epoch_day)).first()[0] or 0) - test_days
    )
    examples = examples.filter(F.col("previous_c").isNotNull())

    daily_change = F.col("actual_c") - F.col("previous_c")
    model = fit_least_squares(
        examples.filter(~is_test), _FEATURES, daily_change, penalty=0.01
    )
    forecasts = examples.filter(is_test).select(
        "cell",
        "reading_date",
        "actual_c",
        "previous_c",
        (F.col("previous_c") + model.score()).alias("forecast_c"),
    )
    return ModelResult(
        forecasts, evaluate_rmse(forecasts, "actual_c", "forecast_c", "previous_c")
    )


def _build_features(daily: DataFrame) -> DataFrame:
    """Build features as differences from the previous day's mean, using only earlier dates and 0 for nulls."""
    previous_c = F.col("previous_c")
    history = daily.select(
        "cell",
        "reading_date",
        F.col("mean_c").alias("actual_c"),
        lag_by_days("mean_c").alias("previous_c"),
        *(lag_by_days("mean_c", days).alias(f"lag_{days}") for days in _LAGS),
        F.avg("mean_c").over(cell_date_window().rangeBetween(-8, -2)).alias("to_week"),
        F.avg("mean_c")
        .over(cell_date_window().rangeBetween(-28, -2))
        .alias("to_month"),
    )
    features = {
        name: _clip_difference(F.col(name) - previous_c)
        for name in _FEATURES
        if name != "spike"
    }
    # The spike is the excess over the clip limit when the previous day deviates from both the day and week before it.
    day_diff, week_diff = (
        F.coalesce(F.col(name) - previous_c, F.lit(0.0))
        for name in ("lag_2", "to_week")
    )
    jump = F.when(F.abs(day_diff) < F.abs(week_diff), day_diff).otherwise(week_diff)
    return history.withColumns({**features, "spike": jump - _clip_difference(jump)})


def _clip_difference(difference: Column) -> Column:
    return F.greatest(
        F.least(F.coalesce(difference, F.lit(0.0)), F.lit(_FEATURE_CLIP_C)),
        F.lit(-_FEATURE_CLIP_C),
    )
