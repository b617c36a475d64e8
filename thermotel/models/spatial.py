"""Estimate daily temperatures for the cells that have hotels but no weather site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.geohash import CELLS, Grid
from thermotel.models.evaluation import ModelResult, evaluate_rmse
from thermotel.models.linear import fit_least_squares
from thermotel.sources.scratch import materialize

# Cells whose geohash ends in one of these characters are held out for evaluation.
HELD_OUT_SUFFIXES = ("0", "d", "s")
# Grid rows per latitude band: about 11 degrees.
_BAND_ROWS = 64
# Spatial scales used to estimate a cell, from coarsest to finest.
_SCALES = ("globe", "band", "region", "district", "neighbours")
_GRIDS = {"region": Grid(2), "district": Grid(3), "neighbours": CELLS}


def estimate_unobserved_cells(daily: DataFrame, hotel_cells: DataFrame) -> ModelResult:
    """Return ``estimate_c`` for unobserved hotel cells on every date, and for held-out cells on their own dates.

    Each cell is estimated from same-day means at successively finer spatial scales. Each scale corrects the
    previous one, and a scale without data contributes zero. The correction weights are fitted on the training
    cells using leave-one-out means. The baseline is the global mean for the day.
    """
    is_held_out = F.right(CELLS.geohash("cell"), F.lit(1)).isin(*HELD_OUT_SUFFIXES)
    observed = materialize(
        daily.select("cell", "reading_date", "mean_c", (~is_held_out).alias("is_known"))
    )
    train_df = observed.filter("is_known")

    # There are few distinct dates, so they safely fit in a single array.
    all_dates = observed.select(F.collect_set("reading_date")).scalar()
    unobserved = (
        hotel_cells.select("cell")
        .distinct()
        .join(observed.select("cell").distinct(), "cell", "left_anti")
        .select("cell", all_dates.alias("dates"))
        .select(
            "cell",
            F.explode("dates").alias("reading_date"),
            F.lit(False).alias("is_known"),
        )
    )
    overall_mean_c = train_df.select(
        F.coalesce(F.round(F.avg("mean_c"), 6), F.lit(0.0))
    ).first()[0]
    examples = materialize(
        _with_scale_corrections(
            observed.unionByName(unobserved, allowMissingColumns=True),
            train_df,
            overall_mean_c,
        )
    )

    # Fit the residual from the finest available mean, so zero weights apply every correction in full.
    feature_cols = _SCALES[1:]
    model = fit_least_squares(
        examples.filter("is_known"),
        feature_cols,
        F.col("mean_c") - F.col("closest_c"),
        penalty=0.01,
    )
    estimates = examples.filter(~F.col("is_known")).select(
        "cell",
        "reading_date",
        F.col("mean_c").alias("actual_c"),
        (F.col("closest_c") + model.score()).alias("estimate_c"),
        "globe_c",
    )
    evaluation = evaluate_rmse(estimates, "actual_c", "estimate_c", "globe_c")
    return ModelResult(estimates.drop("globe_c"), evaluation)


def _zone_key(scale: str) -> Column:
    if scale in _GRIDS:
        return CELLS.parent("cell", _GRIDS[scale])
    return F.floor(CELLS.row("cell") / _BAND_ROWS) if scale == "band" else F.lit(0)


def _with_scale_corrections(
    df: DataFrame, train_df: DataFrame, overall_mean_c: float
) -> DataFrame:
    """Add each scale's difference from the next coarser mean, and ``closest_c``, the finest available mean."""
    self_count = F.col("is_known").cast("int")
    self_c = F.when(F.col("is_known"), F.col("mean_c")).otherwise(0.0)
    df = df.withColumn("closest_c", F.lit(overall_mean_c))
    for scale in _SCALES:
        totals = train_df.groupBy("reading_date", _zone_key(scale).alias("zone"))
        totals = totals.agg(F.sum("mean_c").alias("sum_c"), F.count("*").alias("cells"))
        if scale in _GRIDS:
            neighbourhoods = totals.withColumn(
                "zone", F.explode(_GRIDS[scale].around("zone"))
            ).groupBy("reading_date", "zone")
            totals = neighbourhoods.agg(
                F.sum("sum_c").alias("sum_c"), F.sum("cells").alias("cells")
            )
        leave_one_out_c = F.try_divide(
            F.col("sum_c") - self_c, F.col("cells") - self_count
        )
        scale_mean_c = F.coalesce(leave_one_out_c, F.col("closest_c"))
        df = (
            df.withColumn("zone", _zone_key(scale))
            .join(totals, ["reading_date", "zone"], "left")
            .withColumns(
                {scale: scale_mean_c - F.col("closest_c"), "closest_c": scale_mean_c}
            )
            .drop("zone", "sum_c", "cells")
        )
    return df.withColumn("globe_c", F.col("globe") + overall_mean_c)
