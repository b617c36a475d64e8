"""Evaluate models on held-out data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Evaluation:
    """The value of ``metric`` for a model and its baseline, measured on ``rows`` held-out rows."""

    metric: str
    rows: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class ModelResult:
    predictions: DataFrame
    evaluation: Evaluation


def is_held_out() -> Column:
    """Hold out every fifth id. Splitting by id keeps duplicate rows on the same side of the train/test split."""
    return F.col("id") % 5 == 0


def evaluate_rmse(
    df: DataFrame, actual_col: str, prediction_col: str, baseline_col: str
) -> Evaluation:
    rmse_exprs = (
        F.sqrt(F.avg(F.pow(F.col(name) - F.col(actual_col), 2)))
        for name in (prediction_col, baseline_col)
    )
    return Evaluation(
        "root mean squared error", *df.select(F.count(actual_col), *rmse_exprs).first()
    )


def evaluate_hit_rate(
    df: DataFrame, metric: str, model_hit: Column, baseline_hit: Column
) -> Evaluation:
    hit_rates = (
        F.avg(F.when(hit, 1).otherwise(0)) for hit in (model_hit, baseline_hit)
    )
    return Evaluation(metric, *df.select(F.count("*"), *hit_rates).first())
