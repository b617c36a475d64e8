"""Linear models fitted with Spark ML and applied as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import sum_columns

# Task completion order affects the last digits of the weights, so round them to make runs reproducible.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class LinearModel:
    weights: Mapping[str, float]

    def score(self) -> Column:
        return sum_columns(
            [
                F.lit(0.0),
                *(F.col(name) * weight for name, weight in self.weights.items()),
            ]
        )


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label: Column, penalty: float
) -> LinearModel:
    """Fit a ridge regression with no intercept in a single pass. All weights are zero for empty input."""
    estimator = LinearRegression(
        solver="normal", fitIntercept=False, standardization=False, regParam=penalty
    )
    return _fit(estimator, df, feature_cols, label)


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label: Column, penalty: float
) -> LinearModel:
    """Fit a logistic regression for ranking. The score omits the intercept, which doesn't affect the order."""
    return _fit(
        LogisticRegression(regParam=penalty, maxIter=30, family="binomial"),
        df,
        feature_cols,
        label,
    )


def _fit(
    estimator: Estimator, df: DataFrame, feature_cols: Sequence[str], label: Column
) -> LinearModel:
    feature_vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in feature_cols))
    )
    train_df = df.select(
        feature_vector.alias("features"), label.cast("double").alias("label")
    )
    min_label, max_label = train_df.select(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return LinearModel({})
    weights = estimator.fit(train_df).coefficients.toArray()
    return LinearModel(
        {
            name: round(float(weight), _WEIGHT_DECIMALS)
            for name, weight in zip(feature_cols, weights)
        }
    )
