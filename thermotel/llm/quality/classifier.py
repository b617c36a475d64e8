"""A quality classifier: regularised quadratic discriminant analysis of text statistics (Friedman, 1989).

Each class is modelled as a Gaussian over transformed statistics. Training is a single aggregation of sums and
products over all labelled rows. Each class covariance is shrunk towards the pooled covariance and a spherical one,
then factorised once; scoring is a column expression that computes the difference of the two log densities.

Far from both classes, that difference is very large and its sign is arbitrary. Junk text can take any form, so the
distance to the junk class is capped, which gives out-of-distribution texts a low score.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import sum_columns
from thermotel.llm.quality.statistics import share
from thermotel.llm.texts import named

# Keeps the covariance matrix invertible when all statistics have zero variance.
_RIDGE = 1e-6
# Additive smoothing: extra ordinary words per text, so that one unusual word doesn't dominate a short text's score.
_PRIOR_WORD_COUNT = 20


def features() -> list[Column]:
    """Return the non-null feature columns. Sizes are log-scaled and rates square-rooted to stabilise variance."""
    rates = [
        *(
            share(name, "n_words")
            for name in ("n_symbols", "n_repeat_words", "n_short_words", "n_stops")
        ),
        *(share(name, "n_words") for name in ("n_punctuation", "n_exclamations")),
        *(share(name, "word_chars") for name in ("n_capitals", "n_digits")),
        share("n_dup_lines", "n_lines"),
    ]
    sizes = [
        F.col("n_words"),
        share("word_chars", "n_words"),
        share("n_words", "n_lines"),
    ]
    smoothed_word_count = F.col("n_words") + _PRIOR_WORD_COUNT
    # Use a ratio of logarithms, because the plain type-token ratio tends towards 0 in any long text.
    lexical_diversity = F.log(F.col("n_distinct_words") + _PRIOR_WORD_COUNT) / F.log(
        smoothed_word_count
    )
    # Near zero in real text. A square root would amplify that noise and make gibberish harder to separate.
    vowelless_rate = F.col("n_vowelless_words") / smoothed_word_count
    return [
        *map(F.sqrt, rates),
        *map(F.log1p, sizes),
        lexical_diversity,
        vowelless_rate,
    ]


@dataclass(frozen=True)
class Gaussian:
    """A multivariate Gaussian. ``whitening`` is the lower-triangular inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, point: Column, max_distance: float = math.inf) -> Column:
        """Return the log density, with the Mahalanobis distance capped at ``max_distance``.

        Omits the constant term shared by all Gaussians of this dimension.
        """
        whitened_mean = self.whitening @ self.mean
        whitened = (
            sum_columns(
                point[j] * float(weight) for j, weight in enumerate(row[: i + 1])
            )
            - float(whitened_mean[i])
            for i, row in enumerate(self.whitening)
        )
        squared_distance = F.least(
            sum_columns(F.pow(z, 2) for z in whitened), F.lit(max_distance**2)
        )
        return float(np.log(np.diag(self.whitening)).sum()) - squared_distance / 2


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier. ``classes`` holds the Gaussians for labels 0 and 1, or is empty if either had no rows."""

    prior_log_odds: float
    classes: Sequence[Gaussian]

    def score(self, stats_df: DataFrame, max_junk_distance: float = 16.0) -> DataFrame:
        """Add ``score``, the probability of label 1, to a DataFrame of text statistics. Empty texts are scored too.

        The Mahalanobis distance to the junk class (label 0) is capped at ``max_junk_distance``.
        """
        # Stage the features in the score column, so that they are computed once and cause no column name collisions.
        log_odds = F.lit(self.prior_log_odds)
        if self.classes:
            junk, good = self.classes
            log_odds += good.log_density(F.col("score")) - junk.log_density(
                F.col("score"), max_junk_distance
            )
        return stats_df.withColumn("score", F.array(*features())).withColumn(
            "score", 1 / (1 + F.exp(-log_odds))
        )


def train(
    stats_df: DataFrame,
    label: str = "quality",
    pooling: float = 0.8,
    sphering: float = 0.05,
) -> QualityClassifier:
    """Fit a classifier on the text statistics of rows whose ``label`` is 0 or 1; other labels and nulls are ignored.

    ``pooling`` and ``sphering`` are the weights of the two shrinkage targets. Good texts have such low variance that
    without strong pooling any short one is an outlier. If either label has no examples, every score is the
    smoothed fraction of positive labels, which is 0.5 for an empty training set.
    """
    feature_cols = [*features(), F.lit(1.0)]
    training_df = stats_df.select(
        named(label).cast("int").alias("label"), F.array(*feature_cols).alias("x")
    )
    upper_indices = np.triu_indices(len(feature_cols))
    x = F.col("x")
    product_sums = (F.sum(x[int(i)] * x[int(j)]) for i, j in zip(*upper_indices))
    moments = np.zeros((2, len(feature_cols), len(feature_cols)))
    for class_id, *sums in (
        training_df.filter(F.col("label").isin(0, 1))
        .groupBy("label")
        .agg(*product_sums)
        .collect()
    ):
        moments[class_id][upper_indices] = moments[class_id].T[upper_indices] = sums

    counts = moments[:, -1, -1]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityClassifier(prior_log_odds, ())
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_covariance = np.average(covariances, axis=0, weights=counts)
    # Scale the spherical target by each feature's variance, so that shrinkage is scale-invariant.
    variances = (
        np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 0) + _RIDGE
    )

    def shrink(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled_covariance
        scale = np.mean(np.diag(blended) / variances)
        return (1 - sphering) * blended + np.diag(
            (sphering * scale + _RIDGE) * variances
        )

    return QualityClassifier(
        prior_log_odds,
        [Gaussian.of(mean, shrink(cov)) for mean, cov in zip(means, covariances)],
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from summed pairwise products of the features and a trailing constant 1."""
    averages = moments / moments[-1, -1]
    mean = averages[-1, :-1]
    return mean, averages[:-1, :-1] - np.outer(mean, mean)
