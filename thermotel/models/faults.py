"""Rank weather sites by how likely they are to be faulty, using unsupervised anomaly detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotel.functions.columns import first_matching_label
from thermotel.functions.dates import reading_date
from thermotel.functions.geohash import CELLS
from thermotel.functions.readings import (
    MAX_UNIT_MISMATCH_F,
    PLAUSIBLE_RANGE_C,
    has_valid_position_and_date,
    unit_mismatch_f,
)
from thermotel.operators.ordering import compute_exact_quantiles, with_prefix_sums
from thermotel.operators.skew import salted_join
from thermotel.operators.weather import assign_reading_cells
from thermotel.sources.scratch import materialize

_SITE = ["lat", "lng"]
# Fault -> (metric, minimum standard deviation). The floor is needed because the last two are zero for most sites.
_FAULT_THRESHOLDS = {
    "biased": ("bias_c", 0.25),
    "noisy": ("noise_c", 0.1),
    "stuck": ("stuck_share", 0.02),
    "wrong_unit": ("unit_error_share", 0.02),
}
# Shrink scores toward zero for sites with little data: a site with this many days keeps half its score.
_SHRINKAGE_DAYS = 5
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def score_site_faults(weather: DataFrame, score_threshold: float = 4) -> DataFrame:
    """Return each site's fault metrics, ``score``, ``likely_fault`` and ``rank`` (1 is the most anomalous).

    - ``bias_c``: the median difference from the other sites in the 3 x 3 cell neighbourhood.
    - ``noise_c``: the spread of that difference across days.
    - ``stuck_share``: the fraction of days that exactly repeat the previous day's value.
    - ``unit_error_share``: the fraction of days on which most Fahrenheit and Celsius values disagree.

    Each metric is standardized using its median and interquartile range across all sites, which are robust to
    a minority of faulty sites. The score is the largest of these robust z-scores.
    """
    site_metrics = materialize(_compute_fault_metrics(weather))
    metric_values = site_metrics.unpivot(
        _SITE, [name for name, _ in _FAULT_THRESHOLDS.values()], "symptom", "value"
    )
    quartile_specs = {
        name: ("value", p)
        for name, p in (("low", 0.25), ("middle", 0.5), ("high", 0.75))
    }
    quartiles = compute_exact_quantiles(
        metric_values.filter(F.col("value").isNotNull()), ["symptom"], quartile_specs
    )
    quartiles = {row.symptom: row for row in quartiles.collect()}

    shrinkage_factor = F.col("days") / (F.col("days") + _SHRINKAGE_DAYS)
    scores = {}
    for fault, (metric, min_sigma) in _FAULT_THRESHOLDS.items():
        q1, median, q3 = (
            round(quartiles[metric][name], 6) if metric in quartiles else 0.0
            for name in quartile_specs
        )
        z_score = (F.col(metric) - median) / max((q3 - q1) / _IQR_PER_SIGMA, min_sigma)
        scores[fault] = F.round(
            (F.abs(z_score) if fault == "biased" else z_score) * shrinkage_factor, 6
        )
    score = F.col("score")
    # Wrong units and stuck sensors also cause bias and noise, so they take precedence once they reach the threshold.
    fault_rules = [
        (scores[fault] >= score_threshold, fault) for fault in ("wrong_unit", "stuck")
    ]
    fault_rules += [
        ((score >= score_threshold) & (scores[fault] == score), fault)
        for fault in ("biased", "noisy")
    ]
    scored = site_metrics.withColumn("score", F.greatest(F.lit(0.0), *scores.values()))
    scored = scored.withColumn("likely_fault", first_matching_label(fault_rules))

    # Ties are ordered by latitude, so the healthy sites, which all score zero, can be bucketed by latitude too.
    bucket = F.struct(F.floor(-score * 100), F.when(score == 0, F.floor("lat")))
    ranked = with_prefix_sums(
        scored, [], [F.desc("score"), *_SITE], bucket, {"rank": F.lit(1)}
    )
    return ranked.select(*scored.columns, (F.col("rank") + 1).alias("rank"))


def _compute_fault_metrics(weather: DataFrame) -> DataFrame:
    celsius = F.col("avg_tmpr_c")
    mismatch = unit_mismatch_f()
    is_plausible = celsius.between(*PLAUSIBLE_RANGE_C)
    # A sentinel or NaN in either column is a missing value, not a unit error.
    is_comparable = celsius.between(-200, 200) & F.col("avg_tmpr_f").between(-200, 200)
    site_days = materialize(
        assign_reading_cells(
            weather.filter(has_valid_position_and_date())
            .groupBy(*_SITE, reading_date().alias("reading_date"))
            .agg(
                F.avg(F.when(is_plausible, celsius)).alias("site_c"),
                (
                    F.avg(
                        F.when(
                            is_comparable, (mismatch > MAX_UNIT_MISMATCH_F).cast("int")
                        )
                    )
                    > 0.5
                ).alias("has_unit_error"),
            )
        )
    )
    cell_day_keys = ["cell", "reading_date"]
    # Exclude values in the wrong unit, which would make all healthy neighbouring sites look biased.
    valid_c = F.when(~F.col("has_unit_error").eqNullSafe(True), F.col("site_c"))
    sum_exprs = [F.sum("sum_c").alias("sum_c"), F.sum("sites").alias("sites")]
    neighbourhood_totals = (
        site_days.groupBy(*cell_day_keys)
        .agg(F.sum(valid_c).alias("sum_c"), F.count(valid_c).alias("sites"))
        .withColumn("cell", F.explode(CELLS.around("cell")))
        .groupBy(*cell_day_keys)
        .agg(*sum_exprs)
    )
    site_c = F.col("site_c")
    neighbour_count = F.col("sites") - valid_c.isNotNull().cast("int")
    difference = site_c - F.try_divide(
        F.col("sum_c") - F.coalesce(valid_c, F.lit(0.0)), neighbour_count
    )
    previous_day_window = (
        Window.partitionBy(*_SITE)
        .orderBy(F.unix_date("reading_date"))
        .rangeBetween(-1, -1)
    )
    # Each site has one row per date, so the number of dates bounds the window partitions and percentile buffers.
    quartiles = F.percentile("difference_c", [0.25, 0.5, 0.75])
    return (
        salted_join(site_days, neighbourhood_totals, cell_day_keys, spread_by=_SITE)
        .withColumns(
            {
                "difference_c": difference,
                "repeats": site_c == F.first("site_c").over(previous_day_window),
            }
        )
        .groupBy(*_SITE, "cell")
        .agg(
            F.count("*").alias("days"),
            quartiles[1].alias("bias_c"),
            ((quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA).alias("noise_c"),
            F.avg(F.col("repeats").cast("int")).alias("stuck_share"),
            F.avg(F.col("has_unit_error").cast("int")).alias("unit_error_share"),
        )
    )
