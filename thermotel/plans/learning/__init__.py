"""Entry points for models trained on the input tables. Models with a holdout set log their score against a baseline."""

import logging

from pyspark.sql import DataFrame, SparkSession

from thermotel.models import countries, faults, forecast, ranker, spatial, zones
from thermotel.models.evaluation import ModelResult
from thermotel.operators.cells import cell_to_geohash
from thermotel.operators.hotels import placed_hotels
from thermotel.operators.weather import daily_means
from thermotel.sources.dataset import Dataset

log = logging.getLogger(__name__)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day temperatures per cell for the last two weeks, using a model trained on earlier dates."""
    result = forecast.forecast_next_day(daily_means(Dataset(spark, data_dir).weather))
    return cell_to_geohash(_report_evaluation("next-day forecast", result))


def temperature_spatial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily temperatures for hotel cells with no weather site, and for holdout cells alongside actuals."""
    data = Dataset(spark, data_dir)
    result = spatial.estimate_unobserved_cells(
        daily_means(data.weather), placed_hotels(data.hotels)
    )
    return cell_to_geohash(_report_evaluation("spatial estimate", result))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into eight climate zones, so hotels can be labelled by joining on their cell."""
    return cell_to_geohash(
        zones.cluster_climate_zones(daily_means(Dataset(spark, data_dir).weather))
    )


def hotel_country_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict countries from coordinates for hotels without a recognized country code and for the holdout set."""
    data = Dataset(spark, data_dir)
    return _report_evaluation(
        "country model", countries.predict_countries(data.hotels, data.countries)
    )


def geocode_result_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each hotel's best geocoder candidate, using a ranker trained on hotels with known coordinates."""
    data = Dataset(spark, data_dir)
    return _report_evaluation(
        "candidate ranker",
        ranker.select_best_candidates(
            data.hotels, data.countries, data.geocoder_responses
        ),
    )


def weather_site_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather sites by how likely they are to be biased, noisy, stuck or reporting the wrong unit."""
    return cell_to_geohash(faults.score_site_faults(Dataset(spark, data_dir).weather))


def _report_evaluation(model_name: str, result: ModelResult) -> DataFrame:
    """Log the evaluation score and return the predictions.

    The score is part of the job's output, so it is emitted even if logging has not been configured.
    """
    if log.level == logging.NOTSET:
        log.setLevel(logging.INFO)
    if not log.hasHandlers():
        log.addHandler(logging.StreamHandler())
    log.info("%s: %s", model_name, result.evaluation)
    return result.predictions
