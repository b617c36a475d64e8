"""Tests for model quality on held-out rows and for leakage of held-out data into predictions."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import data_dir, run_reference_query, haversine_km, open_duckdb, rows
from thermotel import schemas
from thermotel.functions.geohash import CELLS
from thermotel.models.countries import predict_countries
from thermotel.models.faults import score_site_faults
from thermotel.models.forecast import forecast_next_day
from thermotel.models.ranker import select_best_candidates
from thermotel.models.spatial import estimate_unobserved_cells
from thermotel.operators.cells import cell_to_geohash
from thermotel.operators.hotels import placed_hotels
from thermotel.operators.weather import daily_means
from thermotel.plans import learning
from thermotel.plans import learning
from thermotel.sources.dataset import Dataset
from thermotel.sources.scratch import materialize


@pytest.fixture(scope="module")
def data(spark):
    return Dataset(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def daily(data):
    return materialize(daily_means(data.weather))


def expected_daily_means(input_dir) -> pd.DataFrame:
    return run_reference_query(open_duckdb(input_dir), "daily_means").to_pandas()


def error(predicted, actual) -> float:
    return math.sqrt(((predicted - actual) ** 2).mean())


def test_forecast_beats_persistence_baseline(data, daily):
    result = forecast_next_day(daily)
    predictions = cell_to_geohash(result.predictions).toArrow().to_pandas()
    reference = expected_daily_means(data.folder)
    observed_keys = set(zip(reference.geohash, reference.reading_date))
    first_test_day = reference.reading_date.max() - dt.timedelta(days=13)
    one_day = dt.timedelta(days=1)
    expected_keys = [
        (cell, day)
        for cell, day in observed_keys
        if day >= first_test_day and (cell, day - one_day) in observed_keys
    ]
    assert sorted(zip(predictions.geohash, predictions.reading_date)) == sorted(
        expected_keys
    )
    assert result.evaluation.model == pytest.approx(
        error(predictions.forecast_c, predictions.actual_c)
    )
    assert result.evaluation.baseline == pytest.approx(
        error(predictions.previous_c, predictions.actual_c)
    )
    assert result.evaluation.model < 0.95 * result.evaluation.baseline


def test_forecast_does_not_leak_same_day_or_future_data(daily):
    is_from_cutoff = F.col("reading_date") >= dt.date(2024, 2, 20)
    perturbed_df = daily.withColumn(
        "mean_c", F.when(is_from_cutoff, -F.col("mean_c")).otherwise(F.col("mean_c"))
    )
    expected, actual = (
        rows(
            forecast_next_day(means_df)
            .predictions.where("reading_date <= '2024-02-20'")
            .drop("actual_c")
        )
        for means_df in (daily, perturbed_df.repartition(3))
    )
    assert expected and [row[:2] for row in expected] == [row[:2] for row in actual]
    assert [row[-1] for row in expected] == pytest.approx(
        [row[-1] for row in actual], abs=1e-9
    )


def test_spatial_estimates_halve_rmse_of_daily_mean_baseline(data, daily):
    result = estimate_unobserved_cells(daily, placed_hotels(data.hotels))
    predictions = cell_to_geohash(result.predictions).toArrow().to_pandas()
    reference = expected_daily_means(data.folder)
    held_out = reference[reference.geohash.str[-1].isin(["0", "d", "s"])]
    unobserved_cells = set(
        run_reference_query(open_duckdb(data.folder), "placed_hotels")[
            "geohash"
        ].to_pylist()
    ) - set(reference.geohash)
    expected_keys = list(zip(held_out.geohash, held_out.reading_date))
    expected_keys += [
        (cell, day) for cell in unobserved_cells for day in set(reference.reading_date)
    ]
    assert sorted(zip(predictions.geohash, predictions.reading_date)) == sorted(
        expected_keys
    )
    assert np.isfinite(predictions.estimate_c).all()
    baseline = held_out.reading_date.map(
        reference.drop(held_out.index).groupby("reading_date").mean_c.mean()
    )
    assert result.evaluation.baseline == pytest.approx(error(baseline, held_out.mean_c))
    assert result.evaluation.model == pytest.approx(
        error(predictions.estimate_c, predictions.actual_c)
    )
    assert result.evaluation.model <= result.evaluation.baseline / 2


def test_held_out_cells_do_not_leak_into_spatial_estimates(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    daily_df = materialize(daily_means(data.weather))
    is_held_out = CELLS.geohash("cell").rlike("[0ds]$")
    perturbed_df = daily_df.withColumn(
        "mean_c", F.when(is_held_out, 55.0).otherwise(F.col("mean_c"))
    )
    expected, actual = (
        rows(
            estimate_unobserved_cells(
                means_df, placed_hotels(data.hotels)
            ).predictions.drop("actual_c")
        )
        for means_df in (daily_df, perturbed_df)
    )
    assert all(math.isfinite(row[-1]) for row in expected)
    assert [row[-1] for row in expected] == pytest.approx(
        [row[-1] for row in actual], abs=1e-9
    )


@pytest.mark.parametrize("tables", ["edge_cases", "sample"])
def test_climate_zones_converge_and_are_no_worse_than_quantile_bins(
    spark, odd_dir, data, tables
):
    input_dir = odd_dir if tables == "edge_cases" else data.folder
    zones = (
        learning.climate_zones(spark, input_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["mean_c", "geohash"])
    )
    expected = (
        expected_daily_means(input_dir)
        .groupby("geohash")
        .mean_c.agg(["mean", "min", "max", "count"])
        .query("count >= 28")
    )
    profiles = zones[["mean_c", "min_c", "max_c"]].to_numpy()
    assert len(zones) == len(expected) and profiles == pytest.approx(
        expected.loc[zones.geohash].to_numpy()[:, :3]
    )

    zone_ids = sorted(set(zones.zone))
    centroids = np.array(
        [profiles[zones.zone == zone_id].mean(axis=0) for zone_id in zone_ids]
    )
    assert (
        zone_ids == list(range(1, len(zone_ids) + 1))
        and len(zone_ids) <= 8
        and (np.diff(centroids[:, 0]) >= 0).all()
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(zones)), zones.zone - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.95
    bins = [members for members in np.array_split(profiles, 8) if len(members)]
    assert assigned_sq_distances.sum() <= sum(
        ((members - members.mean(axis=0)) ** 2).sum() for members in bins
    )


def test_country_model_predicts_from_coordinates(data):
    result = predict_countries(data.hotels, data.countries)
    predictions = result.predictions.collect()
    country_codes = {row.country_code for row in data.countries.collect()}
    located_hotels = placed_hotels(data.hotels).where("id IS NOT NULL").collect()
    non_training_ids = [
        row.id
        for row in located_hotels
        if (row.country or "").upper() not in country_codes or row.id % 5 == 0
    ]
    assert sorted(row.id for row in predictions) == sorted(non_training_ids)
    is_correct = [
        row.known_country == row.predicted_country
        for row in predictions
        if row.known_country
    ]
    assert (
        result.evaluation.model == pytest.approx(np.mean(is_correct))
        and np.mean(is_correct) >= 0.9
    )


def test_country_model_handles_remote_hotel_and_empty_training_set(spark, data):
    country_code = data.countries.first().country_code
    hotels = [
        (1, None, country_code.lower(), None, None, 10.0, 10.0),
        (5, None, None, None, None, -80.0, -170.0),
    ]
    hotels = spark.createDataFrame(hotels, schemas.HOTELS_SCHEMA)
    assert rows(predict_countries(hotels, data.countries).predictions) == [
        (5, -80.0, -170.0, None, country_code)
    ]
    assert (
        predict_countries(hotels.where("id = 5"), data.countries)
        .predictions.first()
        .predicted_country
        is None
    )


def test_ranker_beats_first_candidate_baseline_without_leaking_held_out_positions(
    spark,
):
    data = Dataset(spark, data_dir("sf0.1"))
    result = select_best_candidates(
        data.hotels, data.countries, data.geocoder_responses
    )
    assert (
        result.evaluation.rows >= 1_000
        and result.evaluation.model > result.evaluation.baseline
    )

    predictions = rows(result.predictions)
    candidates_by_query = dict(
        data.geocoder_responses.select("address_query", "results").collect()
    )
    assert len({row[:2] for row in predictions}) == len(predictions)
    assert all(
        tuple(candidates_by_query[query][choice - 1].geometry) == (lat, lng)
        for _, query, choice, lat, lng in predictions
    )
    true_positions = {
        row.id: (row.latitude, row.longitude)
        for row in placed_hotels(data.hotels).collect()
    }
    is_correct = [
        haversine_km(true_positions[row[0]], row[3:]) <= 10
        for row in predictions
        if row[0] in true_positions
    ]
    assert np.mean(is_correct) == pytest.approx(result.evaluation.model, abs=0.02)

    masked_df = data.hotels.withColumn(
        "latitude", F.when(F.col("id") % 5 != 0, F.col("latitude"))
    )
    assert (
        rows(
            select_best_candidates(
                masked_df, data.countries, data.geocoder_responses
            ).predictions
        )
        == predictions
    )


def test_ranker_skips_invalid_candidates_and_failed_or_timed_out_responses(
    spark, odd_dir
):
    choices = {
        row.address_query: row.choice
        for row in learning.geocode_result_ranker(spark, odd_dir).collect()
    }
    assert choices["null result, Oro"] == 2 and "just in time, Oro" in choices
    assert not {
        "too slow, Oro",
        "refused, Oro",
        "half geometry, Oro",
        "out of range, Oro",
    } & set(choices)


def test_injected_faults_rank_first_and_are_classified(spark):
    rng = random.Random(6)
    faults = {0: "biased", 1: "noisy", 2: "stuck", 3: "wrong_unit"}
    readings = []
    for day in range(40):
        base_temp = rng.gauss(10, 1.5)
        date = dt.date(2024, 1, 1) + dt.timedelta(days=day)
        for site in range(60):
            celsius = base_temp + rng.gauss(0, 0.4)
            celsius = {0: celsius + 5, 1: rng.gauss(base_temp, 4), 2: 10.0}.get(
                site, celsius
            )
            temps = (
                (celsius, 1.8 * celsius + 32)
                if site == 3
                else (1.8 * celsius + 32, celsius)
            )
            readings.append(
                (
                    float(site % 4 * 10),
                    site / 1000,
                    *temps,
                    date.year,
                    date.month,
                    date.day,
                )
            )
    readings += [
        (80.0, 80.0, None, None, 2024, 1, 1),
        (None, 0.0, 1.0, 1.0, 2024, 1, 1),
    ]
    readings += [(0.0, 0.0, math.nan, -999.0, 2024, 1, 1)]
    ranked = sorted(
        score_site_faults(
            spark.createDataFrame(readings, schemas.WEATHER_SCHEMA)
        ).collect(),
        key=lambda r: r.rank,
    )
    assert [row.rank for row in ranked] == list(range(1, 62))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert {round(row.lng * 1000): row.likely_fault for row in ranked[:4]} == faults
    assert not any(row.likely_fault for row in ranked[4:])


def test_faults_of_varying_magnitude_rank_above_healthy_sites(spark):
    rng, readings = random.Random(7), []
    fault_magnitudes = {site: rng.uniform(2, 6) for site in rng.sample(range(400), 40)}
    for day in range(40):
        base_temps = [rng.gauss(10, 3) for _ in range(8)]
        date = dt.date(2024, 1, 1) + dt.timedelta(days=day)
        for site in range(400):
            magnitude = fault_magnitudes.get(site, 0)
            celsius = (
                base_temps[site % 8]
                + rng.gauss(0, 0.7)
                + (rng.gauss(0, magnitude) if site % 3 else -magnitude)
            )
            readings.append(
                (
                    site % 8 * 10.0,
                    site / 2000,
                    1.8 * celsius + 32,
                    celsius,
                    *date.timetuple()[:3],
                )
            )
    top_sites = (
        score_site_faults(spark.createDataFrame(readings, schemas.WEATHER_SCHEMA))
        .where("rank <= 40")
        .collect()
    )
    assert sum(round(row.lng * 2000) in fault_magnitudes for row in top_sites) >= 38


def test_model_logs_evaluation_with_default_logging_config(spark, caplog):
    learning.hotel_country_model(spark, data_dir("sf0.001"))
    assert any(
        record.name == learning.__name__ and "baseline" in record.message
        for record in caplog.records
    )
