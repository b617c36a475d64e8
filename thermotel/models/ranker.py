"""Rerank geocoder candidates with a trained model instead of always taking the first result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.earth import distance_km, is_valid_position
from thermotel.geocoding.addresses import with_address_query
from thermotel.geocoding.service import is_success
from thermotel.models.evaluation import ModelResult, evaluate_hit_rate, is_held_out
from thermotel.models.linear import fit_logistic
from thermotel.operators.skew import salted_join
from thermotel.sources.scratch import materialize

HIT_RADIUS_KM = 10
_KEY_COLUMNS = ["id", "address_query"]
_POSITION_COLUMNS = ["latitude", "longitude"]


def select_best_candidates(
    hotels: DataFrame, countries: DataFrame, responses: DataFrame
) -> ModelResult:
    """Return the best candidate's 1-based ``choice`` and position per id and query outside the training set.

    Hotels with known coordinates provide the labels: a candidate is positive if it lies within 10 km. A logistic
    regression predicts this from the candidate's rank, confidence and formatted address. The features never
    include the hotel's own coordinates. The baseline takes the first candidate with a valid position.
    """
    candidates = (
        responses.filter(is_success())
        .select("address_query", F.posexplode("results").alias("index", "result"))
        .select(
            "address_query",
            (F.col("index") + 1).alias("choice"),
            "result.*",
            "result.geometry.*",
        )
        .drop("geometry")
        .filter(is_valid_position("lat", "lng"))
    )
    hotel_queries = with_address_query(
        hotels.filter(F.col("id").isNotNull()), countries
    )
    has_position = is_valid_position(*_POSITION_COLUMNS).eqNullSafe(True)
    features = _build_features()
    examples = materialize(
        salted_join(
            hotel_queries.select(
                *_KEY_COLUMNS, "city", "country_name", *_POSITION_COLUMNS
            ),
            candidates,
            "address_query",
        ).select(
            *_KEY_COLUMNS,
            "choice",
            "lat",
            "lng",
            *(value.cast("double").alias(name) for name, value in features.items()),
            *(
                F.when(has_position, F.col(name)).alias(name)
                for name in _POSITION_COLUMNS
            ),
            (has_position & ~is_held_out()).alias("trains"),
        )
    )
    model = fit_logistic(
        examples.filter("trains"), list(features), _is_hit("lat", "lng"), penalty=0.01
    )

    inference_df = examples.filter(~F.col("trains"))
    candidate = F.struct("choice", "lat", "lng")
    predictions = inference_df.groupBy(*_KEY_COLUMNS).agg(
        F.max_by(candidate, F.struct(model.score(), -F.col("choice"))).alias("best"),
        F.min(candidate).alias("first"),
    )
    ground_truth = (
        inference_df.filter(F.col("latitude").isNotNull())
        .select(*_KEY_COLUMNS, *_POSITION_COLUMNS)
        .distinct()
    )
    evaluation = evaluate_hit_rate(
        ground_truth.join(predictions, _KEY_COLUMNS),
        f"share within {HIT_RADIUS_KM} km",
        _is_hit("best.lat", "best.lng"),
        _is_hit("first.lat", "first.lng"),
    )
    return ModelResult(predictions.select(*_KEY_COLUMNS, "best.*"), evaluation)


def _is_hit(lat_col: str, lng_col: str) -> Column:
    return distance_km(*_POSITION_COLUMNS, lat_col, lng_col) <= HIT_RADIUS_KM


def _build_features() -> dict[str, Column]:
    def normalize(name: str) -> Column:
        return F.lower(F.trim(name))

    formatted_address = normalize("formatted")
    city = normalize("city")
    flags = {
        "is_first": F.col("choice") == 1,
        "label_starts_with_city": formatted_address.startswith(
            F.concat(city, F.lit(","))
        ),
        "label_has_city": formatted_address.contains(city) & (city != ""),
        "label_has_country": formatted_address.endswith(normalize("country_name")),
        "query_has_place": normalize("address_query").contains(
            F.substring_index(formatted_address, ",", 1)
        ),
        "query_has_country": normalize("address_query").endswith(
            F.trim(F.substring_index(formatted_address, ",", -1))
        ),
    }
    return {
        "log_rank": F.log("choice"),
        "sureness": F.coalesce(F.col("confidence") / 10, F.lit(0.0)),
        **{name: flag.eqNullSafe(True) for name, flag in flags.items()},
    }
