"""Predict the country from coordinates to impute missing or unrecognized country codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotel.functions.geohash import Grid
from thermotel.geocoding.addresses import country_code
from thermotel.models.evaluation import ModelResult, evaluate_hit_rate, is_held_out
from thermotel.operators.hotels import placed_hotels
from thermotel.operators.skew import BUCKET_COLUMN, repartition_by_bucket, salted_join
from thermotel.sources.scratch import materialize

# A resolution of about 5 km is fine enough to separate towns on either side of a border.
_FINEST_GRID = Grid(5)
# Multiplier applied to the vote weight at each finer grid level.
_WEIGHT_PER_LEVEL = 4
# Pseudocount added to each vote's denominator, so one mislabelled hotel can't outvote its whole region.
_VOTE_SMOOTHING = 4


def predict_countries(hotels: DataFrame, countries: DataFrame) -> ModelResult:
    """Return ``predicted_country`` for hotels without a recognized code and for labelled, held-out hotels.

    Nearby training hotels vote on five geohash grids, from 5,000 km down to 5 km. The model is the resulting
    vote table, so training is an aggregation and inference is a join. Positions with no training hotels nearby
    fall back to the most common country, which is also the baseline.
    """
    # Safe to broadcast: there are at most 676 two-letter codes.
    known_countries = F.broadcast(
        countries.select(F.col("country_code").alias("known_country"))
    )
    examples = (
        placed_hotels(hotels)
        .filter(F.col("id").isNotNull())
        .join(known_countries, country_code() == F.col("known_country"), "left")
        .select(
            "id",
            "latitude",
            "longitude",
            "known_country",
            _FINEST_GRID.cell("latitude", "longitude").alias("spot"),
        )
    )
    is_train = F.col("known_country").isNotNull() & ~is_held_out()
    cell_counts = materialize(
        examples.filter(is_train)
        .groupBy("spot", F.col("known_country").alias("country"))
        .count()
    )
    country_totals = cell_counts.groupBy("country").agg(F.sum("count").alias("hotels"))
    most_common = F.lit(
        country_totals.select(
            F.max_by("country", F.struct("hotels", "country"))
        ).first()[0]
    ).cast("string")

    inference_df = examples.filter(~is_train)
    tiles = _explode_grid_levels(inference_df.select("spot").distinct())
    # Small inputs fan out into many votes, so count the votes to size the partitions that aggregate them.
    votes = materialize(
        tiles.join(
            _compute_country_votes(cell_counts).hint("merge"), ["precision", "tile"]
        ).drop("precision", "tile")
    )
    top_countries = (
        repartition_by_bucket(votes, ["spot"], votes.count())
        .groupBy(BUCKET_COLUMN, "spot", "country")
        .agg(F.round(F.sum("vote"), 9).alias("support"))
        .groupBy(BUCKET_COLUMN, "spot")
        .agg(F.max_by("country", F.struct("support", "country")).alias("winner"))
        .drop(BUCKET_COLUMN)
    )
    predictions = materialize(
        salted_join(inference_df, top_countries, "spot", "left").select(
            "id",
            "latitude",
            "longitude",
            "known_country",
            F.coalesce("winner", most_common).alias("predicted_country"),
        )
    )
    label = F.col("known_country")
    evaluation = evaluate_hit_rate(
        predictions.filter(label.isNotNull()),
        "accuracy",
        label == F.col("predicted_country"),
        label == most_common,
    )
    return ModelResult(predictions, evaluation)


def _get_grids() -> list[Grid]:
    return [Grid(precision) for precision in range(1, _FINEST_GRID.precision + 1)]


def _explode_grid_levels(df: DataFrame) -> DataFrame:
    tiles = (
        F.struct(
            F.lit(g.precision).alias("precision"),
            _FINEST_GRID.parent("spot", g).alias("tile"),
        )
        for g in _get_grids()
    )
    return df.select("*", F.inline(F.array(*tiles)))


def _compute_country_votes(cell_counts: DataFrame) -> DataFrame:
    """Compute each country's weighted share of the hotels in each tile's 3 x 3 neighbourhood."""
    neighbour_tiles = F.coalesce(
        *(
            F.when(F.col("precision") == g.precision, g.around("tile"))
            for g in _get_grids()
        )
    )
    tile_keys = ["precision", "tile"]
    tile_counts = (
        _explode_grid_levels(cell_counts)
        .groupBy(*tile_keys, "country")
        .agg(F.sum("count").alias("hotels"))
    )
    exploded = repartition_by_bucket(
        tile_counts.withColumn("tile", F.explode(neighbour_tiles)),
        tile_keys,
        9 * len(_get_grids()) * cell_counts.count(),
    )
    neighbourhood_counts = exploded.groupBy(BUCKET_COLUMN, *tile_keys, "country").agg(
        F.sum("hotels").alias("hotels")
    )
    share = F.col("hotels") / (
        F.sum("hotels").over(Window.partitionBy(BUCKET_COLUMN, *tile_keys))
        + _VOTE_SMOOTHING
    )
    return neighbourhood_counts.select(
        *tile_keys,
        "country",
        (share * F.pow(_WEIGHT_PER_LEVEL, "precision")).alias("vote")
    )
