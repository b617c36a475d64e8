"""Export a stored result for maps and web clients as newline-delimited GeoJSON, with one feature per hotel."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.functions.dates import reading_date
from thermotel.functions.earth import is_valid_position
from thermotel.functions.geohash import CELLS
from thermotel.operators.skew import BUCKET_COLUMN, repartition_by_salted_bucket
from thermotel.schemas import HOTEL_COLUMNS, HOTEL_TEXT_COLUMNS
from thermotel.sources.files import require_paths_absent
from thermotel.sources.results import as_written, read_result

_MEAN_COLUMNS = ("avgTempF", "avgTempC")
_ENTRY_FIELDS = ("date", *_MEAN_COLUMNS)
# Approximate limit on the data that each task buffers while reading the result.
MAX_BUFFER_BYTES = 256 << 20
FEATURE_SCHEMA = (
    "type STRING, geometry STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>, "
    "properties STRUCT<id: STRING, name: STRING, country: STRING, city: STRING, address: STRING, "
    "series: ARRAY<STRUCT<reading_date: STRING, avgTempF: DOUBLE, avgTempC: DOUBLE>>>"
)


def export_geojson(spark: SparkSession, result_path: str, export_path: str) -> None:
    """Write the result's features as strict JSON, leaving the result unchanged. Fails if the export already exists."""
    require_paths_absent(spark, export_path)
    build_hotel_features(read_result(spark, result_path), stored=True).write.json(
        export_path, ignoreNullFields=False
    )


def build_hotel_features(result: DataFrame, stored: bool = False) -> DataFrame:
    """Build one feature per distinct hotel row, with a ``series`` of its valid dates in ascending order.

    A hotel without a valid position has a null geometry. The id is a string, because JavaScript would round a large
    number, and NaN and infinite means become null, because JSON can't represent them. Rows are deduplicated before
    the shuffle, so a feature collects one entry per date however often its hotel is listed.

    Hotels in the same cell are colocated in the shuffle, where their identical means compress very well. Set
    ``stored`` if the result is a direct scan of its files, to read it with :func:`as_written`.
    """
    cell = CELLS.cell("latitude", "longitude").alias("cell")
    partial_series = _collect_partial_series(
        as_written(result) if stored else result
    ).select("*", cell)
    bucketed = repartition_by_salted_bucket(
        partial_series, "cell", HOTEL_COLUMNS, result.select(cell)
    )
    hotels = bucketed.groupBy(BUCKET_COLUMN, *HOTEL_COLUMNS).agg(
        F.flatten(F.collect_set("entries")).alias("entries")
    )

    def format_entry(entry: Column) -> Column:
        return F.struct(
            entry["date"].cast("string").alias("reading_date"),
            *(entry[name].alias(name) for name in _MEAN_COLUMNS),
        )

    series = F.transform("entries", format_entry).alias("series")
    point = F.struct(
        F.lit("Point").alias("type"),
        F.array("longitude", "latitude").alias("coordinates"),
    )
    return _deduplicate_by_date(hotels).select(
        F.lit("Feature").alias("type"),
        F.when(is_valid_position("latitude", "longitude"), point).alias("geometry"),
        F.struct(
            F.col("id").cast("string").alias("id"), *HOTEL_TEXT_COLUMNS, series
        ).alias("properties"),
    )


def read_geojson(spark: SparkSession, export_path: str) -> DataFrame:
    """Read an export as one row per series entry, with a 1-based ``position``. An empty series gives one null entry."""
    features = spark.read.json(
        export_path, FEATURE_SCHEMA, mode="FAILFAST", allowNonNumericNumbers=False
    )
    entries = features.select(
        "*", F.posexplode_outer("properties.series").alias("at", "entry")
    )
    return entries.select(
        *(f"properties.{name}" for name in ("id", *HOTEL_TEXT_COLUMNS)),
        F.get("geometry.coordinates", 1).alias("latitude"),
        F.get("geometry.coordinates", 0).alias("longitude"),
        (F.col("at") + 1).alias("position"),
        F.col("entry.reading_date").cast("date").alias("reading_date"),
        *(f"entry.{name}" for name in _MEAN_COLUMNS),
    )


def _collect_partial_series(result: DataFrame) -> DataFrame:
    """Pre-aggregate each hotel's ``entries`` within each task, preserving the input order of the hotels.

    Spark's built-in ``collect_set`` would sort all of a task's full-width rows for this and spill them to disk.
    """
    daily = result.select(
        *HOTEL_COLUMNS,
        reading_date().alias("date"),
        *(_finite_or_null(name).alias(name) for name in _MEAN_COLUMNS),
    )
    schema = daily.withColumns(
        {name: F.array(name) for name in _ENTRY_FIELDS}
    ).schema.simpleString()

    def group_by_hotel(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        hotels = pa.Table.from_batches(batches).group_by(
            HOTEL_COLUMNS, use_threads=False
        )
        table = hotels.aggregate([(name, "list") for name in _ENTRY_FIELDS])
        return table.rename_columns(
            [name.removesuffix("_list") for name in table.column_names]
        ).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= MAX_BUFFER_BYTES:
                yield from group_by_hotel(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from group_by_hotel(buffer)

    aggregated = daily.mapInArrow(aggregate_partition, schema)
    return _deduplicate_by_date(
        aggregated.select(*HOTEL_COLUMNS, F.arrays_zip(*_ENTRY_FIELDS).alias("entries"))
    )


def _deduplicate_by_date(hotels: DataFrame) -> DataFrame:
    """Sort ``entries`` and keep the last entry for each non-null date."""

    def is_last_for_date(entry: Column, index: Column) -> Column:
        return entry["date"].isNotNull() & ~entry["date"].eqNullSafe(
            F.get("entries", index + 1)["date"]
        )

    with_sorted_entries = hotels.withColumn("entries", F.sort_array("entries"))
    return with_sorted_entries.withColumn(
        "entries", F.filter("entries", is_last_for_date)
    )


def _finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(col_name) < float("inf"), F.col(col_name))
