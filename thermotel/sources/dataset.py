"""Access to the input tables, stored in one directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel import schemas


@dataclass(frozen=True)
class Dataset:
    """Input tables exposed as lazy scans. Schemas are explicit, so accessing a table triggers no Spark job."""

    spark: SparkSession
    folder: str

    @property
    def hotels(self) -> DataFrame:
        return self._scan("hotels", schemas.HOTELS_SCHEMA)

    @property
    def hotel_lines(self) -> DataFrame:
        return self._scan("hotel_lines", schemas.HOTEL_LINES_SCHEMA)

    @property
    def hotel_changes(self) -> DataFrame:
        return self._scan("hotel_changes", schemas.HOTEL_CHANGES_SCHEMA)

    @property
    def weather(self) -> DataFrame:
        return self._scan("weather", schemas.WEATHER_SCHEMA)

    @property
    def weather_feed(self) -> DataFrame:
        return self._scan("weather_feed", schemas.WEATHER_FEED_SCHEMA)

    @property
    def geocoder_responses(self) -> DataFrame:
        return self._scan("geocoder_responses", schemas.GEOCODER_RESPONSES_SCHEMA)

    @property
    def gazetteer(self) -> DataFrame:
        return self._scan("gazetteer", schemas.GAZETTEER_SCHEMA)

    @property
    def countries(self) -> DataFrame:
        return self._scan("countries", schemas.COUNTRIES_SCHEMA)

    def _scan(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def split_into_batches(log_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a file scan of a recorded log into consecutive batches by row index within each source file."""
    row_index = F.col("_metadata.row_index")
    batch_size = (log_df.select(F.max(row_index)).first()[0] or 0) // num_batches + 1
    return [
        log_df.filter(row_index.between(i * batch_size, (i + 1) * batch_size - 1))
        for i in range(num_batches)
    ]
