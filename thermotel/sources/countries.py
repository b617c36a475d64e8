"""Default country lookup table for callers that do not supply their own."""

from pyspark.sql import DataFrame, SparkSession

from thermotel import schemas


def iso_countries(spark: SparkSession) -> DataFrame:
    """Return the JVM's ISO 3166-1 alpha-2 country codes with their English names."""
    locale = spark._jvm.java.util.Locale
    rows = [
        (code, locale("", code).getDisplayCountry(locale.ENGLISH))
        for code in locale.getISOCountries()
    ]
    return spark.createDataFrame(rows, schemas.COUNTRIES_SCHEMA)
