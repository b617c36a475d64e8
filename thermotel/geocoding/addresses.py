"""Build geocoding queries from hotel addresses. Services expect the city to be delimited by commas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import first_matching_label


def country_code() -> Column:
    """Return the hotel's country as a join and grouping key: uppercased, but not trimmed."""
    return F.upper("country")


def with_country_name(hotels: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_name`` from a lookup table unique on ``country_code``, falling back to the code if unmatched.

    There are at most 676 two-letter codes, so the table is broadcast to avoid a shuffle skewed by large countries.
    """
    country_names = F.broadcast(
        countries.select("country_code", F.col("country_name").alias("_listed_name"))
    )
    return (
        hotels.join(country_names, country_code() == F.col("country_code"), "left")
        .withColumn("country_name", F.coalesce("_listed_name", country_code()))
        .drop("country_code", "_listed_name")
    )


def with_address_query(hotels: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_name``, ``address_query`` and the ``rule`` used to build the query.

    - ``as_is``: the address contains the city, and either it has a comma or the city is empty.
    - ``commas_added``: the address contains the city but no comma, so each occurrence is wrapped in commas.
    - ``city_level``: the address doesn't contain the city, so the query falls back to "city, country".
    - ``none``: the city is null, or the fallback is needed and the country is null. The query is null.
    """
    address = F.col("address")
    city = F.col("city")
    rule = F.col("rule")
    contains_city = address.contains(city)
    rule_expr = first_matching_label(
        [
            (contains_city & (address.contains(",") | (city == "")), "as_is"),
            (contains_city, "commas_added"),
            (city.isNotNull() & F.col("country").isNotNull(), "city_level"),
        ],
        otherwise="none",
    )
    query_expr = (
        F.when(rule == "as_is", address)
        .when(
            rule == "commas_added",
            F.replace(address, city, F.concat(F.lit(", "), city, F.lit(","))),
        )
        .when(rule == "city_level", F.concat(city, F.lit(", "), "country_name"))
    )
    return (
        with_country_name(hotels, countries)
        .withColumn("rule", rule_expr)
        .withColumn("address_query", query_expr)
    )


def distinct_queries(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``address_query`` values."""
    return (
        df.select("address_query").filter(F.col("address_query").isNotNull()).distinct()
    )
