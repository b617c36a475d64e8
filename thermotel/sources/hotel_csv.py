"""Read and write hotel catalogs as headerless CSV with seven positional fields. Malformed lines never fail the job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel import schemas
from thermotel.functions.columns import ColumnOrName, as_column
from thermotel.functions.text import is_blank

_OPTIONS = {"mode": "PERMISSIVE", "quote": '"', "escape": "\\"}
# Quoted commas are not delimiters, even if the quote is never closed. The atomic group prevents backtracking.
_FIELD_PATTERN = r'(?>"(?:[^"\\]++|\\.?)*+"?[^,]*+|[^,]*+)'
_EXCESS_FIELDS_PATTERN = rf"(?s)^((?:{_FIELD_PATTERN},){{1000}}+).*"
_CORRUPT_RECORD_COLUMN = "_misfit"


def read_hotels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse each non-blank CSV line into a row with the fixed hotel schema.

    Empty fields, missing fields and invalid numbers become null, and extra fields are ignored.
    A header line therefore yields a row with a null id and coordinates, which the enrichment filters out.
    """
    lines = read_hotel_lines(spark, path).filter(~is_blank("raw_line"))
    # The generator blocks predicate pushdown, so each line is parsed once rather than once per filter condition.
    return lines.select(F.inline(F.array(parse_hotel_line("raw_line"))))


def read_hotel_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read hotel CSV files unparsed, as ``file_name`` and ``raw_line``, for validation before loading."""
    lines = spark.read.text(path)
    return lines.select(F.col("_metadata.file_name"), F.col("value").alias("raw_line"))


def write_hotel_lines(lines: DataFrame, path: str) -> None:
    """Write ``raw_line`` back out as CSV files, for example to reload corrected lines from quarantine."""
    lines.select("raw_line").write.text(path)


def parse_hotel_line(line: ColumnOrName) -> Column:
    """Parse a CSV line into a struct of seven typed fields."""
    return F.from_csv(_truncate_excess_fields(line), schemas.HOTELS_SCHEMA, _OPTIONS)


def has_seven_fields(line: ColumnOrName) -> Column:
    """Check whether a CSV line has exactly seven fields.

    All fields are parsed as strings, so only a wrong field count can mark the record as corrupt.
    """
    string_schema = ", ".join(
        f"{name} STRING" for name in (*schemas.HOTEL_COLUMNS, _CORRUPT_RECORD_COLUMN)
    )
    options = {**_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    return F.from_csv(_truncate_excess_fields(line), string_schema, options)[
        _CORRUPT_RECORD_COLUMN
    ].isNull()


def _truncate_excess_fields(line: ColumnOrName) -> Column:
    """Drop fields after the 1,000th, since Spark's parser fails above 20,480 fields even in permissive mode."""
    return F.regexp_replace(as_column(line), _EXCESS_FIELDS_PATTERN, "$1")
