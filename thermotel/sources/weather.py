"""Read and write weather readings as Parquet partitioned by ``year=/month=/day=``."""

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.functions.dates import reading_date
from thermotel.schemas import DATE_PARTS, READING_COLUMNS, WEATHER_SCHEMA
from thermotel.sources.files import Folder
from thermotel.sources.partitioned import (
    Partition,
    PartitionedTable,
    rebalance_by_partition,
    create_empty_df,
    list_partition_folders,
    write_partitioned,
)

_FOLDER_DIGITS = {"year": 4, "month": 2, "day": 2}


def get_date_range_partitions(start_date: dt.date, end_date: dt.date) -> set[Partition]:
    """Return a (year, month, day) partition for every date from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the period ends on {end_date}, before it starts on {start_date}"
        )
    days = (
        start_date + dt.timedelta(days=n)
        for n in range((end_date - start_date).days + 1)
    )
    return {(day.year, day.month, day.day) for day in days}


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read all weather readings, inferring the schema and partition columns.

    The date parts may be partition or data columns, and numeric or string. They are cast to
    integers, with null for non-numeric strings.
    """
    return _read(spark, [path], {})


def read_weather_period(
    spark: SparkSession, path: str, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Read the weather readings from ``start_date`` to ``end_date``, inclusive.

    Only the partition folders in that range are opened. Filtering the whole table would prune the same
    partitions, but only after listing the files of every stored day.
    """
    requested_partitions = get_date_range_partitions(start_date, end_date)
    root = Folder(spark, path)
    partition_folders = list_partition_folders(root, DATE_PARTS)
    if not partition_folders:
        return read_weather(spark, path).filter(
            reading_date().between(start_date, end_date)
        )
    paths = [
        root.path_of(name)
        for name, partition in partition_folders.items()
        if partition in requested_partitions
    ]
    return (
        _read(spark, paths, {"basePath": path})
        if paths
        else create_empty_df(spark, WEATHER_SCHEMA)
    )


def write_weather(
    readings_df: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write readings partitioned as ``year=2024/month=01/day=05``. Null date parts go to the default partition."""
    if mode == "append":
        # Recover first, or an interrupted compaction would be completed later and overwrite the appended files.
        PartitionedTable(readings_df.sparkSession, path, WEATHER_SCHEMA).recover()
    padded_date_parts = {
        part: _zero_pad(F.col(part).cast("int"), digits)
        for part, digits in _FOLDER_DIGITS.items()
    }
    writer = (
        rebalance_by_partition(readings_df, DATE_PARTS)
        .withColumns(padded_date_parts)
        .write.mode(mode)
    )
    write_partitioned(writer, Folder(readings_df.sparkSession, path), DATE_PARTS)


def _zero_pad(number: Column, digits: int) -> Column:
    text = number.cast("string")
    # lpad() would truncate a longer number, and put the zeros before a minus sign.
    return F.when(
        number.between(0, 10**digits - 1), F.lpad(text, digits, "0")
    ).otherwise(text)


def _read(spark: SparkSession, paths: list[str], options: dict[str, str]) -> DataFrame:
    try:
        readings_df = spark.read.options(**options).parquet(*paths)
    except AnalysisException as error:
        # A partitioned write of an empty DataFrame leaves no files to infer a schema from.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return create_empty_df(spark, WEATHER_SCHEMA)
        raise
    # An all-null partition column is inferred as void, which the Parquet reader doesn't support.
    if "void" in dict(readings_df.dtypes).values():
        schema = ", ".join(
            f"`{name}` {'int' if dtype == 'void' else dtype}"
            for name, dtype in readings_df.dtypes
        )
        readings_df = spark.read.schema(schema).options(**options).parquet(*paths)
    int_date_parts = {part: F.col(part).try_cast("int") for part in DATE_PARTS}
    return readings_df.select(*READING_COLUMNS).withColumns(int_date_parts)
