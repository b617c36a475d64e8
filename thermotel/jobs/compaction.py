"""Compact the small files that appends leave in a table partitioned by ``year=/month=/day=``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.operators.skew import BUCKET_COLUMN, repartition_by_bucket
from thermotel.schemas import DATE_SCHEMA, DATE_PARTS
from thermotel.sources.files import Folder
from thermotel.sources.partitioned import (
    Partition,
    PartitionedTable,
    sort_partitions,
    list_partition_folders,
)

TARGET_FILE_BYTES = 128 << 20
# Each step needs storage for a second copy of its partitions. An interruption loses at most one step of work.
PARTITIONS_PER_STEP = 64

_DATA_FILE_PATTERN = "".join(f"/{part}=([^/]*)" for part in DATE_PARTS) + "/[^/]+$"


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per partition, without opening any file."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    raw_values = {
        part: F.regexp_extract("path", _DATA_FILE_PATTERN, group)
        for group, part in enumerate(DATE_PARTS, 1)
    }
    partition_cols = (
        value.try_cast("int").alias(part) for part, value in raw_values.items()
    )
    data_files = listing.filter(F.col("path").rlike(_DATA_FILE_PATTERN))
    return data_files.groupBy(*partition_cols).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    partitions_per_step: int = PARTITIONS_PER_STEP,
    share: float = 1.0,
) -> list[Partition]:
    """Compact the partitions that have more files than needed at ``target_bytes`` per file, and return them.

    Other partitions are untouched. Rows, columns and partition directory names are preserved. The job can be rerun
    after any interruption: it first completes the in-progress step, then plans the remaining work. With ``share``
    below 1, the run stops after that fraction of the partitions. Concurrent writes to the table are not supported.
    """
    PartitionedTable(spark, path, DATE_SCHEMA).recover()
    max_files = F.ceil(F.col("bytes") / target_bytes)
    fragmented = (
        file_inventory(spark, path)
        .filter(F.col("files") > max_files)
        .select(*DATE_PARTS, max_files)
    )
    # Safe to collect: one row per partition is smaller than the file listing that Spark already holds.
    file_limits = {tuple(day): num_files for *day, num_files in fragmented.collect()}
    planned = sort_partitions(file_limits)[: max(1, int(share * len(file_limits)))]
    for start in range(0, len(planned), partitions_per_step):
        days = planned[start : start + partitions_per_step]
        _infer_table(Folder(spark, path), days).merge_files(
            {day: file_limits[day] for day in days}
        )
    return planned


def compaction_report(
    readings: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each partition's total and distinct row counts, with its file statistics before and after compaction."""
    grouped = repartition_by_bucket(
        readings, readings.columns, readings.count()
    ).groupBy(BUCKET_COLUMN, *readings.columns)
    row_counts = grouped.agg(F.count("*").alias("row_count"))
    metrics = [
        row_counts.select(*DATE_PARTS, "row_count", F.lit(1).alias("distinct_rows")),
        before.select(
            *DATE_PARTS,
            F.col("files").alias("files_before"),
            F.col("bytes").alias("bytes_before"),
        ),
        after.select(*DATE_PARTS, F.col("files").alias("files_after")),
    ]
    combined = metrics[0].unionByName(metrics[1], True).unionByName(metrics[2], True)
    return combined.groupBy(*DATE_PARTS).agg(
        *(F.sum(name).alias(name) for name in combined.drop(*DATE_PARTS).columns)
    )


def _infer_table(folder: Folder, days: Collection[Partition]) -> PartitionedTable:
    """Return the table with these partitions' merged schema. Date parts are strings, to preserve leading zeros."""
    paths = [
        folder.path_of(name)
        for name, day in list_partition_folders(folder, DATE_PARTS).items()
        if day in days
    ]
    file_schema = (
        folder.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        .parquet(*paths)
        .schema
    )
    schema = ", ".join(
        [file_schema.toDDL(), *(f"{part} STRING" for part in DATE_PARTS)]
    )
    return PartitionedTable(folder.spark, folder.path, schema)
