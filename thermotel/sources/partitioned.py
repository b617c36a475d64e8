"""Hive-partitioned (``name=value``) Parquet tables with partition-level updates.

The data is plain Parquet that any reader can open. Concurrent writers to a table are not supported.
"""

import logging
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotel.schemas import DATE_PARTS
from thermotel.sources.files import Folder, TemporaryFolder
from thermotel.sources.scratch import concurrent_output_writers

log = logging.getLogger(__name__)

# The values of the partition columns, which are integers.
Partition = tuple[int | None, ...]

# Over 270 years of daily partitions. Date parts aren't validated, so the calendar alone doesn't bound the count.
MAX_PARTITIONS = 100_000

_LOADING = "_loading"
_LOADED = "_loaded"
_OUTDATED = "_outdated"
_APPENDED = "_appended"
# Spark's default bypass-merge threshold; above it, a task buffers or spills all of its shuffle output.
# AQE coalesces and splits shuffle partitions by size, so this doesn't bound the number of tasks.
_SHUFFLE_PARTITIONS = 200
_COMPRESSION = "zstd"
# Files below this size are compacted when their rows are rewritten, so repeated updates don't accumulate small files.
SMALL_FILE_BYTES = 512 << 10

# Updates that this run has staged but not yet published, by path. A run only removes its own staging folders.
_own_updates: dict[str, TemporaryFolder] = {}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def list_partition_folders(
    folder: Folder, columns: Sequence[str]
) -> dict[str, Partition]:
    """Map each partition folder to the values parsed from its path. Non-integer values become null."""

    def parse_value(segment: str) -> int | None:
        text = segment.partition("=")[2]
        return int(text) if text.removeprefix("-").isdecimal() else None

    names = folder.glob("/".join(f"{column}=*" for column in columns))
    return {
        name: tuple(parse_value(segment) for segment in name.split("/"))
        for name in names
    }


def get_distinct_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Return the distinct partition values in ``df``. Raise ``ValueError`` if there are over ``MAX_PARTITIONS``."""
    return set(count_rows_per_partition(df, columns))


def count_rows_per_partition(
    df: DataFrame, columns: Sequence[str]
) -> dict[Partition, int]:
    """Return the row count per partition. Raise ``ValueError`` if there are over ``MAX_PARTITIONS`` partitions."""
    partition_counts = df.groupBy(*columns).count().limit(MAX_PARTITIONS + 1).collect()
    if len(partition_counts) > MAX_PARTITIONS:
        raise ValueError(
            f"over {MAX_PARTITIONS:,} different values of {', '.join(columns)}; set the bad rows aside"
        )
    return {tuple(partition): count for *partition, count in partition_counts if count}


def sort_partitions(partitions: Iterable[Partition]) -> list[Partition]:
    """Sort partitions in ascending order, nulls last."""
    return sorted(
        partitions,
        key=lambda partition: [(value is None, value) for value in partition],
    )


def build_partition_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a null-safe predicate matching the integer columns to any of ``partitions``. Supports Parquet pushdown."""
    values_by_prefix = defaultdict(list)
    for *prefix, last_value in partitions:
        values_by_prefix[tuple(prefix)].append(last_value)

    def build_in_predicate(column: str, values: Collection[int | None]) -> str:
        in_list = ", ".join(str(value) for value in values if value is not None)
        conditions = [f"{column} IN ({in_list})"] if in_list else []
        conditions += [f"{column} IS NULL"] if None in values else []
        return f"({' OR '.join(conditions)})"

    groups = [
        [*([value] for value in prefix), last_values]
        for prefix, last_values in values_by_prefix.items()
    ]
    return F.expr(
        " OR ".join(
            " AND ".join(map(build_in_predicate, columns, group)) for group in groups
        )
        or "false"
    )


def rebalance_by_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shuffle by the partition columns to limit output files, while still letting Spark split skewed partitions."""
    return df.hint("rebalance", _SHUFFLE_PARTITIONS, *columns)


def write_partitioned(
    writer: DataFrameWriter, folder: Folder, columns: Sequence[str]
) -> None:
    """Write partitioned Parquet with concurrent writers. Expects rows clustered into few partitions per task."""
    with concurrent_output_writers(folder.spark):
        writer.partitionBy(*columns).parquet(folder.path, compression=_COMPRESSION)


class PartitionedTable:
    """A partitioned Parquet table with a declared schema. It reads as empty until the first write.

    New rows are shuffled by partition, unless ``arranged`` says they are already clustered into few partitions per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = DATE_PARTS,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = tuple(partition_by)

    def partitions(self) -> set[Partition]:
        """Return the partitions that have a folder in storage."""
        return set(list_partition_folders(self.folder, self.partition_by).values())

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct values of this table's partition columns in ``df``."""
        return get_distinct_partitions(df, self.partition_by)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without scanning any other folder."""
        if partitions is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            paths = [self.folder.path_of(name) for name in self._folders(partitions)]
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return (
            self._conform(reader.parquet(*paths))
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def carried_over(
        self, partitions: Collection[Partition], keep: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the rows of ``partitions`` that pass the ``keep`` filter, clustered by partition for rewriting.

        Each file already holds a single partition, so only rows from small files are shuffled.
        """
        df = self.read(partitions)
        is_small_file = F.col("_metadata.file_size") < SMALL_FILE_BYTES
        if not self._folders(partitions):
            return df
        return keep(df.filter(~is_small_file)).unionByName(
            rebalance_by_partition(keep(df.filter(is_small_file)), self.partition_by)
        )

    def create(
        self, df: DataFrame, mode: str = "errorifexists", arranged: bool = False
    ) -> None:
        self.recover()
        self._write(self._for_writing(df, arranged).write.mode(mode))

    def initialize(
        self, build_df: Callable[[], DataFrame], arranged: bool = False
    ) -> None:
        """Run the initial load unless it has already completed. Raise ``FileExistsError`` if other data is present."""
        if self.is_initialized():
            return
        if not self.folder.has(_LOADING) and self.partitions():
            raise FileExistsError(f"{self.folder.path} holds data already")
        self.folder.touch(_LOADING)
        self._overwrite(self._for_writing(build_df(), arranged), set())
        self.folder.touch(_LOADED)

    def is_initialized(self) -> bool:
        return self.folder.has(_LOADED)

    def append_missing(
        self, df: DataFrame, key: str, partitions: Collection[Partition]
    ) -> None:
        """Append the rows whose ``key`` isn't stored yet, so retrying after any failure is idempotent.

        The rows must be unique by key and belong to ``partitions``, and a key must always map to the same partition.
        """
        if partitions:
            self.recover()
            # Semi-join first to avoid shuffling the stored keys when the incoming ones are small enough to broadcast.
            existing_keys_df = (
                self.read(partitions).select(key).join(df.select(key), key, "left_semi")
            )
            self.create(df.join(existing_keys_df, key, "left_anti"), mode="append")

    def compact_after(
        self, append_threshold: int, partitions: Collection[Partition]
    ) -> None:
        """Record one append to each of ``partitions`` and compact those that have reached ``append_threshold``.

        Each append adds a marker file to the partition folder, so no data files are listed. Any rewrite resets the count.
        """
        partition_folders = list_partition_folders(self.folder, self.partition_by)
        names = [
            name
            for name, partition in partition_folders.items()
            if partition in partitions
        ]
        for name in names:
            self.folder.touch(f"{name}/{_APPENDED}-{uuid.uuid4().hex}")
        markers = self.folder.glob(*(f"{name}/{_APPENDED}-*" for name in names))
        append_counts = Counter(marker.rpartition("/")[0] for marker in markers)
        if to_compact := {
            partition_folders[name]
            for name, count in append_counts.items()
            if count >= append_threshold
        }:
            self.update(to_compact, lambda df: df)

    def replace(
        self, df: DataFrame, partitions: Collection[Partition], arranged: bool = False
    ) -> None:
        """Overwrite only ``partitions`` with ``df``, truncating those that receive no rows.

        Each row is written once, but the overwrite isn't atomic: a failure can leave a partition old, new or
        empty. Use it only for data that can be recomputed from other tables.
        """
        if partitions:
            self.recover()
            self._overwrite(self._for_writing(df, arranged), partitions)

    def update(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        batch: str | None = None,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform`` to their current rows, as an all-or-nothing update.

        Folders can't be swapped atomically, so the new rows are staged first. If the application crashes
        while publishing them, the next write of any kind completes the pending update before it starts.
        The update is skipped if ``batch`` has already been applied.
        """
        self.recover()
        if not partitions or (batch is not None and self.has_applied(batch)):
            return
        self._swap_in(
            self._for_writing(transform(self.read(partitions)), arranged=False),
            list(partitions),
            batch=batch,
        )

    def merge_files(self, files: Mapping[Partition, int]) -> None:
        """Compact each partition into at most the given number of equal-sized files. Recovers like :meth:`update`."""
        self.recover()
        if files:
            self._swap_in(self.read(files), list(files), files=list(files.values()))

    def recover(self) -> None:
        """Complete any interrupted update. Data staged by an earlier run is marked as published but not deleted."""
        for plan_path in self.folder.glob("_pending-*/plan.json"):
            staging_folder = Folder(
                self.spark, self.folder.path_of(plan_path.partition("/")[0])
            )
            if not staging_folder.has("published"):
                self._publish(staging_folder)

    def has_applied(self, batch: str) -> bool:
        return self.folder.has(self._batch_marker(batch))

    def _swap_in(
        self,
        df: DataFrame,
        partitions: list[Partition],
        batch: str | None = None,
        files: list[int] | None = None,
    ) -> None:
        staging_folder = self.folder.temporary("_pending")
        try:
            df.write.parquet(staging_folder.path_of("rows"), compression=_COMPRESSION)
        except Exception:
            staging_folder.remove()
            raise
        _own_updates[staging_folder.path] = staging_folder
        plan = {
            "partitions": partitions,
            "batch": batch,
            "files": files,
            "schema": self.schema.jsonValue(),
        }
        staging_folder.write_json("plan.json", plan)
        self._publish(staging_folder)

    def _publish(self, staging_folder: Folder) -> None:
        plan = staging_folder.read_json("plan.json")
        partitions = [tuple(partition) for partition in plan["partitions"]]
        schema = (
            StructType.fromJson(plan["schema"]) if "schema" in plan else self.schema
        )
        staged_df = self.spark.read.schema(schema).parquet(
            staging_folder.path_of("rows")
        )
        if plan.get("files"):
            staged_df = self._one_task_per_file(
                staged_df, dict(zip(partitions, plan["files"]))
            )
        self._overwrite(staged_df, set(partitions))
        if plan["batch"] is not None:
            self.folder.touch(self._batch_marker(plan["batch"]))
        staging_folder.touch("published")
        if owned_folder := _own_updates.pop(staging_folder.path, None):
            owned_folder.remove()
        else:
            log.warning(
                "finished the update of an earlier run; %s is no longer needed",
                staging_folder.path,
            )

    def _one_task_per_file(
        self, staged_df: DataFrame, files: Mapping[Partition, int]
    ) -> DataFrame:
        """Repartition by a hash of file name and row index, which spreads duplicates and is stable across task retries."""
        columns = [f"try_cast({column} AS INT)" for column in self.partition_by]
        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        task_id_exprs = []
        num_tasks = 0
        for partition, num_files in files.items():
            task_id_exprs.append(
                F.when(
                    build_partition_filter(columns, [partition]),
                    num_tasks + F.pmod(position_hash, F.lit(num_files)),
                )
            )
            num_tasks += num_files
        return staged_df.repartitionById(
            num_tasks, F.coalesce(*task_id_exprs).cast("int")
        )

    def _overwrite(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        # Dynamic partition overwrite skips partitions with no new rows. Their markers survive, identifying what to truncate.
        markers = {f"{name}/{_OUTDATED}" for name in self._folders(partitions)}
        for marker in markers:
            self.folder.touch(marker)
        self._write(self._overwriter(df).option("partitionOverwriteMode", "dynamic"))
        for marker in filter(self.folder.has, markers):
            empty_df = create_empty_df(self.spark, df.schema).drop(*self.partition_by)
            self._overwriter(empty_df).parquet(
                self.folder.path_of(marker.removesuffix(f"/{_OUTDATED}"))
            )

    def _write(self, writer: DataFrameWriter) -> None:
        write_partitioned(writer, self.folder, self.partition_by)

    @staticmethod
    def _overwriter(df: DataFrame) -> DataFrameWriter:
        # Skip the _SUCCESS marker: rewriting some partitions doesn't mean that the whole table is complete.
        return df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )

    def _folders(self, partitions: Collection[Partition]) -> list[str]:
        partition_folders = list_partition_folders(self.folder, self.partition_by)
        return [
            name
            for name, partition in partition_folders.items()
            if partition in partitions
        ]

    def _for_writing(self, df: DataFrame, arranged: bool) -> DataFrame:
        return (
            self._conform(df)
            if arranged
            else rebalance_by_partition(self._conform(df), self.partition_by)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )

    @staticmethod
    def _batch_marker(batch: str) -> str:
        return f"_batches/{quote(batch, safe='')}"
