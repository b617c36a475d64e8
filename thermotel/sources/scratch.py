"""Scratch files in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.sources.files import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RETRY_CHECK_SETTING = (
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch"
)
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Each open file buffers several megabytes. A task that writes more partitions falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 32

_scoped_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
# The original value and reference count of each setting that is currently overridden.
_setting_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_settings_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="thermotel-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty folder that is removed when the enclosing :func:`scratch_scope` or the application exits."""
    folder = Folder(spark, get_checkpoint_dir(spark)).temporary(purpose)
    scoped_folders = _scoped_temp_folders.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders created in this scope, so they don't accumulate in a long-running stream."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back.

    This truncates lineage in iterative jobs and keeps side effects and shared steps from running twice. It uses
    Parquet rather than ``checkpoint()`` so that downstream plans start from accurate size statistics
    instead of an estimate that multiplies with every join.
    """
    return materialize_step(df.sparkSession, lambda: df, compression)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], compression: str | None = None
) -> DataFrame:
    """:func:`materialize` the result of ``step``, then remove the intermediate scratch tables that it created."""
    path = create_scratch_folder(spark, "rows").path_of("data")
    with scratch_scope():
        df = step()
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(
    df: DataFrame, column: str, compression: str | None = None, rows_per_file: int = 0
) -> DataFrame:
    """:func:`materialize` ``df`` partitioned by ``column``, so that filters on it can prune partitions.

    Parquet I/O buffers thousands of rows at a time, regardless of row size. ``rows_per_file`` caps that number.
    """
    path = create_scratch_folder(df.sparkSession, "rows").path_of("data")
    with concurrent_output_writers(df.sparkSession):
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            path, partitionBy=column, compression=compression
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, key: str, compression: str | None = None
) -> DataFrame:
    """:func:`materialize` ``df`` bucketed by ``key``. It is shuffled once, and joins on ``key`` don't reshuffle it.

    There is one bucket per partition of ``df``, and at least one per core. The key may be nondeterministic: shuffle
    checksums detect a retried task whose output differs, so Spark never mixes the two attempts. Bucketing requires
    a catalog table, so an external table exists in the current database until this call returns.
    """
    spark = df.sparkSession
    table_name = f"thermotel_buckets_{uuid4().hex}"
    target_buckets = max(
        df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    num_buckets = min(target_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING)))
    path = create_scratch_folder(spark, "rows").path_of("data")
    with _override_setting(spark, _RETRY_CHECK_SETTING, "true"):
        writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        writer.saveAsTable(
            table_name,
            "parquet",
            path=path,
            **({"compression": compression} if compression else {}),
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def split_into_chunks(df: DataFrame, key: str, size: int) -> Iterator[DataFrame]:
    """Yield chunks of about ``size`` rows, hash-partitioned on the unique ``key``. Empty input yields no chunks.

    Each chunk is written to its own folder, so processing all of them reads every row once.
    """
    materialized_df = materialize(df)
    num_chunks = -(-materialized_df.count() // size)
    if num_chunks < 2:
        yield from [materialized_df] * num_chunks
        return
    folder = create_scratch_folder(df.sparkSession, "portions")
    # Salt the hash with the chunk size, so that splitting a chunk again still distributes its rows evenly.
    chunked_df = materialized_df.withColumn(
        "portion", F.pmod(F.xxhash64(key, F.lit(size)), F.lit(num_chunks))
    )
    chunked_df.hint("rebalance", "portion").write.mode("append").partitionBy(
        "portion"
    ).parquet(folder.path)
    for name in folder.glob("portion=*"):
        yield df.sparkSession.read.schema(df.schema).parquet(folder.path_of(name))


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each action's shuffle files as soon as it finishes, instead of waiting for garbage collection.

    In multi-step jobs where each step writes its result, this limits disk usage to one step's shuffle at a time.
    """
    return _override_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def single_row_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to one row. Use for multi-megabyte rows, since several copies of a batch are held in memory."""
    return _override_setting(spark, _ARROW_BATCH_SETTING, "1")


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let write tasks keep one file open per output partition instead of sorting their rows by partition.

    The sort buffers or spills all of a task's rows at full width, whereas open writers hold them encoded and compressed.
    """
    return _override_setting(spark, _OPEN_FILES_SETTING, str(_MAX_OPEN_FILES))


def small_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Target shuffle partitions of about 8 MB. Use when rows fan out after the shuffle, which AQE can't predict."""
    return _override_setting(spark, _TASK_BYTES_SETTING, "8m")


@contextmanager
def _override_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Streams share a session across threads, so the last caller to exit restores it."""
    key = spark, setting
    with _settings_lock:
        original_value, ref_count = _setting_overrides.get(key) or (
            spark.conf.get(setting),
            0,
        )
        spark.conf.set(setting, value)
        _setting_overrides[key] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _settings_lock:
            original_value, ref_count = _setting_overrides.pop(key)
            if ref_count > 1:
                _setting_overrides[key] = original_value, ref_count - 1
            else:
                spark.conf.set(setting, original_value)
