"""Last-writer-wins upserts of versioned rows into a partitioned table."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotel.operators.ordering import latest
from thermotel.sources.partitioned import PartitionedTable
from thermotel.sources.scratch import materialize, scratch_scope

_BUCKETS_FILE = "_buckets.json"
_MIN_BUCKETS = 8


class BucketedTable(PartitionedTable):
    """A table partitioned into ``bucket`` directories by the hash of its ``keys`` rather than by date.

    The bucket count is persisted on the first write and cannot change, since mapping an existing key to a
    different bucket would duplicate it. It defaults to the cluster's core count at that time, with a minimum
    of ``_MIN_BUCKETS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        super().__init__(spark, path, f"{schema}, bucket INT", ["bucket"])
        self.keys = tuple(keys)
        self._wanted_buckets = buckets

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64(*self.keys), self.buckets).cast("int")
        )

    @cached_property
    def buckets(self) -> int:
        if not self.folder.has(_BUCKETS_FILE):
            num_cores = self.spark.sparkContext.defaultParallelism
            self.folder.write_json(
                _BUCKETS_FILE, self._wanted_buckets or max(num_cores, _MIN_BUCKETS)
            )
        stored_buckets = self.folder.read_json(_BUCKETS_FILE)
        if self._wanted_buckets not in (None, stored_buckets):
            raise ValueError(
                f"{self.folder.path} has {stored_buckets} buckets, not {self._wanted_buckets}"
            )
        return stored_buckets


def get_newer_records(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest source row per key, if the key is new or the row is newer than the target's.

    Unversioned target rows are treated as the oldest.
    """
    current_df = target_df.filter(F.col(version_cols[-1]).isNotNull()).select(
        *keys, F.struct(*version_cols).alias("_current")
    )
    is_newer = F.col("_current").isNull() | (
        F.struct(*version_cols) > F.col("_current")
    )
    return (
        latest(source_df, keys, version_cols)
        .join(current_df, list(keys), "left")
        .filter(is_newer)
        .drop("_current")
    )


def upsert(
    table: PartitionedTable,
    source_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Upsert the latest row per key, replacing all older rows for that key and rewriting only affected partitions.

    Versions are stored with the rows, so the upsert is idempotent and independent of batch order.
    ``enrich`` adds the table's remaining columns and receives only the rows being inserted or updated.
    """
    table.recover()
    with scratch_scope():
        updates_df = materialize(
            get_newer_records(
                source_df,
                table.read(table.partitions_of(source_df)),
                keys,
                version_cols,
            )
        )

        def apply_updates(target_df: DataFrame) -> DataFrame:
            # This join has no fan-out, so Spark's built-in skew join optimization handles hot keys.
            unchanged_df = target_df.join(updates_df, list(keys), "left_anti")
            return unchanged_df.unionByName(
                enrich(updates_df).select(*target_df.columns)
            )

        table.update(table.partitions_of(updates_df), apply_updates)
