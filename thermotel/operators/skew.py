"""Salted joins and repartitioning for skewed data, where one city, site or address has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotel.functions.columns import ColumnOrName, any_of

# Small, because a hotel row fans out to every day of weather after the join.
ROWS_PER_SALT = 10_000
MAX_SALTS = 2_000
# Bounds the broadcast size. Any key ranked below this limit holds under 0.05% of the rows.
MAX_HOT_KEYS = 2_000
PAIRS_PER_SALT = 50_000
ROWS_PER_TASK = 500_000
BUCKET_COLUMN = "_lot"

_SALTS_PER_TASK = 8
_BUCKETS_PER_TASK = 64


def repartition_without_coalescing(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by ``keys`` into exactly ``spark.sql.shuffle.partitions`` partitions, which Spark won't coalesce.

    Use for rows that are small but expensive to process: adaptive query execution (AQE) sizes tasks by bytes.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_bucket(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash ``keys`` into ``BUCKET_COLUMN`` and repartition about ``row_count`` rows by it into bounded partitions.

    Use when a group's rows are spread across files. Map-side aggregation gains nothing there, but buffers or spills
    a task's entire input. Later aggregations whose keys include ``BUCKET_COLUMN`` need no further shuffle.
    """
    num_partitions = max(
        row_count // ROWS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.withColumn(
        BUCKET_COLUMN,
        F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS_PER_TASK * num_partitions)),
    ).repartition(num_partitions, BUCKET_COLUMN)


def repartition_by_salted_bucket(
    df: DataFrame, key: str, spread_by: Sequence[str], workload: DataFrame
) -> DataFrame:
    """Apply :func:`repartition_by_bucket` on ``key``, salting hot and null keys with a hash of ``spread_by``.

    The partition count and hot keys are derived from the row counts of ``workload``, which has the same ``key``.
    """
    counts = workload.groupBy(key).agg(F.count("*").alias("_work"))
    hot_keys = _find_hot_keys(
        counts, [key], -(-ROWS_PER_TASK // _SALTS_PER_TASK), MAX_SALTS
    )
    return repartition_by_bucket(
        _with_salt(df, [key], hot_keys, spread_by), [key, "_salt"], workload.count()
    ).drop("_salt")


def with_file_row_index(df: DataFrame) -> DataFrame:
    """Add each row's index within its source Parquet file, which is stable across task retries."""
    return df.withColumn("_position", F.col("_metadata.row_index"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    all_tasks: bool = False,
    force_sort_merge: bool = False,
) -> DataFrame:
    """Compute ``left.join(right, on, how)``, salting hot keys to spread their left rows over many tasks.

    AQE splits a skewed join partition only by its input bytes, and not at all when a side is already
    partitioned by an aggregation or window. So hot keys are detected here, their left rows are salted, and
    only their right rows are replicated once per salt. Null keys never match and can go to any partition.

    The salt is a hash of ``spread_by`` (default: all left columns), so it is deterministic across task
    retries. Duplicate rows share a salt unless :func:`with_file_row_index` distinguishes them; both sides are
    reshuffled, so AQE can still split those partitions by size.

    ``all_tasks`` applies :func:`repartition_without_coalescing` to the left side, reusing the join's own shuffle.
    ``force_sort_merge`` prevents broadcasting either side, however small, so each partition is sorted by join key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied right rows")
    keys = [on] if isinstance(on, str) else list(on)
    counts = (
        left.filter(~_has_null_key(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("_work"))
    )
    salted_left, replicated_right = _salt_join_inputs(
        left,
        right,
        keys,
        _find_hot_keys(counts, keys, rows_per_salt, MAX_SALTS),
        spread_by,
    )
    if all_tasks:
        salted_left = repartition_without_coalescing(salted_left, *keys, "_salt")
    return salted_left.join(
        replicated_right.hint("merge") if force_sort_merge else replicated_right,
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    spread_by: Sequence[str],
    pairs_per_salt: int = PAIRS_PER_SALT,
    keep_salt: bool = False,
) -> DataFrame:
    """Compute a many-to-many inner join, balancing tasks by output row count.

    A small input can produce a very large output. So keys are salted by the product of both sides' row counts, and
    the partition count is fixed to prevent AQE coalescing. All matches for a left row are emitted consecutively.

    With ``keep_salt`` they retain their shared ``_salt``. An aggregation whose keys include it and ``on`` needs no shuffle.
    """
    left_counts, right_counts = (
        side.filter(F.col(on).isNotNull()).groupBy(on).agg(F.count("*").alias(name))
        for side, name in ((left, "_left"), (right, "_right"))
    )
    pair_counts = left_counts.join(right_counts, on).select(
        on, (F.col("_left").cast("double") * F.col("_right")).alias("_work")
    )
    # Several salts per task smooth out hash imbalance. More would only increase right-side replication.
    max_salts = _SALTS_PER_TASK * int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sides = _salt_join_inputs(
        left,
        right,
        [on],
        _find_hot_keys(pair_counts, [on], pairs_per_salt, max_salts),
        spread_by,
    )
    salted_left, replicated_right = (
        repartition_without_coalescing(side, on, "_salt") for side in sides
    )
    joined = salted_left.join(replicated_right.hint("merge"), [on, "_salt"])
    return joined if keep_salt else joined.drop("_salt")


def _has_null_key(keys: Sequence[str]) -> Column:
    return any_of(F.col(key).isNull() for key in keys)


def _find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], rows_per_salt: int, max_salts: int
) -> DataFrame:
    return F.broadcast(
        key_counts.filter(F.col("_work") > rows_per_salt)
        .orderBy(F.desc("_work"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            F.least(F.ceil(F.col("_work") / rows_per_salt), F.lit(max_salts)).alias(
                "_salts"
            ),
        )
    )


def _with_salt(
    df: DataFrame, keys: list[str], hot_keys: DataFrame, spread_by: Sequence[str] | None
) -> DataFrame:
    num_salts = F.col("_salts")
    row_hash = F.xxhash64(*(spread_by or df.columns))
    salt = (
        F.when(_has_null_key(keys), row_hash)
        .when(num_salts.isNull(), 0)
        .otherwise(F.pmod(row_hash, num_salts))
    )
    return df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_salts")


def _salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    hot_keys: DataFrame,
    spread_by: Sequence[str] | None,
) -> tuple[DataFrame, DataFrame]:
    exploded_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    replicated_right = (
        right.join(hot_keys, keys, "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    return _with_salt(left, keys, hot_keys, spread_by), replicated_right
