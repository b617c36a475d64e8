"""Order-dependent operations (latest row, prefix sums, ranks, quantiles) that avoid sorting a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotel.functions.columns import ColumnOrName

# Groups up to this size have their exact quantiles computed directly in memory.
SMALL_GROUP_MAX_ROWS = 100_000
_SKETCH_ACCURACY = 10_000
# Limits the broadcast size. Any group outside the largest 10,000 holds under 0.01% of the rows.
_MAX_NARROWED_GROUPS = 10_000


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_by``. Map-side aggregation drops older rows before the shuffle."""
    latest_row = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("_last")).select("_last.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with a 1-based rank in ``place``. Spark applies the limit before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    bucket: Column,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``sum_exprs``, partitioned by ``keys`` and ordered by ``order_by``.

    ``bucket`` must be non-null and non-decreasing in that order. Rows are sorted only within their bucket, and
    the per-key window runs over the bucket totals.
    """
    df = df.withColumn("_bucket", bucket)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        df.groupBy(*keys, "_bucket")
        .agg(*(F.sum(value).alias(name) for name, value in sum_exprs.items()))
        .select(
            *keys,
            "_bucket",
            *(
                F.sum(name).over(preceding_buckets).alias(f"_{name}")
                for name in sum_exprs
            ),
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.ifnull(F.col(f"_{name}"), F.lit(0))
        + F.ifnull(F.sum(value).over(preceding_rows), F.lit(0))
        for name, value in sum_exprs.items()
    }
    return (
        df.join(bucket_offsets, [*keys, "_bucket"])
        .withColumns(prefix_sums)
        .drop("_bucket", *(f"_{name}" for name in sum_exprs))
    )


def with_lag_or_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    bucket: Column,
    output_column: str,
    value: Column,
    lead: bool = False,
) -> DataFrame:
    """Add ``output_column`` with ``value`` from the key's previous row, or its next row if ``lead``; null if none.

    ``order_by`` must be unique within a key. ``bucket`` has the same requirements as in :func:`with_prefix_sums`.
    """
    shift_fn, boundary_agg = (F.lead, F.min_by) if lead else (F.lag, F.max_by)
    df = df.withColumns({"_bucket": bucket, "_own": F.struct(value.alias("value"))})
    boundary_values = (
        df.groupBy(*keys, "_bucket")
        .agg(boundary_agg("_own", F.struct(order_by)).alias("_own"))
        .select(
            *keys,
            "_bucket",
            shift_fn("_own")
            .over(Window.partitionBy(*keys).orderBy("_bucket"))
            .alias("_across"),
        )
    )
    adjacent = F.coalesce(
        shift_fn("_own").over(Window.partitionBy(*keys, "_bucket").orderBy(order_by)),
        "_across",
    )
    return (
        df.join(boundary_values, [*keys, "_bucket"])
        .withColumn(output_column, adjacent["value"])
        .drop("_bucket", "_own", "_across")
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, tuple[str, float]],
    interpolate: bool = True,
    small_group_max_rows: int = SMALL_GROUP_MAX_ROWS,
) -> DataFrame:
    """Return each key's row count (``rows``) and exact ``quantiles``, given as output name -> (column, probability).

    Keys and values must not be null. Without ``interpolate``, the lower of two middle values is returned.

    Spark's exact percentile holds a group's distinct values in memory. For each large group, a quantile sketch
    first finds narrow bounds that are guaranteed to contain the quantile, and values are clamped to those
    bounds. This preserves the quantile and reduces the number of distinct values by a factor of about 2,000.
    """
    group_size = F.col("_size")
    # Allow for the sketch's rank error, plus the two ranks that interpolation can use.
    margin = 2 / _SKETCH_ACCURACY + 2 / small_group_max_rows
    sketches = [
        F.percentile_approx(
            column, [max(p - margin, 0.0), min(p + margin, 1.0)], _SKETCH_ACCURACY
        ).alias(f"_{name}")
        for name, (column, p) in quantiles.items()
    ]
    large_groups = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .filter(group_size > small_group_max_rows)
        .orderBy(group_size.desc(), *keys)
        .limit(_MAX_NARROWED_GROUPS)
    )
    bounds = (
        df.join(F.broadcast(large_groups), list(keys), "left_semi")
        .groupBy(*keys)
        .agg(*sketches)
    )

    # Small groups have null bounds and are not clamped, since least() and greatest() skip nulls.
    clamped = {
        name: F.greatest(
            F.col(f"_{name}")[0], F.least(F.col(f"_{name}")[1], F.col(column))
        )
        for name, (column, _) in quantiles.items()
    }
    percentile_function = "percentile_cont" if interpolate else "percentile_disc"
    exact_quantiles = [
        F.expr(
            f"{percentile_function}({float(p)}) WITHIN GROUP (ORDER BY {name})"
        ).alias(name)
        for name, (_, p) in quantiles.items()
    ]
    return (
        df.join(F.broadcast(bounds), list(keys), "left")
        .withColumns(clamped)
        .groupBy(*keys)
        .agg(F.count("*").alias("rows"), *exact_quantiles)
    )
