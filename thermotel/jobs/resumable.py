"""Checkpointed enrichment job that can be interrupted at any point and resumed with the same arguments."""

import dataclasses
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from thermotel.geocoding.cache import CachedGeocoder
from thermotel.geocoding.lookup import Geocoding
from thermotel.operators.cells import filter_by_cells
from thermotel.operators.enrichment import attach_weather_by_date, without_weather
from thermotel.operators.hotels import prepare_hotels
from thermotel.operators.skew import with_file_row_index
from thermotel.operators.weather import compute_daily_weather
from thermotel.schemas import DATE_PARTS
from thermotel.sources.files import Folder
from thermotel.sources.partitioned import (
    Partition,
    sort_partitions,
    build_partition_filter,
)
from thermotel.sources.results import NO_DATE, result_table

SUCCESS_MARKER = "_SUCCESS"
DAYS_PER_STEP = 64


def run_resumable(
    hotels: DataFrame,
    weather: DataFrame,
    output_path: str,
    geocoding: Geocoding,
    days_per_step: int = DAYS_PER_STEP,
    share: float = 1.0,
) -> bool:
    """Write the remaining partitions of the result, and return whether the output is complete.

    Checkpoints are stored in the output's ``_progress`` folder, which readers skip: the geocoding results (including
    failures), then the prepared hotels and the daily means, then a manifest of each step's completed partitions.
    A partition that isn't in a manifest is overwritten, whatever it contains. ``_SUCCESS`` is written last.

    With ``share`` below 1, the run stops after that fraction of all partitions, e.g. to fit a batch window.
    """
    spark = hotels.sparkSession
    result = result_table(spark, output_path)
    if result.folder.has(SUCCESS_MARKER):
        return True
    checkpoint_dir = Folder(spark, result.folder.path_of("_progress"))
    if not checkpoint_dir.exists() and result.partitions():
        raise FileExistsError(f"{output_path} holds data that this job didn't write")

    cached_geocoder = CachedGeocoder(
        spark, checkpoint_dir.path_of("answers"), geocoding.geocoder, keep_failures=True
    )
    geocoding = dataclasses.replace(geocoding, geocoder=cached_geocoder)
    prepared = with_file_row_index(
        _load_or_compute(
            checkpoint_dir, "hotels", lambda: prepare_hotels(hotels, geocoding)
        )
    )
    means = filter_by_cells(compute_daily_weather(weather), prepared)
    # Sort by date, so that each step can use data skipping to avoid reading other days.
    daily = _load_or_compute(
        checkpoint_dir, "daily", lambda: means.sortWithinPartitions(*DATE_PARTS)
    )

    all_partitions = result.partitions_of(daily) | {NO_DATE}
    completed = {
        tuple(day)
        for manifest in checkpoint_dir.glob("finished/*.json")
        for day in checkpoint_dir.read_json(manifest)
    }
    pending = sort_partitions(all_partitions - completed)
    planned = pending[: max(1, int(share * len(all_partitions)))]
    for start in range(0, len(planned), days_per_step):
        days = planned[start : start + days_per_step]
        result.replace(_rows_of(prepared, daily, days), set(days), arranged=True)
        checkpoint_dir.write_json(f"finished/{uuid.uuid4().hex}.json", days)

    if len(planned) < len(pending):
        return False
    result.folder.touch(SUCCESS_MARKER)
    return True


def _load_or_compute(
    checkpoint_dir: Folder, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a checkpointed table, first computing and saving it if no earlier run completed it."""
    if not checkpoint_dir.has(f"{name}.done"):
        compute().write.mode("overwrite").parquet(checkpoint_dir.path_of(name))
        checkpoint_dir.touch(f"{name}.done")
    return checkpoint_dir.spark.read.parquet(checkpoint_dir.path_of(name))


def _rows_of(
    prepared: DataFrame, daily: DataFrame, days: Collection[Partition]
) -> DataFrame:
    enriched = attach_weather_by_date(
        prepared,
        daily.filter(build_partition_filter(DATE_PARTS, days)),
        keep_unmatched=False,
    )
    return (
        enriched.unionByName(without_weather(prepared, daily))
        if NO_DATE in days
        else enriched
    )
