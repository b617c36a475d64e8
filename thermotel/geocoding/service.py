"""Geocoders backed by a lookup service: called live through a user-supplied client, or replayed from a recording.

Both get one response per query and classify it by the same rules. A lookup times out after five seconds and is not
retried. A failed lookup logs a warning on its executor and never fails the job.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermotel.functions.columns import first_matching_label
from thermotel.geocoding.client import Candidate, Client, GuardedClient, Reply
from thermotel.geocoding.lookup import GEOCODE_RESULT_SCHEMA
from thermotel.schemas import GEOCODER_RESPONSES_SCHEMA
from thermotel.sources.scratch import (
    split_into_chunks,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

__all__ = [
    "Candidate",
    "Client",
    "LiveService",
    "RecordedService",
    "Reply",
    "is_success",
    "judge_replies",
]

log = logging.getLogger(__name__)

TIMEOUT_SECONDS = 5.0
HTTP_OK = 200


def is_success(timeout: float = TIMEOUT_SECONDS) -> Column:
    """Return whether the response has status 200 and arrived within the timeout."""
    return (F.col("status") == HTTP_OK) & (F.col("latency_ms") <= timeout * 1000)


def judge_replies(responses: DataFrame, timeout: float = TIMEOUT_SECONDS) -> DataFrame:
    """Add ``outcome`` and, for a successful response, the first candidate's unvalidated ``lat`` and ``lng``.

    A query that got no response has a null ``latency_ms``.
    """
    # Reference only the geometries, so that nested column pruning skips the candidates' labels.
    latency = F.col("latency_ms")
    geometries = F.col("results.geometry")
    first_geometry = F.get(geometries, 0)
    outcome = first_matching_label(
        [
            (latency.isNull(), "no_answer"),
            (latency > timeout * 1000, "timeout"),
            (~F.col("status").eqNullSafe(HTTP_OK), "error"),
            (geometries.isNull() | (F.size(geometries) == 0), "empty"),
            (
                first_geometry["lat"].isNull() | first_geometry["lng"].isNull(),
                "no_geometry",
            ),
        ],
        otherwise="ok",
    )
    coordinates = {
        name: F.when(is_success(timeout), first_geometry[name])
        for name in ("lat", "lng")
    }
    return responses.withColumns({"outcome": outcome, **coordinates})


def warn_about_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query, outcome in zip(
            batch["address_query"].to_pylist(), batch["outcome"].to_pylist()
        ):
            if outcome != "ok":
                log.warning("geocoding failed (%s): %r", outcome, query)
        yield batch


def _materialize_results(responses: DataFrame, timeout: float) -> DataFrame:
    """Materialize results so later plans don't repeat the lookups. Only failures go through Python, for logging."""
    results = materialize(
        judge_replies(responses, timeout).select(
            "address_query", "outcome", "lat", "lng"
        )
    )
    is_ok = F.col("outcome") == "ok"
    return results.where(is_ok).unionByName(
        results.where(~is_ok).mapInArrow(warn_about_failures, GEOCODE_RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class RecordedService:
    """Geocodes by joining to a table of recorded service responses with one row per query."""

    responses: DataFrame
    timeout: float = TIMEOUT_SECONDS

    def replies(self, queries: DataFrame) -> DataFrame:
        return queries.join(self.responses, "address_query", "left")

    def __call__(self, queries: DataFrame) -> DataFrame:
        return _materialize_results(self.replies(queries), self.timeout)


@dataclass(frozen=True)
class LiveService:
    """Calls the service from the executors, using clients created by ``open_client``.

    Queries are partitioned across ``max_concurrent`` tasks that each send one request at a time, which caps the
    load on the service regardless of cluster size. ``requests_per_second`` is the rate limit across all tasks.

    Every query is sent. A call that hangs or crashes is terminated by its timeout and affects no other address.
    """

    open_client: Callable[[], Client]
    max_concurrent: int = 8
    requests_per_second: float | None = None
    timeout: float = TIMEOUT_SECONDS
    lookups_per_task: int = 1_000

    def replies(self, queries: DataFrame) -> DataFrame:
        """Fetch and save raw responses in chunks. A task retry repeats at most about ``lookups_per_task`` lookups."""
        schema = StructType.fromDDL(GEOCODER_RESPONSES_SCHEMA)
        arrow_schema = to_arrow_schema(schema)
        min_interval = (
            self.max_concurrent / self.requests_per_second
            if self.requests_per_second
            else 0.0
        )
        connect = partial(GuardedClient, self.open_client, self.timeout, min_interval)

        def geocode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as client:
                for batch in batches:
                    rows = [
                        client.ask(query)
                        for query in batch["address_query"].to_pylist()
                    ]
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        spark = queries.sparkSession
        path = create_scratch_folder(spark, "replies").path
        with scratch_scope():
            addresses = queries.select("address_query")
            for chunk in split_into_chunks(
                addresses, "address_query", self.max_concurrent * self.lookups_per_task
            ):
                repartitioned = chunk.repartition(self.max_concurrent, "address_query")
                repartitioned.mapInArrow(geocode_partition, schema).write.mode(
                    "append"
                ).parquet(path)
        return spark.read.schema(schema).parquet(path)

    def __call__(self, queries: DataFrame) -> DataFrame:
        return _materialize_results(self.replies(queries), self.timeout)
