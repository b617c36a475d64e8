"""Shared streaming components: a file source, checkpointing, and idempotent micro-batch processing."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from thermotel.sources.files import Folder
from thermotel.sources.scratch import scratch_scope


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source over a landing directory of Parquet files with an explicit schema."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema)
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(self.path)

    def deliver(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one directory.

    On restart, Spark replays the uncommitted micro-batch with the same rows and batch ID. ``process`` must
    therefore be idempotent: a retry after a partial run must produce the same tables as a single run.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running at trigger interval ``every`` (e.g. "1 minute")."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.folder.path_of("_checkpoint"))
            .foreachBatch(self._process_in_scope)
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        self.start(*streams).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored result."""

    def _process_in_scope(self, batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope():
            self.process(batch_df, f"stream-{epoch_id}")
