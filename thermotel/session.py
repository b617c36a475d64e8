"""SparkSession management for the CLI. Library functions use the caller's session unchanged."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def own_session(app_name: str) -> Iterator[SparkSession]:
    """Yield a SparkSession and stop it on exit, even if an exception is raised.

    The master, resources and storage credentials come from ``spark-submit`` or ``spark-defaults.conf``.
    """
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    try:
        yield spark
    finally:
        spark.stop()
