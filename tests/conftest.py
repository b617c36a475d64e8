from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # This time zone has a DST gap on 10 March 2024, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The suite runs many small queries, so these settings favour planning speed over throughput.
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Skip checksum files, since Hadoop spawns a process to set permissions on every file it writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .appName("thermotel tests")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables that cover edge cases."""
    tables_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(tables_dir)
    return str(tables_dir)


@pytest.fixture
def written(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture every DataFrame written as Parquet during the test, so the plans of materialized steps can be inspected."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs
