"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermotel.plans.definitions import build_sql

TABLES = (
    "hotels",
    "hotel_lines",
    "hotel_changes",
    "weather",
    "weather_feed",
    "geocoder_responses",
    "gazetteer",
    "countries",
)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(spark: SparkSession, data: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def open_duckdb(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Load the dataset into in-memory DuckDB tables, since filter pushdown on Parquet statistics would miss NaN."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE TABLE {table} AS SELECT * FROM read_parquet('{dataset_dir}/{table}.parquet')"
        )
    return connection


def run_reference_query(
    connection: duckdb.DuckDBPyConnection, query_name: str
) -> pa.Table:
    return connection.sql(build_sql(query_name)).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance; NaN differs from null."""
    result = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert [(field.name, field.type) for field in result.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert result.num_rows == expected.num_rows
    result, expected = _sort_table(result), _sort_table(expected)
    for name in result.column_names:
        if pa.types.is_floating(result[name].type):
            assert result[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                result[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert result[name].to_pylist() == expected[name].to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    float_columns = [
        name for name in table.column_names if pa.types.is_floating(table[name].type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {
        name: pc.round(table[name].cast("double"), 7, "half_up")
        for name in float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    return sorted(records, key=repr)


def haversine_km(point1: tuple[float, float], point2: tuple[float, float]) -> float:
    lat1, lng1, lat2, lng2 = map(math.radians, (*point1, *point2))
    hav = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(hav)))


def reference_components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Compute connected components in memory by merging the node sets of each edge's endpoints."""
    component_by_node: dict[Hashable, set] = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in component_by_node.values()}.values()
    }


def list_data_files(table_dir: str | Path) -> set[str]:
    """Return the relative paths of the table's Parquet files. Each write uses new names, so these reveal rewrites."""
    paths = (path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet"))
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def parent_dirs(files: Iterable[str]) -> set[str]:
    return {str(Path(file).parent) for file in files}


def scanned_tables(df: DataFrame) -> list[str]:
    """Return the base name of the path read by each file scan in the optimized plan, one entry per scan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    scan_paths = (
        scan.relation().location().rootPaths()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )
    return [root_paths.head().getName() for root_paths in scan_paths]
