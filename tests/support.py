"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayledger import specs
from wayledger.sources.schemas import TABLES, to_ddl

# Disable automatic broadcast joins and partition coalescing so small inputs run like large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_spark_settings(fixture_name: str) -> Mapping[str, str]:
    """Return large-table settings and a non-UTC time zone for the edge-case tables only."""
    overrides = LARGE_TABLE_SETTINGS | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    return overrides if fixture_name == "odd_dir" else {}


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table_name])))
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_file(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in TABLES:
        write_file(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def stated(data_dir: str, spec_name: str) -> pa.Table:
    """Run a SQL specification on DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(specs.load(spec_name)).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            repr(round(value, 3) + 0.0) for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-8)
    return type(left) is type(right) and left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has the expected rows in any order, with a tolerance for floats."""
    actual_rows = _sort_rows(collect_tuples(df))
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_reference(df: DataFrame, data_dir: str, spec_name: str) -> None:
    expected = stated(data_dir, spec_name)
    assert df.columns == expected.column_names
    assert_rows(df, (row.values() for row in expected.to_pylist()))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def get_max_shuffle_rows(df: DataFrame) -> int:
    """Run the query and return the maximum number of rows written by a single shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            max_rows = max(
                max_rows, node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return max_rows
