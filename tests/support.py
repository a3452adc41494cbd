"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from cartlens.runtime import create_small_df
from cartlens.schemas import SCHEMAS
from cartlens.session import build_session

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def start_session() -> SparkSession:
    """Start a local SparkSession in a time zone with DST. Results must not depend on the time zone."""
    spark = build_session(
        "cartlens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect(exports_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each export in ``exports_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(exports_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def table(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    return create_small_df(spark, rows, schema)


def make_export_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with an export's schema, filling unspecified columns with null."""
    schema = SCHEMAS[table_name]
    return table(
        spark,
        schema.toDDL(),
        *([row.get(column) for column in schema.names] for row in rows),
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [value for [value] in df.orderBy(*order_by or [name]).select(name).collect()]


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing floats with a 1e-9 tolerance and other values exactly."""
    actual_rows = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{tuple(row)} != {expected_row}"


def assert_matches_sql(actual: DataFrame, exports_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the exports in ``exports_dir``."""
    expected = connect(exports_dir).sql(sql)
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{actual.dtypes} != {expected_types}"
    assert_rows_equal(actual, expected.fetchall())
