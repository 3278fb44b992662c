"""Helpers for comparing actual and expected results, ignoring row order."""

import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the folder's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Floating-point values are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"the nulls of {field.name} differ"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            first_mismatch = next(
                index
                for index in range(len(actual_col))
                if actual_col[index] != expected_col[index]
            )
            assert (
                actual.slice(first_mismatch, 1).to_pylist()
                == expected.slice(first_mismatch, 1).to_pylist()
            )


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    expected = run_sql(query, folder)
    assert expected.num_rows > 0
    assert_same_table(df.toArrow(), expected)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""

    def sort_key(row: tuple) -> list:
        return [
            f"{value:.9g}" if isinstance(value, int | float) else str(value)
            for value in row
        ]

    actual_rows = sorted(map(tuple, df.collect()), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    assert actual_rows == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected_rows
    ]


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_per_task(df: DataFrame) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Execute the query and count the output rows of the scans that read ``column``. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        scan
        for scan in map(leaves.apply, range(leaves.size()))
        if column in scan.schema().fieldNames()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
