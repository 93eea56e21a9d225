"""Helpers that compare Spark and DuckDB results by column names, types and values, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = (
    "raw_purchases",
    "upload_lines",
    "silver_purchases",
    "purchase_feed",
    "lookup_requests",
    "receipts",
)

# The last few digits of a floating-point sum depend on the summation order.
SUM_TOLERANCE = 1e-11


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(
                f"stored_{name}", pq.read_table(Path(data_dir) / f"{name}.parquet")
            )
            connection.execute(f"CREATE TABLE {name} AS FROM stored_{name}")
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    doubles_last = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_float64(table.schema.types[i]),
    )

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (0,) if row[i] is None else (2,) if row[i] != row[i] else (1, row[i])
            for i in doubles_last
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=SUM_TOLERANCE
        )
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert [str(t).replace("Etc/", "") for t in actual.schema.types] == [
        str(t).replace("Etc/", "") for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())
