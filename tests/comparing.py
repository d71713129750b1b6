"""Helpers for comparing Spark and DuckDB results as multisets of typed rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.sources.archive import DROP_TABLES, STORED_TABLES

TABLE_NAMES = (*DROP_TABLES.values(), *STORED_TABLES.values(), "csv_lines")


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the archive's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def collect_multiset(df: DataFrame) -> Counter:
    """Collect a small DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect one column of a small DataFrame, sorted with nulls first."""
    return [value for (value,) in df.select(column).sort(column).collect()]


def fetch_rows(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query against an archive and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.execute(query).fetchall()


def get_query_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output without capturing stdout, which other threads may write to."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_matches_sql(result_df: DataFrame, folder: str, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, comparing doubles with a tolerance."""
    with connect_duckdb(folder) as connection:
        expected = _normalize_timestamps(connection.sql(query).to_arrow_table())
    actual = _normalize_timestamps(result_df.toArrow())
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        actual_counts = Counter(map(_row_sort_key, actual_rows))
        expected_counts = Counter(map(_row_sort_key, expected_rows))
        extra = list(actual_counts - expected_counts)
        missing = list(expected_counts - actual_counts)
        raise AssertionError(
            f"{len(extra)} surplus rows {extra[:4]}\n{len(missing)} missing rows {missing[:4]}"
        )


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Convert timestamp columns to microseconds since the Unix epoch, ignoring time zone metadata."""
    columns = [
        (
            column.cast(pa.int64()).cast(pa.duration("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _row_sort_key(row: tuple) -> str:
    exact_values = [value for value in row if not isinstance(value, float)]
    return repr(
        exact_values
        + [f"{value + 0.0:.8e}" for value in row if isinstance(value, float)]
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _rows_match(found: tuple, expected: tuple) -> bool:
    return found == expected or all(map(_values_match, found, expected))


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-14)
    return found == expected
