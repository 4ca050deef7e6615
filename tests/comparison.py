"""Compares Spark results with SQL run by DuckDB over the same files."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each table of a dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame's rows into a multiset, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.collect()))


def _row_sort_key(row: tuple) -> list:
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return [
        repr(exact_values),
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the query's columns, types and rows. Only doubles are compared with a tolerance."""
    connection = connect(data_dir)
    sql_schema = [
        (row[0], row[1].lower()) for row in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in sql_schema
    ]
    actual = sorted(map(tuple, result.collect()), key=_row_sort_key)
    expected = sorted(connection.sql(sql).fetchall(), key=_row_sort_key)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert not mismatches, mismatches[:2]
    assert len(actual) == len(expected)
