"""Helpers for inspecting Spark results and query plans, and comparing results against DuckDB."""

from __future__ import annotations

from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgercheck.sources.schemas import SOURCE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(source_dir: str | Path):
    """Open a DuckDB connection with a view for each source table in the directory."""
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        path = Path(source_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(source_dir: str | Path, query: str) -> list[tuple]:
    with connect_duckdb(source_dir) as connection:
        return connection.sql(query).fetchall()


def to_multiset(rows) -> Counter:
    """Count rows for order-insensitive comparison, rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_matches_sql(result: DataFrame, query: str, source_dir: str | Path) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    duckdb_schema = query_duckdb(source_dir, f"DESCRIBE {query}")
    expected = to_multiset(query_duckdb(source_dir, query))
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    actual = to_multiset(result)
    assert actual == expected, (
        f"unexpected: {list((actual - expected).items())[:3]}, "
        f"missing: {list((expected - actual).items())[:3]}"
    )
    return actual.total()


def sorted_column_values(df: DataFrame, column: str) -> list:
    """Return the sorted values of a column, which must not contain nulls."""
    return sorted(row[0] for row in df.select(column).collect())


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final plan after adaptive query execution."""
    df.collect()
    return explain_plan(df).split("== Initial Plan ==")[0]
