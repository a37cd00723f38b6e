"""Compare Spark results with expected rows and with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a catalog directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against a catalog directory and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, other_columns: bool = False
) -> None:
    """Assert that schema and rows match the SQL result; ``other_columns`` allows extra columns."""
    sql_schema = run_sql(f"DESCRIBE {sql}", data_dir)
    columns = {
        name: _SPARK_TYPES.get(dtype, dtype.lower()) for name, dtype, *_ in sql_schema
    }
    actual_df = df.select(*columns) if other_columns else df
    assert actual_df.dtypes == list(
        columns.items()
    ), f"got {actual_df.dtypes}, expected {columns}"
    assert_rows(actual_df, run_sql(sql, data_dir))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (df.collect(), expected)
    )
    for row, other in zip(actual_rows, expected_rows, strict=False):
        is_match = len(row) == len(other) and all(map(_values_match, row, other))
        assert is_match, f"got {row}, expected {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]
