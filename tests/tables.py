"""Build small tables for tests."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tunemart.schemas import TABLES
from tunemart.sources.literals import create_small_dataframe

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``TABLES[name]``.

    ``ordinal`` defaults to the 1-based row number; other missing columns are null.
    """
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    numbered_rows = [
        {"ordinal": ordinal, **row} for ordinal, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def write_catalog(directory: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each table as one Parquet file and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert each row to a dict keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


class DataFrameFactory:
    """Create DataFrames from literal rows."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def __call__(self, schema: str, rows: Iterable[Sequence]) -> DataFrame:
        columns = dict(column.split(" ", 1) for column in schema.split(", "))
        return create_small_dataframe(self.spark, rows, columns)

    def table(self, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
        """Create a DataFrame with the named table's schema; see :func:`make_arrow_table`."""
        return self.spark.createDataFrame(make_arrow_table(name, rows))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
