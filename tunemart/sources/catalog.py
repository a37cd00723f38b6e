"""A catalog of named Parquet tables stored in one folder."""

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunemart.schemas import TABLES
from tunemart.session import run_concurrently
from tunemart.sources.folders import exists
from tunemart.sources.store import read_table, write_table
from tunemart.sources.yearly import YEAR, YEARLY_TABLES, YearlyTables

Tables = Mapping[str, DataFrame]


class Catalog(Tables):
    """Map names to the tables at ``<folder>/<name>.parquet``, read lazily with declared schemas.

    Songs and links may be partitioned by year instead; see :mod:`~tunemart.sources.yearly`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.yearly = YearlyTables(spark, self.folder)

    def is_yearly(self, name: str) -> bool:
        """Return whether the table is partitioned by year."""
        return name in YEARLY_TABLES and self.yearly.exist()

    def location(self, name: str) -> str:
        """Return the table's path, whether or not it exists; raise if it is partitioned by year."""
        if self.is_yearly(name):
            raise ValueError(
                f"{self.folder} keeps {name} by year, and cannot replace it alone."
            )
        return f"{self.folder}/{name}.parquet"

    def write(self, tables: Tables) -> dict[str, DataFrame]:
        """Overwrite the given tables concurrently and return DataFrames over the written data."""
        writes = (
            partial(write_table, df, self.location(name)) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def __getitem__(self, name: str) -> DataFrame:
        if self.is_yearly(name):
            return self.yearly.read(name).drop(YEAR)
        return read_table(self.spark, self.location(name), TABLES.get(name))

    def __contains__(self, name: object) -> bool:
        return self.is_yearly(str(name)) or exists(self.spark, self.location(str(name)))

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)
