"""Songs and song-artist links as Spark tables, partitioned by release year and bucketed by song.

A link is stored in its song's year partition, or in the null partition if the song is undated or
missing. Queries filtered by year benefit from partition pruning, and links join to songs without
a shuffle.

Spark's dynamic partition overwrite would delete a year's files before the new ones are in place,
and cannot update two tables atomically. Instead, each changed year is written to a new folder,
and a small ``index`` table lists the active partition folders. Writing the index is the only step
visible to readers, so an interrupted job leaves the tables unchanged.
"""

import uuid
from collections.abc import Collection, Mapping
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod

from tunemart.schemas import WAREHOUSE, to_ddl
from tunemart.session import run_concurrently
from tunemart.sources.folders import glob
from tunemart.sources.literals import create_small_dataframe
from tunemart.sources.store import list_committed_versions, read_table, write_table

YEAR = "release_year"
YEARLY_TABLES = ("song_fact", "song_artist")

Years = Collection[int | None]

_INDEX_SCHEMA = {"buckets": "int", "partitions": "array<string>"}
# Spark's folder name for a null partition value.
_NULL_YEAR_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def in_years(years: Years) -> Column:
    """Return a filter for the given year partitions, where ``None`` matches the null partition."""
    matches_year = col(YEAR).isin([year for year in years if year is not None])
    return matches_year | isnull(YEAR) if None in years else matches_year


class YearlyTables:
    """The song and link tables in a warehouse's ``by_year`` folder. Supports a single writer."""

    def __init__(self, spark: SparkSession, warehouse: str) -> None:
        self._spark = spark
        self._folder = f"{warehouse}/by_year"
        self._index = f"{self._folder}/index"

    def exist(self) -> bool:
        """Return whether the warehouse has year-partitioned song and link tables."""
        return bool(list_committed_versions(self._spark, self._index))

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of a table, including ``release_year``; later writes are not visible.

        Spark reads bucketing metadata only from its catalog, so each table version is registered
        there once as an external table. The session's in-memory catalog is sufficient.
        """
        if not (versions := list_committed_versions(self._spark, self._index)):
            raise ValueError(
                f"There are no songs in {self._folder}; store them by year first."
            )
        index_path = versions[-1].folder
        catalog_table = (
            f"tunemart_{name}_{sha256(index_path.encode()).hexdigest()[:24]}"
        )
        if not self._spark.catalog.tableExists(f"{catalog_table}_complete"):
            self._declare(catalog_table, name, index_path)
            self._spark.table(catalog_table).createOrReplaceTempView(
                f"{catalog_table}_complete"
            )
        return self._spark.table(catalog_table)

    def replace_all(self, tables: Mapping[str, DataFrame], buckets: int) -> None:
        """Overwrite both tables with the given DataFrames, which must include ``release_year``."""
        self._commit(tables, buckets, kept=[])

    def replace_years(
        self, tables: Mapping[str, DataFrame], years: Mapping[str, Years]
    ) -> None:
        """Atomically overwrite each table's ``years`` partitions with the matching input rows."""
        buckets, partitions = read_table(
            self._spark, self._index, _INDEX_SCHEMA
        ).first()
        kept = [
            path
            for path in partitions
            if _parse_partition_year(path) not in years[_parse_partition_table(path)]
        ]
        if updates := {
            name: df.where(in_years(years[name]))
            for name, df in tables.items()
            if years[name]
        }:
            self._commit(updates, buckets, kept)

    def _commit(
        self, tables: Mapping[str, DataFrame], buckets: int, kept: list[str]
    ) -> None:
        commit_id = uuid.uuid4().hex
        writes = (
            partial(self._write, commit_id, name, tables[name], buckets)
            for name in tables
        )
        partitions = sum(run_concurrently(self._spark, *writes), kept)
        write_table(
            create_small_dataframe(self._spark, [(buckets, partitions)], _INDEX_SCHEMA),
            self._index,
            commit_id,
        )

    def _write(
        self, commit_id: str, name: str, rows: DataFrame, buckets: int
    ) -> list[str]:
        """Write rows to a new folder and return its partition paths relative to ``by_year``."""
        folder = f"{self._folder}/{name}/{commit_id}"
        catalog_table = f"tunemart_{name}_{commit_id}"
        # Unlike a repartition, rebalancing splits a skewed (year, bucket) pair across tasks.
        bucketed_df = rows.withColumn("bucket", pmod(F.hash("song_id"), lit(buckets)))
        bucketed_df = bucketed_df.hint("rebalance", YEAR, "bucket").select(
            *WAREHOUSE[name], YEAR
        )
        writer = (
            bucketed_df.write.partitionBy(YEAR)
            .bucketBy(buckets, "song_id")
            .sortBy("song_id")
        )
        writer.saveAsTable(catalog_table, "parquet", path=folder)
        self._spark.sql(f"DROP TABLE {catalog_table}")
        partition_paths = glob(self._spark, f"{folder}/{YEAR}=*")
        return ["/".join(path.split("/")[-3:]) for path in partition_paths]

    def _declare(self, catalog_table: str, name: str, index_path: str) -> None:
        buckets, partitions = read_table(self._spark, index_path, _INDEX_SCHEMA).first()
        root = index_path.rsplit("/", 2)[0]
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {catalog_table} ({to_ddl(WAREHOUSE[name])}, {YEAR} int) "
            f"USING parquet PARTITIONED BY ({YEAR}) "
            f"CLUSTERED BY (song_id) SORTED BY (song_id) INTO {buckets} BUCKETS "
            f"LOCATION {_to_sql_literal(f'{root}/{name}')}"
        )
        if table_partitions := [
            path for path in partitions if _parse_partition_table(path) == name
        ]:
            clauses = (
                f"PARTITION ({YEAR} = {_to_sql_literal(_parse_partition_year(path))}) "
                f"LOCATION {_to_sql_literal(f'{root}/{path}')}"
                for path in table_partitions
            )
            self._spark.sql(
                f"ALTER TABLE {catalog_table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )


def _parse_partition_table(partition_path: str) -> str:
    return partition_path.partition("/")[0]


def _parse_partition_year(partition_path: str) -> int | None:
    year = partition_path.rpartition("=")[2]
    return None if year == _NULL_YEAR_PARTITION else int(year)


def _to_sql_literal(value: str | int | None) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return "NULL" if value is None else f"'{escaped}'"
