"""Partition songs and links by release year, and rewrite only the affected partitions on update."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tunemart.functions.dates import date_key, year_from_key, make_valid_date
from tunemart.operators.constraints import enforce
from tunemart.operators.joins import anti_join, semi_join, lookup, union_all
from tunemart.plans.warehouse.audit import PRIMARY_KEYS
from tunemart.plans.warehouse.merging import recency_order, normalize_source_id
from tunemart.schemas import WAREHOUSE
from tunemart.session import run_concurrently
from tunemart.sources.catalog import Catalog
from tunemart.sources.deliveries import read_tracks
from tunemart.sources.json_files import Layout
from tunemart.sources.scratch import materialize, scratch_scope
from tunemart.sources.yearly import YEAR, YEARLY_TABLES, YearlyTables, Years, in_years

FIRST_RELEASE_YEAR = 1900


def store_by_year(
    spark: SparkSession, warehouse: str, output: str, buckets: int = 0
) -> None:
    """Copy a warehouse, partitioning songs and links by release year; ``output`` may be the source.

    Each partition is bucketed by song into ``buckets`` buckets (default: one per core), which sets
    the parallelism of the song-link join. Reports, cubes, merges and appends use this layout
    automatically. The job fails before writing if any song key is null or duplicated.
    """
    source = Catalog(spark, warehouse)
    target = Catalog(spark, output)
    enforce(source, [PRIMARY_KEYS["song_fact"]])
    if source.folder != target.folder:
        target.write(
            {
                name: source[name]
                for name in WAREHOUSE
                if name in source and name not in YEARLY_TABLES
            }
        )
    songs = source["song_fact"].withColumn(YEAR, year_from_key("date_id"))
    links = lookup(source["song_artist"], songs.select("song_id", YEAR), "song_id")
    tables = {"song_fact": songs, "song_artist": links}
    target.yearly.replace_all(tables, buckets or spark.sparkContext.defaultParallelism)


@scratch_scope()
def date_undated_songs(
    spark: SparkSession, delivery: str, warehouse: str, layout: Layout = "detect"
) -> None:
    """Backfill missing song dates from the latest track record that has a valid date.

    Dates before 1900 are ignored. The warehouse must be partitioned by year. Backfilled songs and
    their links move to the matching partition; partitions that neither gain nor lose a song are not
    rewritten. The job is idempotent and safe to rerun after a failure.
    """
    date_parts = [col(part) for part in ("year", "month", "day")]
    dated_tracks = read_tracks(spark, delivery, layout).where(
        make_valid_date(*date_parts).isNotNull() & (col("year") >= FIRST_RELEASE_YEAR)
    )
    latest_dates = dated_tracks.groupBy(
        normalize_source_id("id").alias("track_key")
    ).agg(max_by(date_key(*date_parts), recency_order()).alias("date_id"))
    tables = Catalog(spark, warehouse).yearly
    undated_songs = tables.read("song_fact").where(isnull(YEAR)).drop("date_id")
    keyed_songs = undated_songs.withColumn("track_key", normalize_source_id("track_id"))
    upsert_songs(
        tables, lookup(keyed_songs, latest_dates, "track_key", "drop"), stored_in=[None]
    )


@scratch_scope()
def upsert_songs(
    tables: YearlyTables,
    songs: DataFrame,
    new_links: DataFrame | None = None,
    stored_in: Years | None = None,
) -> None:
    """Upsert ``songs`` by ``song_id`` and append ``new_links``, which must reference those songs.

    Links move to their song's year partition. Only the affected partitions of each table are
    rewritten. If the songs' existing rows can only be in certain years, pass those as ``stored_in``
    to prune the other partitions from the search.
    """
    songs = materialize(
        songs.select(*WAREHOUSE["song_fact"], year_from_key("date_id").alias(YEAR))
    )
    target_partitions = songs.select("song_id", struct(YEAR).alias("home"))
    target_year = col("home")[YEAR]
    stored_songs, stored_links = map(tables.read, YEARLY_TABLES)
    partition_filter = lit(True) if stored_in is None else in_years(stored_in)
    old_songs = stored_songs.where(partition_filter)
    old_links = stored_links.where(partition_filter)
    new_link_dfs = [] if new_links is None else [new_links]

    moved_links = lookup(old_links, target_partitions, "song_id", "drop").where(
        ~target_year.eqNullSafe(col(YEAR))
    )
    song_years = [
        songs.select(YEAR),
        semi_join(old_songs, songs, "song_id").select(YEAR),
    ]
    link_years = [moved_links.select(explode(array(YEAR, target_year)))]
    link_years += [
        lookup(df, target_partitions, "song_id", "fail").select(target_year)
        for df in new_link_dfs
    ]
    affected_years = run_concurrently(
        songs.sparkSession,
        lambda: _distinct_years(song_years),
        lambda: _distinct_years(link_years),
    )

    links = lookup(
        union_all([stored_links, *new_link_dfs]), target_partitions, "song_id"
    )
    links = links.where(in_years(affected_years[1]) | isnull(YEAR))
    new_year = when(isnull("home"), col(YEAR)).otherwise(target_year)
    updated_tables = {
        "song_fact": anti_join(stored_songs, songs, "song_id").unionByName(songs),
        "song_artist": links.withColumn(YEAR, new_year),
    }
    tables.replace_years(
        updated_tables, dict(zip(YEARLY_TABLES, affected_years, strict=True))
    )


def count_links_per_song(tables: YearlyTables) -> DataFrame:
    """Return each song's ``date_id``, partition ``year`` and link count (``n_links``) in that partition."""
    songs, links = (
        tables.read(name).withColumnRenamed(YEAR, "year") for name in YEARLY_TABLES
    )
    link_counts = links.groupBy("song_id", col("year").alias("link_year")).count()
    same_year_count = when(equal_null("year", "link_year"), col("count"))
    return (
        songs.join(link_counts, "song_id", "left")
        .groupBy("song_id", "date_id", "year")
        .agg(coalesce(F.sum(same_year_count), lit(0)).alias("n_links"))
    )


def _distinct_years(year_dfs: list[DataFrame]) -> set[int | None]:
    return {
        year
        for (year,) in union_all(df.toDF(YEAR) for df in year_dfs).distinct().collect()
    }
