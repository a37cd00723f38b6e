"""Report queries that run against the warehouse in a catalog folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tunemart.operators.joins import union_all
from tunemart.plans.reports import jobs, regions, trends
from tunemart.sources.catalog import Catalog
from tunemart.sources.scratch import SCRATCH_RUN, allocate_scratch_location


def songs_per_artist_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs by primary artist and release year."""
    return _refresh_report(spark, data_dir, "songs_per_artist_year")


def summer_winter_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summer and winter song counts and streams by the primary artist's current region."""
    return _refresh_report(spark, data_dir, "summer_winter_score")


def regional_stream_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each birth region's streams with those of all other regions, per melody category."""
    return _refresh_report(spark, data_dir, "regional_stream_ratio")


def trend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each song as trending or flopping relative to its primary artist's songs."""
    return _refresh_report(spark, data_dir, "trend_flags")


def artist_trend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trending and flopping statistics for each featured artist."""
    return _refresh_report(spark, data_dir, "artist_trend_stats")


def release_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trending percentage by release month and weekday, with monthly subtotals."""
    return _refresh_report(spark, data_dir, "release_timing")


def explicit_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trending and flopping percentages by lyrics topic and explicit flag."""
    return _refresh_report(spark, data_dir, "explicit_topic_trends")


def primary_artist_trend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stream statistics and trending and flopping counts for each primary artist."""
    return trends.primary_artist_trend_stats(Catalog(spark, data_dir))


def cumulative_region_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running stream totals over birth regions within each melody or lyrics category."""
    return regions.cumulative_region_ratio(Catalog(spark, data_dir))


def refresh_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all seven report tables and return their row counts."""
    report_tables = jobs.refresh_reports(
        spark, data_dir, allocate_scratch_location(spark), SCRATCH_RUN
    )
    return union_all(
        table.agg(lit(name).alias("report"), count("*").alias("n_rows"))
        for name, table in report_tables.items()
    )


def _refresh_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return jobs.refresh_reports(
        spark, data_dir, allocate_scratch_location(spark), SCRATCH_RUN, [name]
    )[name]
