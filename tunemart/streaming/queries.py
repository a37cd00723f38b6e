"""Run each streaming job from a fresh checkpoint over a table in a catalog folder."""

from pyspark.sql import DataFrame, SparkSession
from tunemart.sources.catalog import Catalog
from tunemart.sources.scratch import allocate_scratch_location
from tunemart.streaming import jobs


def stream_track_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated track table after ingesting all raw tracks."""
    tracks_path = Catalog(spark, data_dir).location("raw_tracks")
    return jobs.follow_tracks(spark, tracks_path, allocate_scratch_location(spark))


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track feed's row and missing-value counts per export day."""
    tracks_path = Catalog(spark, data_dir).location("raw_tracks")
    return jobs.follow_delivery_quality(
        spark, tracks_path, allocate_scratch_location(spark)
    )


def stream_artist_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total plays per artist, using each track's latest play count."""
    tracks_path = Catalog(spark, data_dir).location("raw_tracks")
    return jobs.follow_play_totals(spark, tracks_path, allocate_scratch_location(spark))


def stream_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming tracks that are trending or flopping relative to their artist's baseline."""
    tracks_path = Catalog(spark, data_dir).location("raw_tracks")
    return jobs.follow_trend_alerts(
        spark, tracks_path, data_dir, allocate_scratch_location(spark)
    )


def stream_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song and stream totals per region after ingesting all song-artist links."""
    links_path = Catalog(spark, data_dir).location("song_artist")
    return jobs.follow_region_totals(
        spark, links_path, data_dir, allocate_scratch_location(spark)
    )
