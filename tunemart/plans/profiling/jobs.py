"""Jobs that profile raw delivery files."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.operators.profiling import table_summary
from tunemart.plans.profiling.artists import profile_artists
from tunemart.plans.profiling.fields import profile_fields
from tunemart.plans.profiling.tracks import profile_tracks
from tunemart.schemas import AS_OF_YEAR
from tunemart.sources.catalog import Catalog
from tunemart.sources.deliveries import read_artists, read_tracks
from tunemart.sources.json_files import Layout
from tunemart.sources.scratch import scratch_scope
from tunemart.sources.store import write_table


@scratch_scope()
def profile_track_delivery(
    spark: SparkSession, delivery: str, output: str, layout: Layout = "detect"
) -> DataFrame:
    """Profile JSON tracks and write the ``track_profile`` table under ``output``.

    Also writes ``track_columns``, which lists each column's data type and completeness.
    """
    tracks = read_tracks(spark, delivery, layout)
    output_catalog = Catalog(spark, output)
    column_summary = write_table(
        table_summary(tracks), output_catalog.location("track_columns")
    )
    return write_table(
        profile_tracks(tracks, column_summary), output_catalog.location("track_profile")
    )


@scratch_scope()
def profile_artist_delivery(
    spark: SparkSession, delivery: str, output: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Profile XML artists and write the ``artist_profile`` table under ``output``."""
    profile = profile_artists(read_artists(spark, delivery), as_of_year)
    return write_table(profile, Catalog(spark, output).location("artist_profile"))


@scratch_scope()
def profile_unknown_delivery(
    spark: SparkSession, delivery: str, output: str
) -> DataFrame:
    """Profile JSON files of any layout and schema and write ``field_profile`` under ``output``."""
    location = Catalog(spark, output).location("field_profile")
    return write_table(profile_fields(spark, delivery), location)
