"""Warehouse build and maintenance queries. The source catalog folder is never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.operators.joins import union_all
from tunemart.operators.numbering import number_rows
from tunemart.operators.rows import spread
from tunemart.plans.warehouse import appending, yearly
from tunemart.schemas import ARTIST_DATES
from tunemart.session import run_concurrently
from tunemart.sources.catalog import Catalog
from tunemart.sources.scratch import SCRATCH_RUN, allocate_scratch_location

# Raw tracks have no model-generated labels yet, so these two columns form their categories.
RAW_LABELS = ("album_type", "language")


def append_delivery_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw deliveries into a year-partitioned copy and return the new songs and links."""
    tables = Catalog(spark, data_dir)
    copy_path = allocate_scratch_location(spark)
    yearly.store_by_year(spark, data_dir, copy_path)
    delivery_paths = map(tables.location, ("raw_tracks", "raw_artists"))
    return appending.append_delivery(
        spark, *delivery_paths, copy_path, RAW_LABELS
    ).select(
        "song_id",
        "track_id",
        "date_id",
        "album_id",
        "category_id",
        "artist_id",
        "artist_role",
    )


def maintain_yearly_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing dates in a year-partitioned copy and return each song's year and link count."""
    working_copy = Catalog(spark, allocate_scratch_location(spark))
    yearly.store_by_year(spark, data_dir, working_copy.folder)
    yearly.date_undated_songs(
        spark, Catalog(spark, data_dir).location("raw_tracks"), working_copy.folder
    )
    return yearly.count_links_per_song(working_copy.yearly)


def _create_working_copy(spark: SparkSession, data_dir: str, *names: str) -> str:
    working_copy = Catalog(spark, allocate_scratch_location(spark))
    working_copy.write({name: Catalog(spark, data_dir)[name] for name in names})
    return working_copy.folder
