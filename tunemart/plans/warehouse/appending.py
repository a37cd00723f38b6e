"""Incrementally load a delivery into an existing warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunemart.operators.joins import union_all
from tunemart.operators.numbering import number_rows
from tunemart.plans.labelling.labels import LABEL_COLUMNS
from tunemart.plans.warehouse.artists import stub_artists
from tunemart.plans.warehouse.credits import guests, match_mentions, song_artist_bridge
from tunemart.plans.warehouse.merging import (
    merge_artist_updates,
    merge_play_counts,
    next_surrogate_key,
)
from tunemart.plans.warehouse.yearly import upsert_songs
from tunemart.schemas import RAW_TRACKS, WAREHOUSE, to_ddl, columns_of_type
from tunemart.session import run_concurrently
from tunemart.sources.catalog import Catalog
from tunemart.sources.deliveries import read_artists, read_tracks
from tunemart.sources.json_files import Layout
from tunemart.sources.scratch import materialize, scratch_scope
from tunemart.sources.store import list_committed_versions, write_table


@scratch_scope()
def append_delivery(
    spark: SparkSession,
    tracks: str,
    artists: str,
    warehouse: str,
    labels: Sequence[str] = LABEL_COLUMNS,
    layout: Layout = "detect",
) -> DataFrame:
    """Merge incoming artists and play counts, and insert new songs with their albums and artists.

    ``labels`` names the two track columns that form a category. Existing keys and links are
    preserved, and the load is idempotent. Songs are written last, so an interrupted load is safe to
    rerun. If the warehouse is partitioned by year, only the affected partitions are rewritten.
    Returns the new songs, as stored, left joined to their new links.
    """
    tables = Catalog(spark, warehouse)
    incoming_tracks = read_tracks(
        spark, tracks, layout, {**columns_of_type("string", *labels), **RAW_TRACKS}
    )
    (songs, dimensions, inserted), merged_artists = run_concurrently(
        spark,
        lambda: merge_play_counts(tables, incoming_tracks, labels),
        lambda: merge_artist_updates(
            tables["dim_artist"], read_artists(spark, artists)
        ),
    )
    merged_artists = materialize(merged_artists)
    existing_links, version_label = _get_committed_links(tables)

    matches = match_mentions(
        inserted, merged_artists.withColumn("ordinal", col("artist_id"))
    )
    first_stub_id = next_surrogate_key("artist_id", merged_artists, existing_links)
    stubs = stub_artists(guests(matches))
    stubs = number_rows(stubs, "artist_id", "ordinal", "position", start=first_stub_id)
    dim_artist = union_all([merged_artists, stubs]).select(*WAREHOUSE["dim_artist"])
    new_links = song_artist_bridge(inserted, dim_artist, matches)

    is_new = col("song_id") >= next_surrogate_key("song_id", tables["song_fact"])
    tables.write({**dimensions, "dim_artist": dim_artist})
    if tables.yearly.exist():
        upsert_songs(
            tables.yearly, songs.where("action != 'unchanged'"), materialize(new_links)
        )
    else:
        write_table(
            existing_links.union(new_links),
            tables.location("song_artist"),
            version_label,
        )
        write_table(songs.drop("action"), tables.location("song_fact"))
    added_links = (
        tables["song_artist"].where(is_new).exceptAll(existing_links.where(is_new))
    )
    return tables["song_fact"].where(is_new).join(added_links, "song_id", "left")


def _get_committed_links(tables: Catalog) -> tuple[DataFrame, str]:
    """Return the links from completed loads and the version label for the current load.

    Each load labels its links with the ``song_fact`` version it started from. While that version is
    still current, links with its label come from a load that failed before writing its songs.
    """
    if tables.yearly.exist():
        return tables["song_artist"], ""
    spark = tables.spark
    location = tables.location("song_artist")
    song_versions = list_committed_versions(spark, tables.location("song_fact"))
    label = f"after-songs-{song_versions[-1].number if song_versions else 0}"
    completed_paths = [
        v.folder for v in list_committed_versions(spark, location) if v.label != label
    ]
    reader = spark.read.schema(to_ddl(WAREHOUSE["song_artist"]))
    return reader.parquet(completed_paths[-1] if completed_paths else location), label
