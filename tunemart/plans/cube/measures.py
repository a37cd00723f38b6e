"""Aggregate songs, streams, duration and distinct artists by song-level attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tunemart.functions.columns import alias_columns, sum_aggregates
from tunemart.operators.cells import (
    cube_levels,
    hierarchy_depth,
    rolled_up,
    aggregate_distinct_per_cell,
)
from tunemart.operators.joins import lookup, union_all
from tunemart.plans.cube.attributes import (
    LINK_ATTRIBUTES,
    SliceFilter,
    described_songs,
    get_song_links,
    with_calendar,
)
from tunemart.plans.star import with_song
from tunemart.sources.catalog import Tables

SONG_MEASURES = ("songs", "streams", "duration")
CUBE_ATTRIBUTES = ("year", "melody_cat", "lyrics_cat", "explicit")
DATE_PATH = ("year", "season", "month", "date_id")


def song_measures() -> dict[str, Column]:
    """Return the aggregate expressions for :data:`SONG_MEASURES`. Assumes one row per song."""
    return {
        "songs": count("*"),
        "streams": F.sum("stream_1month"),
        "duration": F.sum("duration"),
    }


def cube_measures(
    warehouse: Tables,
    attributes: Sequence[str] = CUBE_ATTRIBUTES,
    where: SliceFilter | None = None,
) -> DataFrame:
    """Compute all four measures for every combination of song-level attributes.

    ``where`` slices the cube by attribute members.
    """
    if link_attributes := LINK_ATTRIBUTES.intersection([*attributes, *(where or {})]):
        raise ValueError(
            f"{sorted(link_attributes)} describe artists: use artist_bridge_cube."
        )
    songs = described_songs(warehouse, attributes, where or {})
    song_cells = (
        songs.groupBy(*attributes)
        .agg(*alias_columns(song_measures()))
        .cube(*attributes)
        .agg(rolled_up(), *sum_aggregates(SONG_MEASURES))
    )
    links = get_song_links(warehouse, songs, where or {})
    artist_cells = aggregate_distinct_per_cell(
        links, cube_levels(attributes), [["artist_id"]], {"artists": count("*")}
    )
    return _merge_song_and_artist_cells(
        song_cells, artist_cells, ["rolled_up", *attributes]
    )


def album_measures(warehouse: Tables) -> DataFrame:
    """Compute all four measures for every album with at least one song."""
    song_cells = (
        warehouse["song_fact"].groupBy("album_id").agg(*alias_columns(song_measures()))
    )
    links = with_song(warehouse["song_artist"], warehouse, "album_id")
    artist_cells = links.groupBy("album_id").agg(
        count_distinct("artist_id").alias("artists")
    )
    albums = lookup(
        _merge_song_and_artist_cells(song_cells, artist_cells, ["album_id"]),
        warehouse["dim_album"],
        "album_id",
    )
    return albums.select(
        "album_id", "id_album", "album_name", *SONG_MEASURES, "artists"
    )


def date_hierarchy_rollup(warehouse: Tables) -> DataFrame:
    """Roll up song measures by year, season, month and date, including the grand total."""
    return (
        with_calendar(
            warehouse["song_fact"]
            .groupBy("date_id")
            .agg(*alias_columns(song_measures()))
        )
        .rollup(*DATE_PATH)
        .agg(rolled_up(), *sum_aggregates(SONG_MEASURES))
        .select(hierarchy_depth(DATE_PATH), *DATE_PATH, *SONG_MEASURES)
    )


def _merge_song_and_artist_cells(
    song_cells: DataFrame, artist_cells: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Merge song measures and artist counts, which are aggregated separately to avoid fan-out."""
    cells = union_all([song_cells.withColumn("artists", lit(0)), artist_cells])
    return cells.groupBy(*key_columns).agg(*sum_aggregates([*SONG_MEASURES, "artists"]))
