"""Star schema joins shared by reports and cubes."""

from collections import ChainMap
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tunemart.functions.columns import ColumnOrName, alias_columns
from tunemart.operators.joins import lookup
from tunemart.schemas import PLACE_LEVELS, PRIMARY
from tunemart.sources.catalog import Catalog, Tables
from tunemart.sources.scratch import materialize

GeoRole = Literal["birth", "current"]

UNKNOWN_PLACE = "Unknown"

_PRIMARY_SONGS_TABLE = "_primary_songs"


def get_links_by_role(warehouse: Tables, role: str = PRIMARY) -> DataFrame:
    """Return the song and artist keys of links that match ``role`` exactly, including duplicates."""
    links = warehouse["song_artist"]
    return links.where(col("artist_role") == role).select("song_id", "artist_id")


def get_primary_songs(warehouse: Tables) -> DataFrame:
    """Left join primary links to their song's date, category and streams.

    This is the most expensive join in most reports; use :func:`with_materialized_primary_songs`
    to compute it only once.
    """
    if _PRIMARY_SONGS_TABLE in warehouse:
        return warehouse[_PRIMARY_SONGS_TABLE]
    songs = warehouse["song_fact"].select(
        "song_id", "date_id", "category_id", "stream_1month"
    )
    return join_songs(
        get_links_by_role(warehouse), songs, warehouse, keep_unmatched=True
    )


def is_partitioned_by_year(warehouse: Tables) -> bool:
    """Return whether songs and links are partitioned by year and bucketed by song."""
    return isinstance(warehouse, Catalog) and warehouse.yearly.exist()


def join_songs(
    df: DataFrame, songs: DataFrame, warehouse: Tables, keep_unmatched: bool = False
) -> DataFrame:
    """Join ``df`` to the warehouse's ``songs`` on ``song_id``.

    Bucketed tables join without a shuffle, but only with a plain equi-join. One task then processes
    all links of a song. If the bridge table is heavily skewed toward one song, disable
    ``spark.sql.sources.bucketing.enabled`` so adaptive query execution can split that partition.
    """
    if is_partitioned_by_year(warehouse):
        return df.join(songs, "song_id", "left" if keep_unmatched else "inner")
    return lookup(df, songs, "song_id", "null" if keep_unmatched else "drop")


def with_materialized_primary_songs(warehouse: Tables) -> Tables:
    """Return the warehouse with :func:`get_primary_songs` materialized for reuse downstream."""
    return ChainMap(
        {_PRIMARY_SONGS_TABLE: materialize(get_primary_songs(warehouse))}, warehouse
    )


def with_song(df: DataFrame, warehouse: Tables, *columns: ColumnOrName) -> DataFrame:
    """Add columns from ``song_fact``, dropping rows with no matching song."""
    return join_songs(df, warehouse["song_fact"].select("song_id", *columns), warehouse)


def with_artist(df: DataFrame, warehouse: Tables, *columns: ColumnOrName) -> DataFrame:
    """Add columns from ``dim_artist``, dropping rows with no matching artist."""
    return lookup(
        df, warehouse["dim_artist"].select("artist_id", *columns), "artist_id", "drop"
    )


def with_category(df: DataFrame, warehouse: Tables) -> DataFrame:
    """Add ``melody_cat`` and ``lyrics_cat``, which are null for rows with no matching category."""
    return lookup(df, warehouse["dim_category"], "category_id")


def with_geography(
    artists: DataFrame,
    warehouse: Tables,
    geo_role: GeoRole,
    absent: str | None = None,
    levels: Sequence[str] = PLACE_LEVELS,
) -> DataFrame:
    """Add a struct column named ``geo_role`` with the levels and key of the artist's place.

    If no place matches, the key is null and each level defaults to ``absent``. Null levels
    of a matched place stay null.
    """
    join_key = f"{geo_role}_geo_id"
    places = warehouse["dim_geography"].select(
        col("artist_geo_id").alias(join_key),
        struct(*levels, "artist_geo_id").alias(geo_role),
    )
    default_place = {**dict.fromkeys(levels, lit(absent)), "artist_geo_id": lit(None)}
    return lookup(artists, places, join_key).withColumn(
        geo_role, coalesce(geo_role, struct(alias_columns(default_place)))
    )


def get_artist_places(
    warehouse: Tables, geo_role: GeoRole, *levels: str, absent: str | None = None
) -> DataFrame:
    """Return one row per artist with ``artist_geo_id`` and ``levels`` from :func:`with_geography`."""
    artists_with_geo = with_geography(
        warehouse["dim_artist"], warehouse, geo_role, absent
    )
    return artists_with_geo.select(
        "artist_id", *(f"{geo_role}.{field}" for field in ("artist_geo_id", *levels))
    )


def with_place(
    df: DataFrame,
    warehouse: Tables,
    geo_role: GeoRole,
    *levels: str,
    absent: str | None = None,
) -> DataFrame:
    """Add the columns from :func:`get_artist_places`, dropping rows with no matching artist."""
    places = get_artist_places(warehouse, geo_role, *levels, absent=absent)
    return lookup(df, places, "artist_id", "drop")
