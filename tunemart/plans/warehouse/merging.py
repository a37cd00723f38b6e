"""Idempotent upserts of deliveries into warehouse tables.

Each merge returns the full merged table, with an ``action`` of 'inserted', 'updated' or
'unchanged'. New rows get the next surrogate keys, in delivery order.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from tunemart.functions.columns import any_of, alias_columns
from tunemart.functions.dates import parse_iso_date
from tunemart.functions.text import recode, warehouse_text
from tunemart.operators.joins import anti_join, lookup, union_all
from tunemart.operators.numbering import number_rows
from tunemart.operators.rows import last_per_key
from tunemart.plans.warehouse.artists import GENDERS
from tunemart.plans.warehouse.songs import (
    CATEGORY,
    album_dim,
    category_dim,
    date_dim,
    id_album,
    song_values,
)
from tunemart.schemas import UNKNOWN_KEY, conform_to_schema
from tunemart.sources.catalog import Tables
from tunemart.sources.scratch import materialize

# Track columns needed to build the song, album, date and link rows.
_SONG_SOURCE_COLUMNS = (
    *(
        "ordinal",
        "exported_at",
        "id",
        "title",
        "duration_ms",
        "track_number",
        "explicit",
    ),
    *("streams_1month", "id_album", "album", "album_name", "album_release_date"),
    *("year", "month", "day", "id_artist", "featured_artists"),
)


def normalize_source_id(col_name: str) -> Column:
    """Trim and uppercase a source ID for use as the play count join key."""
    return upper(warehouse_text(col_name))


def recency_order() -> Column:
    """Return the sort key for a track's records: export time (nulls first), then ordinal."""
    return struct("exported_at", "ordinal")


class MergedSongs(NamedTuple):
    """Merge result: all songs, their dimensions, and the inserted songs with their artist credits."""

    songs: DataFrame
    dimensions: dict[str, DataFrame]
    inserted: DataFrame


def merge_play_counts(
    warehouse: Tables, tracks: DataFrame, labels: Sequence[str] = ()
) -> MergedSongs:
    """Update existing songs to the latest play count, even if it is lower, and insert new tracks.

    Each new song references its album, its date and the category of its two ``labels`` columns (the
    unlabelled category by default); missing dimension rows are inserted. New songs have no lyrics
    (key -1) until the next full rebuild.
    """
    songs = warehouse["song_fact"]
    category_cols = list(map(warehouse_text, labels)) or [
        lit(None).cast("string")
    ] * len(CATEGORY)
    derived_cols = {
        "track_key": normalize_source_id("id"),
        **dict(zip(CATEGORY, category_cols, strict=True)),
    }
    valid_tracks = tracks.select(
        *_SONG_SOURCE_COLUMNS, *alias_columns(derived_cols)
    ).dropna(subset=["track_key", "streams_1month"])
    latest_tracks = materialize(
        last_per_key(valid_tracks, ["track_key"], recency_order())
    )

    keyed_songs = songs.withColumn("track_key", normalize_source_id("track_id"))
    play_counts = latest_tracks.select(
        "track_key", col("streams_1month").alias("new_count")
    )
    updated = lookup(keyed_songs, play_counts, "track_key").withColumns(
        {
            "stream_1month": coalesce("new_count", "stream_1month"),
            "action": _change_status(col("new_count") != col("stream_1month")),
        }
    )
    new_tracks = materialize(
        anti_join(
            latest_tracks, keyed_songs.select("track_key").distinct(), "track_key"
        )
    )
    albums = _insert_missing_members(
        warehouse["dim_album"], album_dim(new_tracks), ["id_album"], songs
    )
    categories = _insert_missing_members(
        warehouse["dim_category"], category_dim(new_tracks, CATEGORY), CATEGORY, songs
    )
    dimensions = {"dim_album": albums, "dim_category": categories}
    if "dim_date" in warehouse:
        dates = warehouse["dim_date"]
        dimensions["dim_date"] = dates.union(
            anti_join(date_dim(new_tracks), dates, "date_id")
        )

    song_cols = song_values()
    song_cols |= {
        "track_id": col("track_key"),
        "title": coalesce(song_cols["title"], "track_key"),
        "duration": coalesce(song_cols["duration"], lit(0)),
        "lyrics_id": lit(UNKNOWN_KEY),
    }
    inserted = (
        new_tracks.withColumns({**song_cols, "id_album": id_album()})
        .transform(_with_dimension_key, albums, ["id_album"])
        .transform(_with_dimension_key, categories, CATEGORY)
        .transform(
            number_rows,
            "song_id",
            "ordinal",
            start=next_surrogate_key("song_id", songs),
        )
    )
    return MergedSongs(_union_inserts(songs, updated, inserted), dimensions, inserted)


def merge_artist_updates(target: DataFrame, artists: DataFrame) -> DataFrame:
    """Fill nulls in existing artists from the latest incoming row per ID, and insert new artists."""
    attributes = {
        "gender": recode(warehouse_text("gender"), GENDERS),
        **{
            name: parse_iso_date(warehouse_text(name))
            for name in ("birth_date", "active_start")
        },
    }
    required_cols = {name: warehouse_text(name) for name in ("id_author", "name")}
    incoming = artists.select(
        "ordinal", *alias_columns(required_cols), *alias_columns(attributes)
    )
    latest_artists = last_per_key(
        incoming.dropna(subset=list(required_cols)), ["id_author"], "ordinal"
    )

    updates = latest_artists.select("id_author", struct(*attributes).alias("offer"))
    is_changed = any_of(
        isnull(name) & isnotnull(f"offer.{name}") for name in attributes
    )
    filled_cols = {name: coalesce(name, f"offer.{name}") for name in attributes}
    updated = lookup(target, updates, "id_author").withColumns(
        {**filled_cols, "action": _change_status(is_changed)}
    )
    new_artists = anti_join(
        latest_artists, target.select("id_author").distinct(), "id_author"
    )
    inserted = number_rows(
        new_artists,
        "artist_id",
        "ordinal",
        start=next_surrogate_key("artist_id", target),
    )
    return _union_inserts(target, updated, inserted)


def next_surrogate_key(key: str, *tables: DataFrame) -> int:
    """Return the maximum ``key`` across ``tables`` plus one, or 1 if they contain no keys."""
    keys = union_all(table.select(key) for table in tables)
    return keys.agg(coalesce(F.max(key), lit(0))).first()[0] + 1


def _with_dimension_key(
    rows: DataFrame, dimension: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Add the lowest surrogate key in ``dimension`` that matches the natural key ``identity``."""
    key = dimension.columns[0]
    key_lookup = dimension.groupBy(*identity).agg(F.min(key).alias(key))
    return lookup(rows, key_lookup, identity, match_nulls=True)


def _insert_missing_members(
    target: DataFrame, source: DataFrame, identity: Sequence[str], songs: DataFrame
) -> DataFrame:
    """Insert ``source`` members missing from the dimension, with keys that no song references yet."""
    key = target.columns[0]
    keyed = _with_dimension_key(source.withColumnRenamed(key, "turn"), target, identity)
    inserted = number_rows(
        keyed.where(isnull(key)),
        key,
        "turn",
        start=next_surrogate_key(key, target, songs),
    )
    return target.unionByName(inserted.drop("turn"))


def _change_status(is_changed: Column) -> Column:
    return when(is_changed, "updated").otherwise("unchanged")


def _union_inserts(
    target: DataFrame, updated: DataFrame, inserted: DataFrame
) -> DataFrame:
    schema = {**dict(target.dtypes), "action": "string"}
    inserted = inserted.withColumn("action", lit("inserted"))
    return conform_to_schema(updated, schema).union(conform_to_schema(inserted, schema))
