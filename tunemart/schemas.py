"""Schema definitions for the deliveries, lookup tables and warehouse tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

Schema = Mapping[str, str]


def columns_of_type(sql_type: str, *names: str) -> dict[str, str]:
    """Map each column name to the same SQL type."""
    return dict.fromkeys(names, sql_type)


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, sql_type in df.dtypes if sql_type == "string"]


def conform_to_schema(
    df: DataFrame, schema: Schema, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns, passing the ``keep`` columns through unchanged.

    Missing columns and values that cannot be cast become null.
    """
    quoted_names = {name: f"`{name}`" for name in df.columns}
    cast_exprs = (
        f"try_cast({quoted_names.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
        for name, sql_type in schema.items()
    )
    return df.selectExpr(*cast_exprs, *keep)


PRIMARY, FEATURED = "Primary", "Featured"
UNKNOWN_KEY = -1
NO_ALBUM = "-1"
# Maximum length in the warehouse, in code points, of a source ID and of a name or title.
MAX_ID_LENGTH, MAX_NAME_LENGTH = 50, 255
# Ages are computed as of a fixed year so that results do not depend on the run date.
AS_OF_YEAR = 2025

AUDIO_FEATURES = (
    "bpm",
    "rolloff",
    "flux",
    "rms",
    "flatness",
    "spectral_complexity",
    "pitch",
    "loudness",
)
TRACK_KEY = ("id_artist", "id", "title")
GEO_ROLES = ("current", "birth")
PLACE_LEVELS = ("city", "province", "region", "country")
ARTIST_DATES = ("birth_date", "active_start", "active_end")

RAW_TRACKS = {
    "ordinal": "bigint",
    "exported_at": "timestamp_ntz",
    **columns_of_type(
        "string",
        "id",
        "id_artist",
        "title",
        "primary_artist",
        "featured_artists",
        "language",
    ),
    **columns_of_type(
        "string", "id_album", "album", "album_name", "album_type", "album_release_date"
    ),
    **columns_of_type("int", "year", "month", "day"),
    **columns_of_type(
        "string", "disc_number", "track_number", "duration_ms", "swear_it", "swear_en"
    ),
    "explicit": "int",
    "popularity": "double",
    "streams_1month": "bigint",
    **columns_of_type("double", *AUDIO_FEATURES),
    "lyrics": "string",
}
CLEAN_TRACKS = {
    **RAW_TRACKS,
    "duration_ms": "double",
    "full_date": "bigint",
    "month_name": "string",
    "month_hierarchy": "bigint",
    "quarter": "int",
    "the_day": "string",
    **columns_of_type("int", "week_of_year", "n_tokens", "n_sentences"),
    **columns_of_type("double", "char_per_tok", "avg_token_per_clause"),
}

RAW_ARTISTS = {
    "ordinal": "bigint",
    **columns_of_type(
        "string",
        "id_author",
        "name",
        "gender",
        "birth_date",
        "birth_place",
        "nationality",
    ),
    **columns_of_type("string", "description", "active_start", "active_end"),
    **columns_of_type("string", *PLACE_LEVELS, "latitude", "longitude"),
}
DERIVED_ARTIST_FIELDS = {
    **columns_of_type(
        "string", "cell", "birth_province", "birth_region", "birth_country"
    ),
    **columns_of_type("double", "birth_latitude", "birth_longitude"),
    **columns_of_type("string", "birth_cell", "is_group"),
}
# Read schema for both raw and cleaned artists; the derived fields are null in raw data.
ALL_ARTIST_FIELDS = {**RAW_ARTISTS, **DERIVED_ARTIST_FIELDS}

LOOKUPS = {
    "kb_pages": {
        "page_id": "bigint",
        **columns_of_type("string", "lang", "title", "summary", "qid"),
    },
    "kb_entities": columns_of_type("string", "qid", "entity_json"),
    "gazetteer": {
        "place_id": "bigint",
        "name": "string",
        "search_rank": "int",
        **columns_of_type("double", "latitude", "longitude"),
        **columns_of_type(
            "string", "country_code", "country", "state", "region", "county", "province"
        ),
        **columns_of_type("string", "state_district", "city", "town", "village"),
    },
    "curation_rules": {
        **columns_of_type("string", "kind", "subject", "replacement"),
        "field_names": "array<string>",
    },
}

# In load order: each table comes after the tables that its foreign keys reference.
WAREHOUSE = {
    "dim_geography": {
        "artist_geo_id": "bigint",
        **columns_of_type("string", *PLACE_LEVELS, "h3"),
    },
    "dim_artist": {
        **columns_of_type("bigint", "artist_id", "current_geo_id", "birth_geo_id"),
        **columns_of_type("string", "id_author", "name", "gender", "is_group"),
        **columns_of_type("date", *ARTIST_DATES),
    },
    "dim_album": {
        "album_id": "bigint",
        **columns_of_type("string", "id_album", "album_name", "album_release_date"),
    },
    "dim_date": {
        "date_id": "bigint",
        **columns_of_type("int", "year", "month", "quarter"),
        **columns_of_type(
            "string", "month_name", "season", "season_year", "month_year", "the_day"
        ),
        **columns_of_type("int", "day_number", "week_of_year"),
    },
    "dim_category": {
        "category_id": "bigint",
        **columns_of_type("string", "melody_cat", "lyrics_cat"),
    },
    "dim_lyrics": {"lyrics_id": "bigint", "lyrics": "string"},
    "song_fact": {
        **columns_of_type(
            "bigint", "song_id", "date_id", "album_id", "category_id", "lyrics_id"
        ),
        **columns_of_type("string", "track_id", "title"),
        **columns_of_type("bigint", "duration", "track_number", "stream_1month"),
        "explicit": "string",
    },
    "song_artist": {
        **columns_of_type("bigint", "song_id", "artist_id"),
        "artist_role": "string",
    },
}
# No report reads these tables, so a warehouse may omit them.
OPTIONAL_TABLES = ("dim_date", "dim_lyrics")

TABLES = {"raw_tracks": RAW_TRACKS, "raw_artists": RAW_ARTISTS, **LOOKUPS, **WAREHOUSE}
