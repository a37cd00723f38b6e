"""Dimension attributes for grouping and slicing cubes. Only the required dimensions are joined."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tunemart.functions.dates import (
    age,
    age_band,
    calendar_attributes,
    day_from_key,
    month_from_key,
    year_from_key,
)
from tunemart.operators.joins import lookup
from tunemart.plans.star import (
    UNKNOWN_PLACE,
    is_partitioned_by_year,
    join_songs,
    with_geography,
)
from tunemart.schemas import (
    ARTIST_DATES,
    AS_OF_YEAR,
    GEO_ROLES,
    PLACE_LEVELS,
    WAREHOUSE,
)
from tunemart.sources.catalog import Tables
from tunemart.sources.yearly import YEAR

# Maps an attribute name to a single member, a list or set of members, or an Exclude.
SliceFilter = Mapping[str, object]

_PLACE_ATTRIBUTES = (*PLACE_LEVELS, "h3")

# Multi-valued attributes: a song has one value per song-artist link. Song-level attributes, by
# contrast, come from the fact table, the album and category dimensions, and the calendar.
LINK_ATTRIBUTES = frozenset(
    [
        *(
            "artist_role",
            "artist_id",
            "id_author",
            "name",
            "gender",
            "is_group",
            "age",
            "age_band",
        ),
        *ARTIST_DATES,
        *(
            f"{geo_role}_{level}"
            for geo_role in GEO_ROLES
            for level in _PLACE_ATTRIBUTES
        ),
    ]
)


class Exclude:
    """Slice selection matching all members except the given ones. Null is a regular member."""

    def __init__(self, *members: object) -> None:
        self.members = members


def with_calendar(df: DataFrame) -> DataFrame:
    """Add calendar attributes from ``date_id``, with null for any that cannot be derived."""
    year = year_from_key("date_id")
    attributes = calendar_attributes(
        year, month_from_key("date_id"), day_from_key("date_id")
    )
    return df.withColumns({"year": year, **attributes})


def described_songs(
    warehouse: Tables, attributes: Collection[str], where: SliceFilter
) -> DataFrame:
    """Return the songs in a slice, with the requested song-level ``attributes``."""
    songs = with_calendar(_read_pruned_table(warehouse, "song_fact", where))
    required_attributes = {*attributes, *where}
    for dimension in ("dim_album", "dim_category"):
        join_key, *dimension_columns = WAREHOUSE[dimension]
        if required_attributes.intersection(dimension_columns):
            songs = lookup(songs, warehouse[dimension], join_key)
    return apply_slice(
        songs, {name: where[name] for name in where.keys() - LINK_ATTRIBUTES}
    )


def get_links_with_attributes(
    warehouse: Tables,
    attributes: Collection[str],
    where: SliceFilter,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Return the song-artist links in a slice with all ``attributes``, dropping orphaned links."""
    age_columns = {
        "age": age("birth_date", as_of_year),
        "age_band": age_band("birth_date", as_of_year),
    }
    artists = warehouse["dim_artist"].withColumns(age_columns)
    for geo_role in GEO_ROLES:
        column_names = {level: f"{geo_role}_{level}" for level in _PLACE_ATTRIBUTES}
        if {*attributes, *where}.intersection(column_names.values()):
            artists_with_geo = with_geography(
                artists, warehouse, geo_role, UNKNOWN_PLACE, _PLACE_ATTRIBUTES
            )
            artists = artists_with_geo.withColumns(
                {name: col(geo_role)[level] for level, name in column_names.items()}
            )
    links = get_song_links(
        warehouse, described_songs(warehouse, attributes, where), where
    )
    return apply_slice(lookup(links, artists, "artist_id", "drop"), where)


def get_song_links(
    warehouse: Tables, songs: DataFrame, where: SliceFilter
) -> DataFrame:
    """Join the song-artist links to the ``songs`` in a slice, adding the song columns."""
    return join_songs(
        _read_pruned_table(warehouse, "song_artist", where), songs, warehouse
    )


def apply_slice(df: DataFrame, where: SliceFilter) -> DataFrame:
    """Filter to the rows that match every attribute selection in ``where``."""
    for attribute, selection in where.items():
        df = df.where(_matches_selection(col(attribute), selection))
    return df


def _read_pruned_table(
    warehouse: Tables, table_name: str, where: SliceFilter
) -> DataFrame:
    """Read the song or link table, pruning any year partitions outside the slice."""
    if "year" in where and is_partitioned_by_year(warehouse):
        return apply_slice(
            warehouse.yearly.read(table_name), {YEAR: where["year"]}
        ).drop(YEAR)
    return warehouse[table_name]


def _matches_selection(attribute: Column, selection: object) -> Column:
    if isinstance(selection, Exclude):
        return ~_matches_selection(attribute, selection.members)
    members = (
        selection
        if isinstance(selection, list | tuple | set | frozenset | range)
        else [selection]
    )
    is_member = attribute.isin([member for member in members if member is not None])
    return (
        attribute.isNull() | is_member
        if None in members
        else attribute.isNotNull() & is_member
    )
