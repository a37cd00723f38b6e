"""Aggregate measures by artist attributes through the many-to-many song-artist bridge table.

Songs are deduplicated within each cell but can appear in several cells, so the sum of the cells
can exceed their total.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tunemart.functions.columns import alias_columns
from tunemart.functions.dates import month_from_key, month_name
from tunemart.operators.cells import (
    Level,
    cube_levels,
    hierarchy_depth,
    hierarchy_levels,
    rolled_up,
    aggregate_distinct_per_cell,
)
from tunemart.operators.joins import lookup, union_all
from tunemart.plans.cube.attributes import (
    LINK_ATTRIBUTES,
    SliceFilter,
    get_links_with_attributes,
    described_songs,
)
from tunemart.plans.cube.measures import song_measures
from tunemart.plans.star import (
    UNKNOWN_PLACE,
    get_links_by_role,
    with_geography,
    with_place,
    with_song,
)
from tunemart.schemas import AS_OF_YEAR, GEO_ROLES, PRIMARY
from tunemart.sources.catalog import Tables

ARTIST_ATTRIBUTES = ("artist_role", "gender", "is_group")
GEOGRAPHY_PATH = ("country", "region", "province", "city", "artist_geo_id")

_SONG_COLUMNS = ("song_id", "stream_1month")
_ARTIST_COLUMNS = ("artist_id",)


def artist_bridge_cube(
    warehouse: Tables,
    attributes: Sequence[str] = ARTIST_ATTRIBUTES,
    where: SliceFilter | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Aggregate song measures for every combination of attributes.

    ``where`` slices the cube by attribute members. At least one grouping or filter attribute must
    be link-level. Cells that involve no link attribute are computed directly from the songs, so
    they also include songs without links.
    """
    where, levels = where or {}, cube_levels(attributes)
    link_levels = [
        level for level in levels if LINK_ATTRIBUTES.intersection([*level, *where])
    ]
    if not link_levels:
        raise ValueError("No attribute describes artists: use cube_measures.")
    links = get_links_with_attributes(warehouse, attributes, where, as_of_year)
    cell_dfs = [
        aggregate_distinct_per_cell(
            links, link_levels, [(*_SONG_COLUMNS, "duration")], song_measures()
        )
    ]
    if song_levels := [level for level in levels if level not in link_levels]:
        null_link_columns = dict.fromkeys(
            LINK_ATTRIBUTES.intersection(attributes), lit(None)
        )
        songs = described_songs(warehouse, attributes, where).withColumns(
            null_link_columns
        )
        cell_dfs.append(
            songs.groupingSets(song_levels, *attributes).agg(
                rolled_up(), *alias_columns(song_measures())
            )
        )
    return union_all(cell_dfs)


def break_down_by_attributes(
    warehouse: Tables,
    attributes: Mapping[str, str],
    where: SliceFilter,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Aggregate a slice by each attribute separately, casting ``member`` to string.

    ``attributes`` maps each breakdown's label to its attribute. Weekday rows include
    ``day_number`` as a sort key.
    """

    def build_member_struct(label: str, attribute: str) -> Column:
        sort_key = (
            col("day_number") if attribute == "the_day" else lit(None).cast("int")
        )
        fields = lit(label), col(attribute).cast("string"), sort_key
        return struct(alias_columns(dict(zip(group_columns, fields, strict=True))))

    group_columns = ("attribute", "member", "day_number")
    members = array([build_member_struct(*pair) for pair in attributes.items()])
    links = get_links_with_attributes(warehouse, attributes.values(), where, as_of_year)
    unpivoted = links.select(
        *_SONG_COLUMNS, "duration", *_ARTIST_COLUMNS, inline(members)
    )
    cells = _aggregate_songs_and_artists(unpivoted, [group_columns], "duration")
    return cells.select(*group_columns, "songs", "artists", "streams", "duration")


def geography_hierarchy_rollup(warehouse: Tables) -> DataFrame:
    """Roll up songs, artists and streams along the birth and current geography hierarchies."""
    links = with_song(warehouse["song_artist"], warehouse, "stream_1month")
    links_with_geo = (
        lookup(links, _get_birth_and_current_places(warehouse), "artist_id", "drop")
        .unpivot(
            [*_SONG_COLUMNS, *_ARTIST_COLUMNS], list(GEO_ROLES), "geo_role", "place"
        )
        .select(*_SONG_COLUMNS, *_ARTIST_COLUMNS, "geo_role", "place.*")
    )
    levels = [("geo_role", *level) for level in hierarchy_levels(GEOGRAPHY_PATH)]
    cells = _aggregate_songs_and_artists(links_with_geo, levels)
    return cells.select(
        "geo_role",
        hierarchy_depth(GEOGRAPHY_PATH),
        *GEOGRAPHY_PATH,
        "songs",
        "artists",
        "streams",
    )


def birth_to_current_region(warehouse: Tables) -> DataFrame:
    """Count primary artists, their songs and streams per pair of birth and current region."""
    region_columns = ("birth_region", "current_region")
    links = get_links_with_attributes(
        warehouse, region_columns, where={"artist_role": PRIMARY}
    )
    return _aggregate_songs_and_artists(links, [region_columns]).select(
        *region_columns, "artists", "songs", "streams"
    )


def monthly_streams_by_place(
    warehouse: Tables, keep_unnamed: bool = False
) -> DataFrame:
    """Sum streams by release month for each current country and region of the primary artists.

    Rows for a country or region named Unknown are always dropped. Rows for one with a null or
    empty name are dropped unless ``keep_unnamed`` is set.
    """
    month = month_from_key("date_id").alias("month")
    links = with_song(get_links_by_role(warehouse), warehouse, month, "stream_1month")
    links = with_place(links, warehouse, "current", "country", "region")
    links = links.where(isnotnull("month") & isnotnull("artist_geo_id"))
    hierarchy = ("month", "country", "region")
    is_region = col("rolled_up") == 0
    place_name = coalesce(
        when(is_region, col("region")).otherwise(col("country")), lit("")
    )
    return (
        aggregate_distinct_per_cell(
            links,
            [hierarchy, hierarchy[:-1]],
            [_SONG_COLUMNS],
            {"streams": F.sum("stream_1month")},
        )
        .where(
            ~place_name.isin([UNKNOWN_PLACE] if keep_unnamed else [UNKNOWN_PLACE, ""])
        )
        .select(
            month_name(col("month")).alias("month_name"),
            when(is_region, "region").otherwise("country").alias("level"),
            "country",
            "region",
            "streams",
        )
    )


def _get_birth_and_current_places(warehouse: Tables) -> DataFrame:
    """Return one row per artist, with ``birth`` and ``current`` geography structs."""
    artists = warehouse["dim_artist"]
    for geo_role in GEO_ROLES:
        artists = with_geography(artists, warehouse, geo_role, absent=UNKNOWN_PLACE)
    return artists.select("artist_id", *GEO_ROLES)


def _aggregate_songs_and_artists(
    links: DataFrame, levels: Sequence[Level], *sum_columns: str
) -> DataFrame:
    aggregates = {
        "songs": count("song_id"),
        "artists": count("artist_id"),
        "streams": F.sum("stream_1month"),
        **{name: F.sum(name) for name in sum_columns},
    }
    return aggregate_distinct_per_cell(
        links, levels, [(*_SONG_COLUMNS, *sum_columns), _ARTIST_COLUMNS], aggregates
    )
