"""Build the base cuboid and roll it up to any coarser grain without rereading songs or links.

Sums are additive across cells, but distinct artist counts are not. Each cell therefore stores its
artists as bitmaps that can be merged exactly, with one row per bucket of 32,768 keys. No single row
has to hold all of a cell's artists, and even the grand total is merged in parallel across buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tunemart.functions.columns import alias_columns, sum_aggregates
from tunemart.operators.joins import union_all
from tunemart.plans.cube.attributes import (
    SliceFilter,
    described_songs,
    get_song_links,
    apply_slice,
)
from tunemart.plans.cube.measures import CUBE_ATTRIBUTES, SONG_MEASURES, song_measures
from tunemart.sources.catalog import Tables

# Maps each span name to its trailing window length in calendar years; None means cumulative.
YEAR_SPANS = {"to_date": None, "three_years": 3}

_RANGE, _BITMAP = "artist_range", "artist_bitmap"


def build_base_cuboid(
    warehouse: Tables, attributes: Sequence[str] = CUBE_ATTRIBUTES
) -> DataFrame:
    """Build one row of sums, plus artist bitmap rows, per combination of song-level attributes."""
    songs = described_songs(warehouse, attributes, {})
    # Even a sparse bitmap takes 4 KB, so shuffle the keys first and build each bitmap only once.
    artist_bitmaps = (
        get_song_links(warehouse, songs, {})
        .select(*attributes, "artist_id")
        .dropna(subset="artist_id")
        .distinct()
        .withColumn(_RANGE, bitmap_bucket_number("artist_id"))
        .repartition(*attributes, _RANGE)
        .groupBy(*attributes, _RANGE)
        .agg(bitmap_construct_agg(bitmap_bit_position("artist_id")).alias(_BITMAP))
    )
    return union_all(
        [
            songs.groupBy(*attributes).agg(*alias_columns(song_measures())),
            artist_bitmaps,
        ]
    )


def roll_up(
    cells: DataFrame, group_by: Sequence[str] = (), where: SliceFilter | None = None
) -> DataFrame:
    """Aggregate songs, streams, duration and distinct artists by the ``group_by`` attributes.

    ``where`` filters the cells by attribute members. Groups without songs are dropped.
    """
    buckets = _merge_cells(apply_slice(cells, where or {}), group_by)
    artist_count = F.sum(bitmap_count(_BITMAP)).alias("artists")
    return (
        buckets.groupBy(*group_by)
        .agg(*sum_aggregates(SONG_MEASURES), artist_count)
        .where("songs > 0")
    )


def roll_up_spans(
    cells: DataFrame,
    group_by: Sequence[str] = (),
    spans: Mapping[str, int | None] = YEAR_SPANS,
) -> DataFrame:
    """Apply :func:`roll_up` to each ``span`` ending in a ``year`` that has songs.

    Songs without a release year are excluded from all spans.
    """
    dated_cells = cells.where(isnotnull("year"))
    span_structs = [
        struct(lit(name), lit(length).cast("int")) for name, length in spans.items()
    ]

    def span_contains_cell(end_year: Column) -> Column:
        year_offset = end_year - col("year")
        return (year_offset >= 0) & (isnull("length") | (year_offset < col("length")))

    span_cells = (
        _merge_cells(dated_cells, ["year", *group_by])
        .withColumn("years", dated_cells.agg(collect_set("year")).scalar())
        .select("*", inline(array(span_structs)).alias("span", "length"))
        .withColumn("year", explode(F.filter("years", span_contains_cell)))
    )
    return roll_up(span_cells, ["span", "year", *group_by])


def roll_up_melody_spans(cells: DataFrame) -> DataFrame:
    """Roll up every year span per melody category and overall (flagged by ``all_melodies``)."""
    per_melody = roll_up_spans(cells, ["melody_cat"])
    overall = roll_up_spans(cells)
    combined = union_all(
        df.withColumn("all_melodies", lit(df is overall))
        for df in (per_melody, overall)
    )
    return combined.select(
        "span", "year", "all_melodies", "melody_cat", *SONG_MEASURES, "artists"
    )


def _merge_cells(cells: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return cells.groupBy(*group_by, _RANGE).agg(
        *sum_aggregates(SONG_MEASURES), bitmap_or_agg(_BITMAP).alias(_BITMAP)
    )
