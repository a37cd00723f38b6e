"""Allocate each song's streams to its artists."""

from collections import ChainMap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, isnotnull, when

from tunemart.functions.columns import ColumnOrName
from tunemart.functions.dates import age_band, year_from_key
from tunemart.functions.numbers import ratio_or_zero, wide
from tunemart.operators.joins import lookup
from tunemart.operators.rows import top_rows
from tunemart.plans.star import with_artist, with_category
from tunemart.schemas import AS_OF_YEAR, FEATURED, PRIMARY
from tunemart.sources.catalog import Tables


class RoleShares(NamedTuple):
    """The percentage of a multi-artist song's streams allocated to each artist, by role.

    Every featured artist gets the full featured share, so a song's allocations need not sum to 100.
    A song's sole artist gets 100% regardless of role. Integer percentages keep sums exact.
    """

    primary: int = 80
    featured: int = 20


STANDARD_SHARES = RoleShares()


def allocate_song_streams(
    warehouse: Tables, shares: RoleShares = STANDARD_SHARES
) -> DataFrame:
    """Return the streams allocated to each artist on each song."""
    weight = _credit_percent(shares) / 100
    return _build_song_credits(warehouse).select(
        "song_id",
        "artist_id",
        col("n_artists").cast("int"),
        weight.alias("weight"),
        (weight * col("stream_1month")).alias("allocated_streams"),
    )


def artist_yearly_share(
    warehouse: Tables, shares: RoleShares = STANDARD_SHARES
) -> DataFrame:
    """Return each artist's allocated streams per release year and share of that year's total."""
    year = year_from_key("date_id").alias("year")
    streams = col("stream_1month")
    is_collaboration = col("n_artists") > 1
    warehouse = ChainMap(
        {"song_fact": warehouse["song_fact"].where("date_id > 0")}, warehouse
    )

    def sum_role_streams(role_flag: str, percent: int) -> Column:
        return (
            F.sum(when(is_collaboration & col(role_flag), streams))
            * float(percent)
            / 100
        )

    artist_totals = (
        _build_song_credits(warehouse, year)
        .groupBy("year", "artist_id")
        .agg(
            F.sum(when(~is_collaboration, streams)).alias("solo_streams"),
            sum_role_streams("is_primary", shares.primary).alias("primary_streams"),
            sum_role_streams("is_featured", shares.featured).alias("featured_streams"),
            (_sum_credited_hundredths(shares).cast("double") / 100).alias(
                "allocated_streams"
            ),
        )
    )
    year_totals = (
        warehouse["song_fact"].groupBy(year).agg(F.sum(streams).alias("year_streams"))
    )
    return with_artist(
        lookup(artist_totals, year_totals, "year", "drop"), warehouse, "name"
    ).select(
        "year",
        "artist_id",
        "name",
        "solo_streams",
        "primary_streams",
        "featured_streams",
        "allocated_streams",
        "year_streams",
        ratio_or_zero("allocated_streams", "year_streams").alias("share_of_year"),
    )


def top_artists_by_segment(
    warehouse: Tables,
    n: int = 5,
    as_of_year: int = AS_OF_YEAR,
    shares: RoleShares = STANDARD_SHARES,
) -> DataFrame:
    """Rank artist names by allocated streams within each melody category and age band.

    Artists with the same name and age band are treated as one, credited once per song and role.
    """
    segment_keys = ["melody_cat", "age_band"]
    band = age_band("birth_date", as_of_year).alias("age_band")
    credits = with_category(_build_song_credits(warehouse, "category_id"), warehouse)
    artist_totals = (
        with_artist(credits, warehouse, "name", band)
        .where((col("melody_cat") != "") & isnotnull("age_band"))
        .groupBy(*segment_keys, "name", "song_id", "n_artists", "stream_1month")
        .agg(*(bool_or(flag).alias(flag) for flag in ("is_primary", "is_featured")))
        .groupBy(*segment_keys, "name")
        .agg(_sum_credited_hundredths(shares).alias("hundredths"))
    )
    allocated = (col("hundredths").cast("double") / 100).alias("allocated_streams")
    top_artists = top_rows(
        artist_totals, [desc("hundredths"), "name"], n, per=segment_keys
    )
    return top_artists.select(*segment_keys, "position", "name", allocated)


def _build_song_credits(warehouse: Tables, *song_columns: ColumnOrName) -> DataFrame:
    """Return one row per existing song and artist, with role flags, streams and artist count."""
    role = col("artist_role")
    credits = (
        with_artist(warehouse["song_artist"], warehouse)
        .groupBy("song_id", "artist_id")
        .agg(
            bool_or(role == PRIMARY).alias("is_primary"),
            bool_or(role == FEATURED).alias("is_featured"),
        )
    )
    # Reference both flags so that both join branches have an identical shuffle, which Spark reuses.
    n_artists = count(col("is_primary") | col("is_featured"))
    artist_counts = credits.groupBy("song_id").agg(n_artists.alias("n_artists"))
    songs = warehouse["song_fact"].select("song_id", "stream_1month", *song_columns)
    return lookup(credits, songs.join(artist_counts, "song_id"), "song_id", "drop")


def _credit_percent(shares: RoleShares) -> Column:
    primary_percent = col("is_primary").cast("int") * shares.primary
    featured_percent = col("is_featured").cast("int") * shares.featured
    return when(col("n_artists") == 1, 100).otherwise(
        primary_percent + featured_percent
    )


def _sum_credited_hundredths(shares: RoleShares) -> Column:
    return F.sum(_credit_percent(shares) * wide("stream_1month"))
