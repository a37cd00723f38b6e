"""Flag songs as trending or flopping, and build reports from those flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    grouping,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from tunemart.functions.columns import sum_aggregates
from tunemart.functions.dates import (
    date_from_key,
    month_from_key,
    month_name,
    weekday_name,
)
from tunemart.functions.numbers import (
    ceiling_percentage,
    rounded_percentage,
    rounded_ratio,
    wide,
)
from tunemart.operators.dispersion import (
    MOMENTS,
    moment_aggregates,
    with_dispersion,
    with_stddev_bounds,
)
from tunemart.operators.joins import attach_totals, lookup
from tunemart.plans.star import (
    get_links_by_role,
    get_primary_songs,
    with_artist,
    with_category,
    with_song,
)
from tunemart.schemas import FEATURED
from tunemart.sources.catalog import Tables
from tunemart.sources.scratch import materialize

# Weekday label for monthly subtotal rows; it sorts after every weekday name.
MONTH_SUMMARY = "zz_Monthly Summary"


def trend_flags(
    warehouse: Tables, sample: bool = True, strict: bool = True
) -> DataFrame:
    """Flag each primary song-artist link as trending or flopping relative to that artist's songs.

    A song is trending if its streams are more than one standard deviation above the artist's mean,
    and flopping if more than one below. ``sample`` selects sample or population standard deviation;
    ``strict`` selects strict or inclusive comparison. An artist's only song is never flopping, and
    is trending if its streams exceed the mean of all other artists' earliest releases.
    """
    flagged_links = _build_flagged_links(warehouse, sample, strict)
    return flagged_links.select(
        "song_id", "artist_id", "date_id", "is_trending", "is_flopping"
    )


def primary_artist_trend_stats(warehouse: Tables) -> DataFrame:
    """Compute stream statistics and trending and flopping counts for each primary artist."""
    artist_stats = (
        _build_flagged_links(warehouse)
        .groupBy("artist_id")
        .agg(
            *moment_aggregates("stream_1month"),
            F.min("date_id").alias("first_date_id"),
            *_flag_counts(),
        )
    )
    return with_dispersion(artist_stats).select(
        "artist_id",
        col("n").alias("n_songs"),
        "first_date_id",
        col("mean").alias("mean_streams"),
        "sample_deviation",
        "population_deviation",
        "n_trending",
        "n_flopping",
        (100 * col("n_trending") / col("n")).alias("trending_percentage"),
        ((col("n_trending") - col("n_flopping")) / col("n")).alias("trending_factor"),
    )


def artist_trend_stats(
    warehouse: Tables, flags: DataFrame, only_flagged: bool = False
) -> DataFrame:
    """Compute trending and flopping statistics for each featured artist.

    Each featured link counts all flag rows of its song. ``trending_factor`` subtracts the *mean*
    flopping flag from the trending count, whereas ``net_factor`` subtracts the flopping count. Both
    divide by the song count; with ``only_flagged``, ``net_factor`` divides by the number of trending
    or flopping songs instead.
    """
    count_cols = ("n_songs", "n_trending", "n_flopping")
    song_counts = flags.groupBy("song_id").agg(
        count("*").alias("n_songs"), *_flag_counts()
    )
    artist_counts = (
        lookup(get_links_by_role(warehouse, FEATURED), song_counts, "song_id", "drop")
        .groupBy("artist_id")
        .agg(*sum_aggregates(count_cols))
    )
    n_songs, n_trending, n_flopping = map(wide, count_cols)
    net_factor = rounded_ratio(
        n_trending - n_flopping, n_trending + n_flopping if only_flagged else n_songs
    )
    return with_artist(artist_counts, warehouse, "name").select(
        "artist_id",
        "name",
        *count_cols,
        rounded_percentage(n_trending, n_songs).alias("trending_percentage"),
        rounded_ratio(n_trending * n_songs - n_flopping, n_songs * n_songs).alias(
            "trending_factor"
        ),
        coalesce(net_factor, lit(0.0)).alias("net_factor"),
    )


def release_timing(flags: DataFrame) -> DataFrame:
    """Compute the trending percentage by release month and weekday, with monthly subtotals.

    A song with a known month but no valid date counts only toward the monthly subtotal.
    """
    daily_counts = (
        flags.groupBy("date_id")
        .agg(F.sum("is_trending").alias("trending"), count("*").alias("released"))
        .withColumns(
            {
                "month": month_from_key("date_id"),
                "weekday": weekday_name(date_from_key("date_id")),
            }
        )
        .where(isnotnull("month"))
    )
    day_label = when(grouping("weekday") == 1, MONTH_SUMMARY).otherwise(col("weekday"))
    percentage = rounded_percentage("trending_count", "total_released").cast(
        "decimal(5,2)"
    )
    return (
        daily_counts.groupingSets([["month", "weekday"], ["month"]], "month", "weekday")
        .agg(
            day_label.alias("the_day"),
            F.sum("trending").alias("trending_count"),
            F.sum("released").alias("total_released"),
        )
        .where(isnotnull("the_day"))
        .orderBy("month", "the_day")
        .select(
            month_name(col("month")).alias("month_name"),
            "the_day",
            "trending_count",
            "total_released",
            concat(percentage.cast("string"), lit("%")).alias("trending_percentage"),
        )
    )


def explicit_topic_trends(warehouse: Tables, flags: DataFrame) -> DataFrame:
    """Compute trending and flopping percentages by lyrics topic and explicit flag.

    A song with multiple primary artists counts once, using the flags of the lowest ``artist_id``.
    """
    song_flags = flags.groupBy("song_id").agg(
        *(
            min_by(flag, "artist_id").alias(flag)
            for flag in ("is_trending", "is_flopping")
        )
    )
    is_explicit = col("explicit").eqNullSafe("yes").cast("int").alias("is_explicit")
    return (
        with_category(
            with_song(song_flags, warehouse, "category_id", is_explicit), warehouse
        )
        .groupBy("lyrics_cat", "is_explicit")
        .agg(
            count("*").alias("total_songs"),
            F.sum("is_trending").alias("total_trending"),
            F.sum("is_flopping").alias("total_flopping"),
        )
        .withColumn(
            "trending_percentage", ceiling_percentage("total_trending", "total_songs")
        )
        .withColumn(
            "flopping_percentage", ceiling_percentage("total_flopping", "total_songs")
        )
    )


def _flag_counts() -> list[Column]:
    return [
        F.sum("is_trending").alias("n_trending"),
        F.sum("is_flopping").alias("n_flopping"),
    ]


def _build_flagged_links(
    warehouse: Tables, sample: bool = True, strict: bool = True
) -> DataFrame:
    """Add trend flags to primary links by aggregating per artist and joining back.

    A window function would put all of an artist's songs in one task and risk skew.
    """
    links = get_primary_songs(warehouse).where(isnotnull("date_id"))
    artist_stats = with_stddev_bounds(
        with_artist(_aggregate_artist_stats(links), warehouse), sample, strict
    )
    debut_totals = {
        "all_debut_songs": F.sum("debut_songs"),
        "all_debut_streams": F.sum("debut_streams"),
    }
    # Exceeding the mean of the other debuts is equivalent to exceeding the mean of all debuts.
    exceeds_debut_mean = col("total") * col("all_debut_songs") > col(
        "all_debut_streams"
    )
    thresholds = attach_totals(materialize(artist_stats), debut_totals).select(
        "artist_id",
        "usual_low",
        "usual_high",
        when(col("n") == 1, exceeds_debut_mean).alias("only_song_trends"),
    )
    streams = col("stream_1month")
    is_trending = coalesce("only_song_trends", streams > col("usual_high"))
    is_flopping = isnull("only_song_trends") & (streams < col("usual_low"))
    return lookup(links, thresholds, "artist_id", "drop").withColumns(
        {"is_trending": is_trending.cast("int"), "is_flopping": is_flopping.cast("int")}
    )


def _aggregate_artist_stats(links: DataFrame) -> DataFrame:
    """Compute each artist's stream moments, plus song and stream totals for their earliest release date."""
    return (
        links.groupBy("artist_id", "date_id")
        .agg(*moment_aggregates("stream_1month"))
        .groupBy("artist_id")
        .agg(
            min_by("n", "date_id").alias("debut_songs"),
            min_by("total", "date_id").alias("debut_streams"),
            *sum_aggregates(MOMENTS),
        )
    )
