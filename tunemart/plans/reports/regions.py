"""Reports by the primary artist's current or birth region.

Song-artist links are pre-aggregated per artist before joining the artist and geography dimensions,
so artists with many songs do not skew those joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, isnotnull, lit, when

from tunemart.functions.columns import alias_columns, sum_aggregates
from tunemart.functions.dates import month_from_key, season
from tunemart.functions.numbers import rounded_percentage, rounded_ratio
from tunemart.operators.cells import peer_total, running_total
from tunemart.operators.joins import lookup
from tunemart.plans.star import (
    get_artist_places,
    get_primary_songs,
    with_category,
    with_place,
)
from tunemart.sources.catalog import Tables


def summer_winter_score(warehouse: Tables) -> DataFrame:
    """Compare song counts and streams of summer and winter releases, per current region."""
    links = get_primary_songs(warehouse).where(col("date_id") > 0)
    links = links.withColumn("season", season(month_from_key("date_id")))
    is_summer = col("season") == "Summer"
    is_winter = col("season") == "Winter"
    aggregates = {
        "summer_songs": count_if(is_summer),
        "winter_songs": count_if(is_winter),
        "summer_streams": F.sum(when(is_summer, col("stream_1month")).otherwise(0)),
        "winter_streams": F.sum(when(is_winter, col("stream_1month")).otherwise(0)),
    }
    artist_totals = (
        links.where(is_summer | is_winter)
        .groupBy("artist_id")
        .agg(*alias_columns(aggregates))
    )
    return (
        with_place(artist_totals, warehouse, "current", "region")
        .where(isnotnull("region"))
        .groupBy("region")
        .agg(*sum_aggregates(aggregates))
        .withColumn("song_score", rounded_ratio("summer_songs", "winter_songs"))
        .withColumn("stream_score", rounded_ratio("summer_streams", "winter_streams"))
    )


def regional_stream_ratio(
    warehouse: Tables, category_col: str = "melody_cat"
) -> DataFrame:
    """Compare each birth region's streams with the remaining streams in the same category.

    Links with a null birth region count toward the category total but have no output row.
    """
    other_streams = col("total_cat_streams") - col("regional_streams")
    ratio = coalesce(rounded_percentage("regional_streams", other_streams), lit(0.0))
    return (
        _streams_by_birth_region(warehouse)
        .groupBy(category_col, "region")
        .agg(F.sum("streams").alias("regional_streams"))
        .withColumn("total_cat_streams", peer_total("regional_streams", [category_col]))
        .where(isnotnull("region"))
        .withColumns(
            {"other_regions_streams": other_streams, "stream_ratio_percentage": ratio}
        )
        .orderBy(category_col, desc("other_regions_streams"), "region")
    )


def cumulative_region_ratio(warehouse: Tables) -> DataFrame:
    """Compute running stream totals per melody and lyrics category, ordered by birth region name.

    Links with a null birth region come first in the running total but have no output row.
    """
    category_cols = ["category_kind", "category"]
    unpivot_cols = [
        col("melody_cat").alias("melody"),
        col("lyrics_cat").alias("lyrics"),
    ]
    other_streams = peer_total("regional_streams", category_cols) - col(
        "regional_streams"
    )
    ratio = coalesce(rounded_percentage("cumulative_streams", "others"), lit(0.0))
    return (
        _streams_by_birth_region(warehouse)
        .unpivot(["region", "streams"], unpivot_cols, *category_cols)
        .groupBy(*category_cols, "region")
        .agg(F.sum("streams").alias("regional_streams"))
        .withColumn(
            "cumulative_streams",
            running_total("regional_streams", category_cols, "region"),
        )
        .withColumn("others", other_streams)
        .where(isnotnull("region"))
        .withColumn("ratio_percentage", ratio)
        .drop("others")
    )


def _streams_by_birth_region(warehouse: Tables) -> DataFrame:
    """Sum streams per primary artist and category, then left join birth region and category labels."""
    artist_totals = (
        get_primary_songs(warehouse)
        .groupBy("artist_id", "category_id")
        .agg(coalesce(F.sum("stream_1month"), lit(0)).alias("streams"))
    )
    birth_regions = get_artist_places(warehouse, "birth", "region")
    return with_category(lookup(artist_totals, birth_regions, "artist_id"), warehouse)
