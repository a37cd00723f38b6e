"""Approximate cube measures cheaply with sketches and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sqrt,
)

from tunemart.functions.dates import year_from_key
from tunemart.operators.cells import rolled_up
from tunemart.operators.rows import sample_percent
from tunemart.plans.star import with_category, with_song
from tunemart.sources.catalog import Tables

# A HyperLogLog sketch with 2**14 buckets has a standard error of about 0.8%.
_SKETCH_BITS = 14


def approx_distinct_artists(warehouse: Tables) -> DataFrame:
    """Estimate distinct artists by year and melody category, merging sketches for subtotals."""
    year = year_from_key("date_id").alias("year")
    sketches = (
        with_category(
            with_song(warehouse["song_artist"], warehouse, year, "category_id"),
            warehouse,
        )
        .groupBy("year", "melody_cat")
        .agg(
            count("*").alias("links"),
            hll_sketch_agg("artist_id", _SKETCH_BITS).alias("seen"),
        )
    )
    artist_count = hll_sketch_estimate(hll_union_agg("seen"))
    return (
        sketches.cube("year", "melody_cat")
        .agg(
            rolled_up(), F.sum("links").alias("n_links"), artist_count.alias("artists")
        )
        .select("rolled_up", "year", "melody_cat", "n_links", "artists")
    )


def estimate_from_song_sample(
    warehouse: Tables, percent: float = 30, seed: int = 0
) -> DataFrame:
    """Estimate songs and streams per category from a sample, with a standard error for streams."""
    fraction = percent / 100
    sample = sample_percent(warehouse["song_fact"], "song_id", percent, seed)
    variance = (1 - fraction) * F.sum(F.pow("stream_1month", 2))
    return (
        with_category(sample, warehouse)
        .groupBy("melody_cat", "lyrics_cat")
        .agg(
            (count("*") / fraction).alias("songs"),
            (F.sum("stream_1month") / fraction).alias("streams"),
            (sqrt(variance) / fraction).alias("streams_error"),
        )
    )
