"""OLAP queries over the warehouse tables in a catalog directory."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.plans.cube import (
    allocation,
    bridge,
    collaboration,
    estimates,
    growth,
    jobs,
    measures,
)
from tunemart.plans.cube.attributes import Exclude
from tunemart.plans.cube.finest import roll_up
from tunemart.plans.star import UNKNOWN_PLACE
from tunemart.plans.warehouse.yearly import store_by_year
from tunemart.schemas import AS_OF_YEAR, PRIMARY
from tunemart.sources.catalog import Catalog
from tunemart.sources.scratch import allocate_scratch_location

RECENT_YEARS = range(2020, AS_OF_YEAR + 1)


def cube_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all measures for every combination of year, categories and explicit flag."""
    return jobs.process_cube(spark, data_dir, allocate_scratch_location(spark))


def query_stored_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative and three-year totals and distinct artists from the stored base cuboid."""
    cuboid_location = allocate_scratch_location(spark)
    jobs.store_cube_cells(spark, data_dir, cuboid_location)
    return jobs.total_year_spans(
        spark, cuboid_location, allocate_scratch_location(spark)
    )


def slice_stored_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the base cuboid by topic and explicit flag, for recent songs with a known melody."""
    cells = jobs.store_cube_cells(spark, data_dir, allocate_scratch_location(spark))
    where = {"year": RECENT_YEARS, "melody_cat": Exclude(None)}
    return roll_up(cells, ["lyrics_cat", "explicit"], where)


def recent_years_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all measures by year and melody since 2020, pruning a year-partitioned copy."""
    partitioned_warehouse = Catalog(spark, allocate_scratch_location(spark))
    store_by_year(spark, data_dir, partitioned_warehouse.folder)
    return measures.cube_measures(
        partitioned_warehouse, ["year", "melody_cat"], {"year": RECENT_YEARS}
    )


def weekend_release_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all measures for labelled Friday-to-Sunday releases, by season-year and weekday."""
    weekend_filter = {"day_number": [5, 6, 7], "melody_cat": Exclude(None, "")}
    return measures.cube_measures(
        Catalog(spark, data_dir), ["season_year", "day_number"], weekend_filter
    )


def album_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate songs, streams, duration and distinct artists per album."""
    return measures.album_measures(Catalog(spark, data_dir))


def date_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up songs, streams and duration along the release date hierarchy."""
    return measures.date_hierarchy_rollup(Catalog(spark, data_dir))


def artist_bridge_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate song measures by role, gender and group status, counting a song once per cell."""
    return bridge.artist_bridge_cube(Catalog(spark, data_dir))


def artist_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate song measures by melody category, artist age band and current country."""
    segments = ("melody_cat", "age_band", "current_country")
    return bridge.artist_bridge_cube(Catalog(spark, data_dir), segments)


def slice_cube_by_member_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down summer and winter songs by release period, artist age and H3 cell.

    Only primary artists with a known current country are included.
    """
    where = {
        "artist_role": PRIMARY,
        "season": ["Summer", "Winter"],
        "current_country": Exclude(None, "", UNKNOWN_PLACE),
    }
    attributes = {name: name for name in ("season_year", "month_year", "age")}
    attributes |= {
        "weekday": "the_day",
        "current_cell": "current_h3",
        "birth_cell": "birth_h3",
    }
    return bridge.break_down_by_attributes(Catalog(spark, data_dir), attributes, where)


def geography_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up songs, artists and streams along the birth and current geography hierarchies."""
    return bridge.geography_hierarchy_rollup(Catalog(spark, data_dir))


def birth_to_current_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary artists, their songs and streams per pair of birth and current region."""
    return bridge.birth_to_current_region(Catalog(spark, data_dir))


def monthly_streams_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum streams by release month for each current country and region of the primary artists."""
    return bridge.monthly_streams_by_place(Catalog(spark, data_dir))


def monthly_streams_with_unnamed_places(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Sum monthly streams by place, including countries and regions with a null or empty name."""
    return bridge.monthly_streams_by_place(Catalog(spark, data_dir), keep_unnamed=True)


def allocate_song_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each song's streams to its artists."""
    return allocation.allocate_song_streams(Catalog(spark, data_dir))


def artist_yearly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's allocated streams per release year and share of the yearly total."""
    return allocation.artist_yearly_share(Catalog(spark, data_dir))


def top_artists_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists by allocated streams per melody category and age band."""
    return allocation.top_artists_by_segment(Catalog(spark, data_dir))


def category_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streams and year-over-year growth per melody category and release year."""
    return growth.category_yoy_growth(Catalog(spark, data_dir))


def seasonal_outperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return melody categories whose streams exceed the previous year's same-season mean."""
    return growth.seasonal_outperformers(Catalog(spark, data_dir))


def approx_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct artists by year and melody category, with subtotals."""
    return estimates.approx_distinct_artists(Catalog(spark, data_dir))


def estimate_from_song_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate songs and streams per category from a 30% sample, with a standard error."""
    return estimates.estimate_from_song_sample(Catalog(spark, data_dir))


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of artists connected directly or transitively through shared songs."""
    return collaboration.artist_collaboration_groups(Catalog(spark, data_dir))
