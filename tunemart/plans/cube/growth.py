"""Year-over-year comparisons of melody categories.

With ``skip_gaps``, the previous year is the most recent earlier year with any releases.
Otherwise it is the previous calendar year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tunemart.functions.columns import alias_columns
from tunemart.functions.dates import month_from_key, year_from_key, season
from tunemart.functions.numbers import ratio_or_zero
from tunemart.operators.cells import peer_mean, with_previous_period
from tunemart.plans.star import with_category
from tunemart.sources.catalog import Tables
from tunemart.sources.scratch import materialize


def category_yoy_growth(warehouse: Tables, skip_gaps: bool = True) -> DataFrame:
    """Compute streams and year-over-year growth per melody category and release year.

    Undated songs are grouped under a null year, which sorts first. Growth is 0 if either year has
    no streams.
    """
    cells = _sum_streams_by_melody(warehouse, {"year": year_from_key("date_id")})
    cells = with_previous_period(
        cells, "year", ["melody_cat"], "streams", "previous_streams", skip_gaps
    )
    growth = when(col("streams") == 0, 0.0).otherwise(_growth_rate("previous_streams"))
    return cells.withColumn("growth", growth)


def seasonal_outperformers(warehouse: Tables, skip_gaps: bool = True) -> DataFrame:
    """Return melody categories whose streams exceed the previous year's mean for the same season.

    The mean is taken across categories. If there is no previous mean, any category with positive
    streams qualifies, with growth 0.
    """
    periods = {
        "year": year_from_key("date_id"),
        "season": season(month_from_key("date_id")),
    }
    cells = _sum_streams_by_melody(warehouse, periods)
    cells = cells.withColumn("season_mean", peer_mean("streams", list(periods)))
    exceeds_previous_mean = col("streams") > coalesce("previous_mean", lit(0.0))
    return (
        with_previous_period(
            cells, "year", ["season"], "season_mean", "previous_mean", skip_gaps
        )
        .where(isnotnull("season") & exceeds_previous_mean)
        .select(
            "year", "season", "melody_cat", "streams", "season_mean", "previous_mean"
        )
        .withColumn("growth", _growth_rate("previous_mean"))
    )


def _sum_streams_by_melody(warehouse: Tables, periods: dict[str, Column]) -> DataFrame:
    """Sum streams per melody category and period, materialized to avoid rescanning the songs."""
    per_category = (
        warehouse["song_fact"]
        .groupBy("category_id", *alias_columns(periods))
        .agg(F.sum("stream_1month").alias("streams"))
    )
    grouped = with_category(per_category, warehouse).groupBy("melody_cat", *periods)
    return materialize(grouped.agg(F.sum("streams").alias("streams")))


def _growth_rate(baseline_column: str) -> Column:
    return ratio_or_zero(col("streams") - col(baseline_column), baseline_column)
