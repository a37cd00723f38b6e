"""Profile raw track data. All rows are counted, including duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    left,
    lit,
    when,
)

from tunemart.functions.dates import month_name, valid_month
from tunemart.functions.numbers import finite
from tunemart.operators.joins import union_all
from tunemart.operators.profiling import duplicate_rows, flag_ratio
from tunemart.operators.rows import top_rows
from tunemart.plans.profiling.metrics import unpivot_metrics
from tunemart.schemas import AUDIO_FEATURES, TRACK_KEY

MEASURED_COLUMNS = (*AUDIO_FEATURES, "popularity", "streams_1month")
NUMERIC_COLUMNS = ("year", "month", "day", *MEASURED_COLUMNS)
RANKED_COLUMNS = ("id_album", "primary_artist", "language")


def profile_tracks(tracks: DataFrame, column_summary: DataFrame) -> DataFrame:
    """Compute the row count, missing-value metrics, explicit ratio and duplicate key counts.

    Columns with the most missing values are listed first. ``column_summary`` is the result of
    :func:`~tunemart.operators.profiling.table_summary` for ``tracks``.
    """
    missing_percent = 100 * col("n_missing") / col("n_rows")
    missing_metrics = {"missing_count": "n_missing", "missing_percent": missing_percent}
    explicit_metrics = {
        "explicit": "n_true",
        "not_explicit": "n_other",
        "explicit_ratio": "ratio",
    }
    keys_by_metric = {"duplicate_id_rows": ["id"], "duplicate_key_rows": TRACK_KEY}
    metric_dfs = [
        unpivot_metrics(
            column_summary.where(col("n_missing") > 0), missing_metrics, "column_name"
        ),
        unpivot_metrics(
            column_summary.where(col("column_name") == "id"), {"rows": "n_rows"}
        ),
        unpivot_metrics(flag_ratio(tracks, col("explicit") != 0), explicit_metrics),
        unpivot_metrics(
            duplicate_rows(tracks, keys_by_metric),
            {name: name for name in keys_by_metric},
        ),
    ]
    return union_all(metric_dfs).orderBy(
        col("item") == "all", desc("metric"), desc("value"), "item"
    )


def top_track_groups(tracks: DataFrame, n: int = 30) -> DataFrame:
    """Rank albums, artists and languages by total streams and by mean popularity."""
    partition_columns = ["group_column", "measure"]
    measures = (
        tracks.unpivot(
            ["streams_1month", "popularity"],
            list(RANKED_COLUMNS),
            "group_column",
            "group_value",
        )
        .where(isnotnull("group_value"))
        .groupBy("group_column", "group_value")
        .agg(*_performance_aggregates())
        .unpivot(["group_column", "group_value"], None, "measure", "value")
        .where(isnotnull("value"))
    )
    top_groups = top_rows(
        measures, [desc("value"), "group_value"], n, per=partition_columns
    )
    return top_groups.select(*partition_columns, "position", "group_value", "value")


def release_period_profile(tracks: DataFrame) -> DataFrame:
    """Compute total streams and mean popularity by release year, and by month across all years."""
    periods = ["year", valid_month(col("month")).alias("month")]
    period_number = col("period_number")
    month_abbr = left(month_name(period_number), lit(3))
    label = when(col("period") == "year", period_number.cast("string")).otherwise(
        month_abbr
    )
    return (
        tracks.unpivot(
            ["streams_1month", "popularity"], periods, "period", "period_number"
        )
        .where(period_number.isNotNull())
        .groupBy("period", "period_number", label.alias("label"))
        .agg(count("*").alias("n_tracks"), *_performance_aggregates())
    )


def _performance_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("streams_1month"), lit(0)).alias("total_streams"),
        avg(finite("popularity")).alias("mean_popularity"),
    ]
