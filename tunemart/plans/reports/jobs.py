"""Refresh the report tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunemart.plans.reports import artists, regions, trends
from tunemart.plans.star import with_materialized_primary_songs
from tunemart.session import run_concurrently
from tunemart.sources.catalog import Catalog
from tunemart.sources.scratch import scratch_scope
from tunemart.sources.store import write_table_once, is_written_by_run

FLAGS_REPORT = "trend_flags"
WAREHOUSE_REPORTS = (
    "songs_per_artist_year",
    "summer_winter_score",
    "regional_stream_ratio",
    FLAGS_REPORT,
)
FLAG_REPORTS = ("artist_trend_stats", "release_timing", "explicit_topic_trends")
REPORTS = WAREHOUSE_REPORTS + FLAG_REPORTS


@scratch_scope()
def refresh_reports(
    spark: SparkSession,
    warehouse: str,
    output: str,
    run_id: str,
    reports: Sequence[str] = REPORTS,
) -> dict[str, DataFrame]:
    """Write the selected reports (all by default) as tables in the ``output`` folder.

    The trend flags are written before any report that depends on them. Retrying with the same
    ``run_id`` skips completed reports; a new ``run_id`` overwrites them all.
    """
    if unknown := set(reports) - set(REPORTS):
        raise ValueError(
            f"Unknown reports {sorted(unknown)}; choose from {list(REPORTS)}."
        )
    source, target = Catalog(spark, warehouse), Catalog(spark, output)
    required = (
        {*reports, FLAGS_REPORT} if set(reports) & set(FLAG_REPORTS) else set(reports)
    )
    pending = [
        name
        for name in required.intersection(WAREHOUSE_REPORTS)
        if not is_written_by_run(spark, target.location(name), run_id)
    ]
    if len(pending) > 1:
        source = with_materialized_primary_songs(source)
    builders = {
        "songs_per_artist_year": lambda: artists.songs_per_artist_year(source),
        "summer_winter_score": lambda: regions.summer_winter_score(source),
        "regional_stream_ratio": lambda: regions.regional_stream_ratio(source),
        FLAGS_REPORT: lambda: trends.trend_flags(source),
        "artist_trend_stats": lambda: trends.artist_trend_stats(
            source, target[FLAGS_REPORT]
        ),
        "release_timing": lambda: trends.release_timing(target[FLAGS_REPORT]),
        "explicit_topic_trends": lambda: trends.explicit_topic_trends(
            source, target[FLAGS_REPORT]
        ),
    }

    def write_report(name: str) -> tuple[str, DataFrame]:
        return name, write_table_once(
            spark, target.location(name), run_id, builders[name]
        )

    report_tables: dict[str, DataFrame] = {}
    for batch in (WAREHOUSE_REPORTS, FLAG_REPORTS):
        tasks = (partial(write_report, name) for name in batch if name in required)
        report_tables.update(run_concurrently(spark, *tasks))
    return report_tables
