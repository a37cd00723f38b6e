"""Physical plan checks for large, skewed tables: skew joins, pushdown and partitioning."""

import re

import pytest
from pyspark.sql.functions import col, count, lit, when

from tests.tables import settings
from tunemart.cli import QUERIES
from tunemart.operators import cells
from tunemart.plans.cube.allocation import allocate_song_streams
from tunemart.plans.cube.bridge import artist_bridge_cube
from tunemart.plans.reports.trends import primary_artist_trend_stats, trend_flags
from tunemart.schemas import TABLES, conform_to_schema

# Makes a few thousand rows behave like tables that are too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Build tables where one artist, song or track key accounts for a third of the rows."""
    n = col("n")

    def skewed_key(remainder, default_key):
        return when(n % 3 == remainder, 0).otherwise(default_key)

    columns_by_table = {
        "song_fact": {
            "song_id": n,
            "date_id": 20200100 + n % 28,
            "stream_1month": n * 7919 % 1000,
        },
        "song_artist": {
            "song_id": skewed_key(0, n),
            "artist_id": skewed_key(1, n),
            "artist_role": lit("Primary"),
        },
        "dim_artist": {"artist_id": n},
        "raw_tracks": {"ordinal": n, "id": skewed_key(0, n)},
        "curation_rules": {"kind": lit("drop_row"), "subject": n * 100},
    }
    range_df = spark.range(30_000, numPartitions=8).toDF("n")
    return {
        name: conform_to_schema(range_df.withColumns(columns), TABLES[name])
        for name, columns in columns_by_table.items()
    }


@pytest.mark.parametrize(
    ("build", "hot_keys"),
    [
        (trend_flags, {"artist_id", "song_id"}),
        (primary_artist_trend_stats, {"artist_id", "song_id"}),
        (allocate_song_streams, {"artist_id", "song_id"}),
        (artist_bridge_cube, {"artist_id", "song_id"}),
    ],
)
def test_hot_keys_use_skew_joins(spark, skewed, plan_of, build, hot_keys):
    with settings(spark, LARGE_TABLE_CONF):
        skew_joins = re.findall(r"Join\(skew=true\).*", plan_of(build(skewed)))
    assert {
        key for key in hot_keys if any(key in join for join in skew_joins)
    } == hot_keys


@pytest.mark.parametrize(
    "name",
    [
        "primary_artist_trend_stats",
    ],
)
def test_plan_avoids_cross_joins_windows_and_python_udfs(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search(r"CartesianProduct|NestedLoopJoin|\bWindow\b|EvalPython", plan)


def test_report_scans_push_down_filters_and_prune_columns(spark, awkward_dir, plan_of):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(QUERIES["monthly_streams_by_place"](spark, awkward_dir))
    assert "EqualTo(artist_role,Primary)" in plan
    assert (
        "ReadSchema: struct<song_id:bigint,date_id:bigint,stream_1month:bigint>" in plan
    )


def test_undated_song_filter_is_pushed_down(spark, awkward_dir, plan_of):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(QUERIES["artist_yearly_share"](spark, awkward_dir))
    scans = re.findall(r"FileScan.*song_fact.*", plan)
    assert scans and all("GreaterThan(date_id,0)" in scan for scan in scans)


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_sort_partition_count_scales_with_link_count(
    spark, plan_of, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(cells, "MAX_SORTED_ROWS", 100)
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    links = spark.range(50 * n_tasks).selectExpr(
        "id AS artist", "id % 2 AS a", "id % 3 AS b"
    )
    levels = cells.cube_levels(["a", "b"])
    plan = plan_of(
        cells.aggregate_distinct_per_cell(
            links, levels, [["artist"]], {"n": count("*")}
        )
    )
    assert re.search(
        rf"hashpartitioning\(artist#\w+, {n_tasks}\), REPARTITION_BY_NUM", plan
    )
