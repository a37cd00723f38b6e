"""Tests for the DataFrame operators, checked against brute-force Python references."""

import math
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.compare import assert_rows
from tests.tables import settings
from tunemart.operators import cells, dispersion
from tunemart.operators.components import connected_components
from tunemart.operators.joins import attach_totals, anti_join, semi_join, lookup
from tunemart.operators.numbering import number_rows
from tunemart.operators.rows import sample_percent, split_rows
from tunemart.sources.scratch import materialize

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_joins_handle_unmatched_and_null_keys(make):
    df = make("key int", [(1,), (2,), (None,)])
    lookup_df = make("key int, label string", [(1, "one"), (None, "none")])
    assert_rows(lookup(df, lookup_df, "key"), [(1, "one"), (2, None), (None, None)])
    assert_rows(lookup(df, lookup_df, "key", "drop"), [(1, "one")])
    assert_rows(
        lookup(df, lookup_df, "key", "drop", match_nulls=True),
        [(1, "one"), (None, "none")],
    )
    assert_rows(semi_join(df, lookup_df, "key"), [(1,)])
    assert_rows(anti_join(df, lookup_df, "key"), [(2,), (None,)])
    with pytest.raises(PySparkException, match="No match for"):
        lookup(df, lookup_df, "key", "fail").collect()


def test_attach_totals_adds_aggregates_to_every_row(make):
    actual_df = attach_totals(
        make("n int", [(1,), (3,)]), {"total": F.sum("n"), "top": F.max("n")}
    )
    assert_rows(actual_df, [(1, 4, 3), (3, 4, 3)])


def test_split_rows_routes_by_first_matching_condition(make):
    conditions = {"large": col("n") > 5, "positive": col("n") > 0}
    split_dfs = split_rows(
        make("n int", [(9,), (1,), (0,), (None,)]), conditions, default="rest"
    )
    actual = {name: [row.n for row in df.collect()] for name, df in split_dfs.items()}
    assert actual == {"large": [9], "positive": [1], "rest": [0, None]}


def test_sample_depends_only_on_keys_and_seed(spark):
    def collect_sample(partitions, seed):
        return set(
            sample_percent(
                spark.range(5000).repartition(partitions), "id", 30, seed
            ).collect()
        )

    assert (
        collect_sample(1, seed=1)
        == collect_sample(7, seed=1)
        != collect_sample(7, seed=2)
    )
    assert abs(len(collect_sample(3, seed=0)) - 1500) < 4 * math.sqrt(0.21 * 5000)


def test_row_numbers_are_consecutive_across_partitions(spark, make):
    keys = Random(1).sample(range(-(2**40), 2**40), 500)
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(
            make("key bigint", [(key,) for key in keys]), "n", "key", start=11
        )
    assert len(numbered_df.inputFiles()) > 1
    assert_rows(numbered_df, [(key, n) for n, key in enumerate(sorted(keys), start=11)])
    assert number_rows(make("key bigint", []), "n", "key").isEmpty()


def test_materialized_results_are_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A made-up loss of the executor.")

    flaky_df = spark.range(300, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert_rows(materialize(flaky_df), [(key,) for key in range(300)])
    with settings(spark, NO_COALESCE_CONF):
        assert_rows(
            number_rows(flaky_df, "n", "id"), [(key, key + 1) for key in range(300)]
        )


@pytest.mark.parametrize(
    ("sample", "strict"), [(True, True), (False, True), (False, False)]
)
def test_stddev_bounds_are_exact_at_boundary_values(make, sample, strict):
    rng = Random(3)
    groups = [
        [100, 200, 300],
        [5, 5],
        [0, 1],
        [2 * 10**9 - 2, 2 * 10**9 - 1, 2 * 10**9],
        [-3, 3],
    ]
    groups += [rng.choices(range(6), k=rng.randint(2, 6)) for _ in range(200)]
    df = make(
        "g int, value bigint",
        [(g, value) for g, values in enumerate(groups) for value in values],
    )
    bounds_df = dispersion.with_stddev_bounds(
        df.groupBy("g").agg(*dispersion.moment_aggregates("value")), sample, strict
    )
    for row in bounds_df.collect():
        values = list(map(Fraction, groups[row.g]))
        variance = (statistics.variance if sample else statistics.pvariance)(values)
        assert row.sample_deviation == pytest.approx(statistics.stdev(groups[row.g]))
        for value in range(min(groups[row.g]) - 5, max(groups[row.g]) + 6):
            squared_deviation = (value - statistics.mean(values)) ** 2
            in_bounds = (
                squared_deviation <= variance
                if strict
                else squared_deviation < variance
            )
            assert (row.usual_low <= value <= row.usual_high) == in_bounds


def test_entities_are_deduplicated_per_cube_cell(make):
    rng = Random(4)
    rows = [
        (song, song * 10, *rng.choices([None, "x", "y"], k=3))
        for song in rng.choices(range(30), k=150)
    ]
    streams_by_cell = defaultdict(set)
    for _, streams, *values in rows:
        for grouping_id in range(8):
            cell = (
                None if grouping_id & bit else value
                for bit, value in zip((4, 2, 1), values, strict=True)
            )
            streams_by_cell[(grouping_id, *cell)].add(streams)
    totals_df = cells.aggregate_distinct_per_cell(
        make("song int, streams int, a string, b string, c string", rows),
        cells.cube_levels(["a", "b", "c"]),
        [("song", "streams")],
        {"songs": count("*"), "total": F.sum("streams")},
    )
    assert_rows(
        totals_df,
        [(*cell, len(counts), sum(counts)) for cell, counts in streams_by_cell.items()],
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark, make):
    rng = Random(8)
    nodes = rng.sample(range(-(10**6), 10**6), 700)
    chain = sorted(nodes[:400])
    star = nodes[400:600]
    ring = nodes[600:698]
    pair = nodes[698:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1], strict=True),
        pair,
        pair,
        (10**7, 10**7),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        labels = dict(
            connected_components(make("x bigint, y bigint", edges), "x", "y").collect()
        )
    assert sorted(Counter(labels.values()).values()) == [2, 98, 200, 400]
    for component in (chain, star, ring, pair):
        (label,) = {labels[node] for node in component}
        assert label in component
