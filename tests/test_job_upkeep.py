"""Tests for row counts collected during writes and scratch table cleanup at the end of a job."""

import math
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error
from tunemart.operators.tallies import ConditionCounter
from tunemart.session import run_concurrently
from tunemart.sources.scratch import (
    materialize,
    allocate_scratch_location,
    scratch_scope,
)
from tunemart.sources.store import write_table


def fail_first_task_attempts(df):
    """Return the same rows, but fail each task's first attempt after it emits its last row."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    return df.mapInArrow(fail_first_attempt, df.schema)


def list_scratch_tables(spark):
    return set(Path(urlparse(allocate_scratch_location(spark)).path).parent.iterdir())


def test_counter_avoids_rescan_and_counts_retried_tasks_once(spark, tmp_path):
    counter = ConditionCounter({"all": lit(True), "tens": col("id") % 10 == 0})
    write_table(
        counter.watch(fail_first_task_attempts(spark.range(50_000, numPartitions=2))),
        str(tmp_path),
    )
    fail_on_scan_df = spark.range(1).where(raise_error(lit("scanned")).isNull())
    assert counter.result(fail_on_scan_df) == {"all": 50_000, "tens": 5_000}


def test_counter_handles_unobserved_and_empty_dataframes(spark, tmp_path):
    counter = ConditionCounter({"all": lit(True)})
    assert counter.result(spark.range(3)) == {"all": 3}
    empty_df = spark.range(9).join(spark.range(9).where("id % 2 = 5").distinct(), "id")
    assert counter.result(write_table(counter.watch(empty_df), str(tmp_path))) == {
        "all": 0
    }


def test_scratch_scope_deletes_only_its_own_tables_on_failure(spark):
    outer_df = materialize(spark.range(2))
    outer_location = allocate_scratch_location(spark)
    tables_before = list_scratch_tables(spark)
    with pytest.raises(InterruptedError), scratch_scope():
        (inner_df,) = run_concurrently(
            spark, lambda: materialize(outer_df.union(outer_df))
        )
        retained_df = materialize(inner_df, outer_location)
        raise InterruptedError
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert (outer_df.count(), retained_df.count()) == (2, 4)
