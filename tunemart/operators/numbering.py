"""Assign consecutive row numbers without sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tunemart.functions.columns import ColumnOrName
from tunemart.operators.joins import hint_hash_join, lookup
from tunemart.sources.scratch import materialize

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def number_rows(df: DataFrame, name: str, *order: str, start: int = 1) -> DataFrame:
    """Add a row number column ``name``, counting from ``start``. ``order`` must have no ties.

    Rows are range-sorted and materialized with their index within each partition. Offsets derived
    from the partition sizes then turn those indices into a global sequence. The result reads the
    materialized rows, so every consumer sees the same numbers without recomputing them.
    """
    indexed = materialize(
        df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = lit(list(accumulate(preceding_sizes, initial=start)))
    return indexed.withColumn(name, offsets[partition_id] + col(name) % 2**_ROW_BITS)


def number_rows_within_groups(
    df: DataFrame,
    group: str,
    order: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName],
) -> DataFrame:
    """Return ``group``, the given ``columns``, a 1-based ``position`` and ``group_size``.

    Unlike a window, the salted range sort spreads a large group across tasks, even if its rows tie.
    Ties are numbered in arbitrary order.
    """
    ordered = df.withColumn("_salt", spark_partition_id()).orderBy(
        group, *order, "_salt"
    )
    indexed = materialize(
        ordered.select(group, *columns, monotonically_increasing_id().alias("_at"))
    )
    partition_id = shiftright("_at", _ROW_BITS)
    return number_rows_from_runs(indexed, col(group), partition_id, col("_at")).drop(
        "_at"
    )


def number_rows_from_runs(
    materialized_df: DataFrame,
    group: Column,
    run_id: Column,
    local_index: Column,
    long_runs: bool = False,
) -> DataFrame:
    """Add a 1-based ``position`` and ``group_size`` to rows already indexed within sorted runs.

    Each ``group`` consists of runs ordered by ``run_id``, and ``local_index`` is consecutive within
    each run. Only run sizes are shuffled by group, never the rows. With ``long_runs``, there are
    few enough runs to materialize their offsets for a hash join, which avoids sorting the rows.
    """
    df = materialized_df.withColumns(
        {"_group": group, "_run": run_id, "position": local_index}
    )
    group_window = Window.partitionBy("_group")
    cumulative_size = F.sum("size").over(group_window.orderBy("_run"))
    offsets = (
        df.groupBy("_group", "_run")
        .agg(count("*").alias("size"), F.max("position").alias("last"))
        .select(
            "_group",
            "_run",
            (cumulative_size - col("last")).alias("_shift"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    if long_runs:
        offsets = hint_hash_join(materialize(offsets))
    with_offsets = lookup(df, offsets, ["_group", "_run"], match_nulls=True)
    numbered = with_offsets.withColumn("position", col("position") + col("_shift"))
    return numbered.drop("_group", "_run", "_shift")
