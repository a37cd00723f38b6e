"""Joins and unions that tolerate skewed keys.

No join here forces a broadcast: Spark broadcasts a side whose size is below its threshold, and
shuffles otherwise. Adaptive query execution (AQE) then splits a hot key across tasks, but only if
the join has its own shuffle on both sides. A plain equi-join next to an aggregation on the same
key reuses that aggregation's shuffle and is never split. Null-safe equality partitions by
different expressions, so these joins always use it, and filter out null keys beforehand where
they must not match.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    equal_null,
    isnotnull,
    lit,
    raise_error,
    struct,
    to_json,
)

from tunemart.functions.columns import all_of

JoinKeys = str | Sequence[str]

_MAX_BROADCAST_ROWS = 100_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    on_miss: Literal["null", "drop", "fail"] = "null",
    match_nulls: bool = False,
) -> DataFrame:
    """Add the non-key columns of ``lookup_df``, which must be unique per join key, to ``df``.

    ``on_miss`` controls whether an unmatched row gets nulls, is dropped or fails the job. With
    ``match_nulls``, null keys match each other.
    """
    if on_miss != "fail":
        return _join(
            df, lookup_df, on, {"null": "left", "drop": "inner"}[on_miss], match_nulls
        )
    joined = _join(
        df, lookup_df.withColumn("_found", lit(True)), on, "left", match_nulls
    )
    error_message = concat(lit("No match for "), to_json(struct(*_names(on))))
    return joined.where(coalesce("_found", raise_error(error_message))).drop("_found")


def hint_hash_join(materialized_df: DataFrame) -> DataFrame:
    """Hint a hash join on a narrow, materialized table, so that the probe side is never sorted.

    Tables up to ``_MAX_BROADCAST_ROWS`` are broadcast, which also avoids shuffling the probe side.
    """
    return materialized_df.hint(
        "broadcast"
        if materialized_df.count() <= _MAX_BROADCAST_ROWS
        else "shuffle_hash"
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, which should have few duplicates per key."""
    return _join(df, keys_df.select(*_names(on)), on, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Drop the rows whose key is in ``keys_df``, which should have few duplicates per key."""
    return _join(df, keys_df.select(*_names(on)), on, "left_anti")


def attach_totals(df: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    """Add global aggregates as columns on every row, without shuffling the rows."""
    return df.withColumns(
        {name: df.agg(total).scalar() for name, total in totals.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str, match_nulls: bool = False
) -> DataFrame:
    key_aliases = {name: f"_other_{name}" for name in _names(on)}
    if not match_nulls:
        right = right.where(all_of(isnotnull(name) for name in key_aliases))
    join_condition = all_of(
        equal_null(name, alias) for name, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _names(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
