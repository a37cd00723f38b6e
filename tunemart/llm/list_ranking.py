"""Distributed list ranking: prefix sums over linked lists partitioned across a cluster.

In the contraction phase, each task links its items into runs, and each run becomes one item of a
shorter list. Each item is then co-located with its successor or predecessor, chosen by hash, so
every round eliminates a third of the items regardless of the list's layout and the total work is
linear. In the expansion phase, each run's prefix sums are propagated to its members.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tunemart.llm.documents import rebatch, store
from tunemart.operators.joins import lookup

ITEMS_PER_TASK = 2**18


def rank_lists(
    items: DataFrame, weights: Sequence[str], task_items: int = ITEMS_PER_TASK
) -> DataFrame:
    """Return each ``id`` with the exclusive prefix sums of the ``weights`` columns along its list.

    All columns must be bigints. ``id`` must be unique, ``next`` is the successor's id or null, and
    the lists must be acyclic. Tasks link up to ``task_items`` consecutive rows at a time, so input
    with neighbouring items stored together needs fewer rounds.
    """
    levels = [_contract_runs(items.select("id", "next", *weights), weights, task_items)]
    while True:
        runs = (
            levels[-1].where(isnotnull("run")).select(col("head").alias("id"), "run.*")
        )
        n_runs, n_unfinished = runs.agg(count("*"), count("next")).first()
        if not n_unfinished:
            break
        repartitioned = _partition_by_link_hash(
            runs, math.ceil(n_runs / task_items), seed=len(levels)
        )
        levels.append(_contract_runs(repartitioned, weights, task_items))

    prefix_sums = levels.pop().select("id", *weights)
    while levels:
        run_offsets = prefix_sums.select(
            col("id").alias("head"), struct(*weights).alias("before")
        )
        sum_cols = ((col(name) + col("before")[name]).alias(name) for name in weights)
        prefix_sums = lookup(levels.pop(), run_offsets, "head").select("id", *sum_cols)
        prefix_sums = store(prefix_sums) if levels else prefix_sums
    return prefix_sums


def _partition_by_link_hash(
    items: DataFrame, n_partitions: int, seed: int
) -> DataFrame:
    """Repartition items by the lower of their incoming and outgoing link hashes."""
    id_hash, next_hash = (xxhash64(lit(seed), name) for name in ("id", "next"))
    link_hash = least(id_hash, when(isnotnull("next"), next_hash))
    return items.repartition(
        n_partitions, pmod(link_hash, lit(n_partitions))
    ).sortWithinPartitions(link_hash)


def _contract_runs(
    items: DataFrame, weights: Sequence[str], task_items: int
) -> DataFrame:
    """Return each item's run ``head`` and in-run prefix sums, with ``run`` set on the tail item."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_link_runs(batch, weights) for batch in rebatch(batches, task_items))

    weight_fields = ", ".join(f"{name} bigint" for name in weights)
    schema = f"id bigint, head bigint, {weight_fields}, run struct<next bigint, {weight_fields}>"
    return store(items.mapInArrow(contract_partition, schema))


def _link_runs(items: pa.RecordBatch, weights: Sequence[str]) -> pa.RecordBatch:
    """Find the runs within a batch by pointer jumping."""
    item_weights = np.stack([items[name].to_numpy() for name in weights])
    successors = pc.index_in(items["next"], items["id"]).fill_null(-1).to_numpy()
    linked = np.flatnonzero(successors >= 0)
    heads = np.arange(len(items))
    prefix_sums = np.zeros_like(item_weights)
    heads[successors[linked]], prefix_sums[:, successors[linked]] = (
        linked,
        item_weights[:, linked],
    )
    for _ in range(len(items).bit_length()):
        if (heads == heads[heads]).all():
            break
        prefix_sums = prefix_sums + prefix_sums[:, heads]
        heads = heads[heads]
    run = pa.StructArray.from_arrays(
        [items["next"], *(prefix_sums + item_weights)],
        ["next", *weights],
        mask=pa.array(successors >= 0),
    )
    columns = [items["id"], items["id"].take(heads), *prefix_sums, run]
    return pa.record_batch(columns, ["id", "head", *weights, "run"])
