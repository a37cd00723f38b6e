"""Utilities for iterative models that are fitted in repeated passes over a table."""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from tunemart.operators.rows import top_rows

# Partial sums from up to this many tasks are collected directly; more are first merged in a shuffle.
MAX_UNMERGED_TASKS = 64

_BLOCKS_PER_TASK = 32


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def apply_to_blocks(
    rows: DataFrame,
    block: Column,
    n_blocks: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each block of rows. Blocks must be bounded in size and numbered from 0.

    Blocks cost far more to compute than to shuffle, so they are explicitly partitioned across all
    cores. Adaptive query execution would otherwise coalesce them into a few tasks.
    """

    def compute_block(table: pa.Table) -> pa.Table:
        return func(table.drop_columns("_block"))

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_blocks, n_cores), n_blocks // _BLOCKS_PER_TASK)
    partitioned = rows.withColumn("_block", block.cast("int")).repartitionById(
        n_tasks, "_block"
    )
    return partitioned.groupBy("_block").applyInArrow(compute_block, schema)


class ArrowBatchCache:
    """Context manager that caches a DataFrame. Lineage is kept, so lost partitions are recomputed.

    The cache holds serialized Arrow batches, so rows are converted once rather than in every pass.
    """

    def __init__(self, df: DataFrame) -> None:
        self.table = df

    def __enter__(self) -> Self:
        self._frozen = self.table.mapInArrow(
            _serialize_batches, "batch binary"
        ).persist()
        self._has_many_tasks = self._frozen.rdd.getNumPartitions() > MAX_UNMERGED_TASKS
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._frozen.unpersist()

    def sum(
        self, summarize: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Apply ``summarize`` to each batch and sum the resulting arrays of the given ``shape``."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            values = sum(
                map(summarize, _deserialize_batches(batches)), np.zeros(shape)
            ).ravel()
            indices = np.flatnonzero(values)
            yield pa.record_batch({"slot": indices, "amount": values[indices]})

        partial_sums = self._frozen.mapInArrow(
            sum_partition, "slot bigint, amount double"
        )
        if self._has_many_tasks:
            partial_sums = partial_sums.groupBy("slot").agg(F.sum("amount"))
        indices, values = (
            column.to_numpy() for column in partial_sums.toArrow().columns
        )
        return np.bincount(indices, values, np.prod(shape)).reshape(shape)

    def draw(
        self,
        get_weights: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
        n: int,
        seed: int,
    ) -> pa.RecordBatch:
        """Draw several independent weighted samples of ``n`` rows each, without replacement.

        ``get_weights`` yields a batch's weights for each sample in turn. Randomness derives from
        each row's ``ticket``, a 64-bit hash, so partitioning and retries do not affect the result.
        Rows are returned sorted by sample index (``lottery``), then by ``position`` in the sample.
        """

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reservoirs: dict[int, pa.RecordBatch] = {}
            for batch in _deserialize_batches(batches):
                hashes = batch["ticket"].to_numpy().view(np.uint64)
                for sample_id, weights in enumerate(get_weights(batch)):
                    priority = weights / -np.log(
                        _hash_to_uniform(hashes, seed, sample_id)
                    )
                    top_indices = np.argpartition(-priority, min(n, len(batch)) - 1)[:n]
                    rows = batch.take(top_indices).append_column(
                        "priority", pa.array(priority[top_indices])
                    )
                    rows = pa.concat_batches(
                        [reservoirs.get(sample_id, rows[:0]), rows]
                    )
                    reservoirs[sample_id] = rows.take(
                        np.argsort(rows["priority"].to_numpy())[-n:]
                    )
            for sample_id, rows in reservoirs.items():
                yield rows.append_column(
                    "lottery", pa.array(np.full(len(rows), sample_id))
                )

        schema = self.table.selectExpr("*", "0D AS priority", "0L AS lottery").schema
        candidates = self._frozen.mapInArrow(sample_partition, schema).where(
            "priority > 0"
        )
        samples = top_rows(candidates, [desc("priority")], n, per=["lottery"]).toArrow()
        samples = samples.sort_by([("lottery", "ascending"), ("position", "ascending")])
        return pa.record_batch(
            [column.combine_chunks() for column in samples], samples.schema
        )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(frozen: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in frozen:
        for value in batch["batch"]:
            yield from pa.ipc.open_stream(value.as_buffer())


def _hash_to_uniform(hashes: np.ndarray, seed: int, sample_id: int) -> np.ndarray:
    """Map hashes to uniform values in (0, 1), independently for each ``sample_id``."""
    for factor in np.random.SeedSequence([seed, sample_id]).generate_state(
        2, np.uint64
    ):
        hashes = (hashes ^ hashes >> 32) * (factor | 1)
    return ((hashes >> 12) + 0.5) / 2**52


register_pickle_by_value(__name__)
