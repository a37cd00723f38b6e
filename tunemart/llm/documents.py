"""Shared helpers for document keys, Arrow batch processing and materializing intermediate data."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from tunemart.llm.arrays import mark_run_starts
from tunemart.operators.joins import anti_join, semi_join, lookup
from tunemart.operators.rows import top_rows
from tunemart.sources.scratch import materialize

# Join key for attaching results to documents. `variant` is a hash of the text, so rows with the
# same id but different text get separate results. A null id is encoded as _MAX_ID with a
# non-negative hash, which distinguishes it from a real _MAX_ID and sorts it last.
DOC_KEY = ["id", "variant"]
_MAX_ID = 2**63 - 1

WHITESPACE = r"\x20\x09-\x0D"

# NumPy needs tens of bytes of memory per byte of text, so tasks process slices of about this size.
SLICE_BYTES = 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, aliased to ``data``."""
    return text_or_empty().cast("binary").alias("data")


def key_columns(text: Column | None = None) -> list[Column]:
    """Build the ``DOC_KEY`` columns from ``doc_id`` and the text column or a given expression."""
    text_hash = shiftrightunsigned(
        xxhash64(text_or_empty() if text is None else text), 1
    )
    variant = when(isnull("doc_id"), text_hash).otherwise(bitwise_not(text_hash))
    sortable_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    return [sortable_id.alias("id"), variant.alias("variant")]


def original_id(prefix: str = "") -> Column:
    """Recover the original ``doc_id`` from the optionally prefixed ``DOC_KEY`` columns."""
    return when(col(f"{prefix}variant") < 0, col(f"{prefix}id"))


def to_keyed_bytes(docs_df: DataFrame) -> DataFrame:
    """Return ``DOC_KEY`` and ``data`` for every row."""
    return docs_df.select(*key_columns(), text_bytes())


def join_results(
    texts_df: DataFrame,
    results_df: DataFrame,
    on_miss: Literal["null", "drop"] = "null",
) -> DataFrame:
    """Join ``results_df``, which has at most one small row per ``DOC_KEY``, to the texts.

    Results grow with the corpus, so they are never broadcast. Using them as the build side of a
    shuffle hash join streams the texts, whereas a sort-merge join would sort them and might spill.
    """
    return lookup(texts_df, results_df.hint("shuffle_hash"), DOC_KEY, on_miss)


def pack_row(docs_df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(docs_df["*"]).alias("row")


def select_kept_rows(packed_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Unpack one ``row`` per ``DOC_KEY`` flagged ``stays``, given one decision per input row.

    Only dropped or duplicate keys are joined to the rows. Ties within a key are broken by row hash.
    """
    counts_df = decisions_df.groupBy(*DOC_KEY, "stays").count()
    exceptions_df = store(counts_df.where("NOT stays OR count > 1"))
    kept_df = anti_join(packed_df, exceptions_df, DOC_KEY)
    duplicate_keys_df = exceptions_df.where("stays")
    if not duplicate_keys_df.isEmpty():
        # Spark also applies this limit before the shuffle, so heavy duplication causes no skew.
        deduped_df = top_rows(
            semi_join(packed_df, duplicate_keys_df, DOC_KEY),
            [xxhash64(to_json("row"))],
            1,
            DOC_KEY,
        )
        kept_df = kept_df.union(deduped_df.drop("position"))
    return kept_df.select("row.*")


def store(df: DataFrame, location: str = "") -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files, and read it back.

    Spark would otherwise keep those files until the next garbage collection, so disk usage would
    accumulate across successive steps over a corpus.
    """
    with freeing_shuffles(df.sparkSession):
        return materialize(df, location)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for queries created and executed within this context."""
    conf = spark.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to all rows, in slices of about ``slice_bytes`` bytes of ``data``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[rows])
                for rows in slice_rows_by_bytes(batch["data"], slice_bytes)
            )

    return df.mapInArrow(map_partition, schema)


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``n_rows``; only the last batch may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch[: n_rows - n_buffered])
            batch = batch[len(buffer[-1]) :]
            n_buffered = n_buffered + len(buffer[-1])
            if n_buffered == n_rows:
                yield pa.concat_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def schema_to_ddl(df: DataFrame) -> str:
    """Return the schema as a DDL string, for tasks that pass their input columns through."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def slice_rows_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``slice_bytes`` bytes each; a text is never split."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start_rows = np.flatnonzero(mark_run_starts(ends // slice_bytes)).tolist()
    return list(map(slice, start_rows, [*start_rows[1:], len(texts)]))


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return a binary column as Python ``bytes`` objects."""
    return texts.to_numpy(zero_copy_only=False)


def append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Append columns to a batch."""
    return pa.record_batch({**dict(zip(batch.column_names, batch.columns)), **columns})
