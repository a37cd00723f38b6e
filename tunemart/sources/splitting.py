"""Split text files into records in parallel, even when records span lines and input splits.

Whether a comma, tag or newline is a record delimiter depends on all preceding text, which is why
Spark reads a multi-line file in a single task. That context reduces to a small parser state, such
as "inside a string, two brackets deep", so record boundaries can be found with a prefix scan:

1. Spark's text source splits the files. Each task stores its text in blocks, each with a summary
   of the state transition for every possible start state.
2. A file's summaries, a few bytes per block, are chained to resolve each block's start state.
3. Each task splits its blocks into records. Only the fragments at either end of a block are
   shuffled, to be concatenated with those of adjacent blocks.

A small file read entirely by one task is a single block with a known state, and is split right
away. Records are returned as text, for Spark's ``from_json``, ``from_xml`` or ``from_csv``.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)

from tunemart.operators.joins import hint_hash_join, lookup
from tunemart.operators.passes import register_pickle_by_value
from tunemart.operators.tallies import ConditionCounter
from tunemart.sources.boundaries import SKIPPED, RecordBoundaries
from tunemart.sources.positions import POSITION
from tunemart.sources.scratch import materialize

register_pickle_by_value(__name__)

_BLOCK_BYTES, _WHOLE_FILE_BYTES = 2**21, 2**24
_FRAGMENT_SCHEMA = "file string, block bigint, row bigint, kind int, data binary"
_BLOCK_STATE_SCHEMA = "file string, block bigint, state string, opened bigint, goes_on boolean, encoding string"


def split_records(
    spark: SparkSession, folder: str, boundaries: RecordBoundaries
) -> DataFrame:
    """Return each record's ``text``, ``kind`` and position in the source files.

    The records and their order are independent of file size and input splits.
    """
    chunks_df = spark.read.text(folder, lineSep=boundaries.separator).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        expr("_metadata.file_block_length = _metadata.file_size AS is_whole"),
        concat(lit(boundaries.separator), "value").cast("binary").alias("data"),
    )
    scanned_df = chunks_df.mapInArrow(
        partial(_scan_blocks, boundaries), f"{_FRAGMENT_SCHEMA}, summary string"
    )
    counter = ConditionCounter({"blocks": isnotnull("summary")})
    materialized_df = materialize(counter.watch(scanned_df), large_rows=True)
    records_df = materialized_df.where(isnull("summary")).drop("summary")
    if counter.result(materialized_df)["blocks"]:
        records_df = records_df.union(
            _extract_records(materialized_df.where(isnotnull("summary")), boundaries)
        )
    position = struct("file", "block", "row").alias(POSITION)
    return records_df.select(col("data").cast("string").alias("text"), "kind", position)


def validate_utf8_text() -> Column:
    """Return ``text``, raising on invalid UTF-8 that Spark's parsers would silently replace."""
    error_message = concat(
        col(POSITION)["file"], lit(" holds bytes that are not UTF-8.")
    )
    return when(is_valid_utf8("text"), col("text")).otherwise(
        raise_error(error_message)
    )


def add_header_and_footer(lines_df: DataFrame, header: str, footer: str) -> DataFrame:
    """Add a header and footer line to every partition, so each file is a complete document."""

    def wrap_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"value": [header]})
        yield from (
            pa.record_batch({"value": batch[0].cast(pa.string())}) for batch in batches
        )
        yield pa.record_batch({"value": [footer]})

    return lines_df.toDF("value").mapInArrow(wrap_partition, "value string")


def _extract_records(blocks_df: DataFrame, boundaries: RecordBoundaries) -> DataFrame:
    states_df = (
        blocks_df.select("file", "block", "summary")
        .groupBy("file")
        .applyInArrow(
            lambda summaries: _resolve_block_states(boundaries, summaries),
            _BLOCK_STATE_SCHEMA,
        )
    )
    join_keys = ["file", "block"]
    resolved_df = lookup(
        blocks_df.select(*join_keys, "data"),
        hint_hash_join(materialize(states_df)),
        join_keys,
    )

    def split_blocks(
        only_ends: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _cut(boundaries, batch[i : i + 1].to_pylist()[0], only_ends)

    fragments = sort_array(collect_list(struct("block", "row", "data"))).alias("parts")
    reassembled_df = (
        resolved_df.mapInArrow(
            partial(split_blocks, True), f"{_FRAGMENT_SCHEMA}, opened bigint"
        )
        .withColumn("data", col("data").cast("string"))
        .groupBy("file", "opened")
        .agg(fragments, F.max("kind").alias("kind"))
        .withColumn("text", concat_ws("", "parts.data"))
        .where(btrim("text", lit(boundaries.padding)) != "")
        .selectExpr("file", "parts[0].block", "parts[0].row", "kind", "binary(text)")
    )
    return resolved_df.mapInArrow(partial(split_blocks, False), _FRAGMENT_SCHEMA).union(
        reassembled_df
    )


def _scan_blocks(
    boundaries: RecordBoundaries, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group a task's text into blocks, numbered consecutively from their split's offset."""
    for (file, split, is_whole), group in groupby(
        _coalesce_chunks(batches), itemgetter(0)
    ):
        chunks = map(itemgetter(1), group)
        buffered = [next(chunks)[0 if split else len(boundaries.separator.encode()) :]]
        while is_whole and (chunk := next(chunks, None)):
            buffered.append(chunk)
            is_whole = sum(map(len, buffered)) <= _WHOLE_FILE_BYTES
        for block_id, data in enumerate(
            [b"".join(buffered)] if is_whole else chain(buffered, chunks), split
        ):
            summary = json.dumps(boundaries.summarize(data))
            columns = [[file], [block_id], [0], np.int32([SKIPPED]), [data], [summary]]
            block = pa.record_batch(
                columns, ["file", "block", "row", "kind", "data", "summary"]
            )
            if is_whole:
                (block_state,) = _resolve_block_states(
                    boundaries, pa.table(block)
                ).to_pylist()
                records = _cut(
                    boundaries, {**block_state, "data": data}, only_ends=False
                )
                yield records.append_column(
                    "summary", pa.nulls(len(records), pa.string())
                )
            else:
                yield block


def _coalesce_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, bytes]]:
    """Concatenate consecutive chunks of a split, up to roughly the block size."""
    for batch in filter(len, batches):
        files, splits, _, chunks = batch.columns
        block_ids = (
            np.cumsum(pc.binary_length(chunks).to_numpy(), dtype=np.int64)
            // _BLOCK_BYTES
        )
        is_boundary = pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)
        is_boundary = is_boundary | (np.diff(splits) != 0) | (np.diff(block_ids) != 0)
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        ):
            data = pc.binary_join(pa.ListArray.from_arrays([start, end], chunks), b"")
            yield [column[start].as_py() for column in batch.columns[:-1]], data[
                0
            ].as_py()


def _resolve_block_states(
    boundaries: RecordBoundaries, summaries: pa.Table
) -> pa.Table:
    """Return each block's start state and the block where its first record begins (``opened``)."""
    sorted_blocks = summaries.select(["file", "block", "summary"]).sort_by("block")
    parsed_summaries = list(map(json.loads, sorted_blocks["summary"].to_pylist()))
    try:
        block_states = list(boundaries.chain(parsed_summaries))
    except ValueError as error:
        raise ValueError(f"{sorted_blocks['file'][0]} {error}") from None
    states, has_boundary = zip(*block_states)
    last_boundary_block = np.maximum.accumulate(
        np.where(has_boundary, sorted_blocks["block"], -1)
    )
    columns = {
        "state": list(map(json.dumps, states)),
        "opened": pa.array([None, *last_boundary_block[:-1].tolist()], pa.int64()),
        "goes_on": np.arange(1, len(states) + 1) < len(states),
        "encoding": pa.array(
            [parsed_summaries[0].get("encoding")] * len(states), pa.string()
        ),
    }
    return pa.table(
        {"file": sorted_blocks["file"], "block": sorted_blocks["block"], **columns}
    )


def _cut(boundaries: RecordBoundaries, block: dict, only_ends: bool) -> pa.RecordBatch:
    """Return a block's complete records or, with ``only_ends``, its cross-block fragments."""
    data, start_block = block["data"], block["opened"]
    if block["encoding"]:
        data = data.decode(block["encoding"]).encode()
    boundary_offsets, kinds = boundaries.cut(data, json.loads(block["state"]))
    offsets = np.concatenate([[0], boundary_offsets, [len(data)]]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    fragments_and_delimiters = pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, buffers
    )

    is_partial = np.zeros(len(kinds), bool)
    is_partial[0] = start_block is not None
    is_partial[-1] |= block["goes_on"]
    trimmed_lengths = pc.binary_length(
        pc.ascii_ltrim(fragments_and_delimiters, boundaries.padding)
    ).to_numpy()
    is_record = (kinds != SKIPPED) & (is_partial | (trimmed_lengths[::2] > 0))
    indices = np.flatnonzero(is_record & (is_partial == only_ends))
    columns = {
        "file": pa.repeat(block["file"], len(indices)),
        "block": np.full(len(indices), block["block"]),
        "row": np.cumsum(is_record)[indices],
        "kind": kinds[indices].astype(np.int32),
        "data": fragments_and_delimiters.take(2 * indices).view(pa.binary()),
    }
    if only_ends:
        columns["opened"] = np.where(
            indices, block["block"], -1 if start_block is None else start_block
        )
    return pa.record_batch(columns)
