"""Segment and span helpers shared by the two passage deduplication methods.

Each window of a text is assigned an *anchor* that depends only on its content, so equal windows get
equal anchors regardless of position. Consecutive windows usually share an anchor and form one
*segment*. There are far fewer segments than windows, and only segments with the same anchor can
contain equal windows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    sort_array,
    struct,
)

from tunemart.llm.arrays import hash_all, lengths_to_offsets
from tunemart.llm.documents import (
    DOC_KEY,
    to_keyed_bytes,
    original_id,
    store,
    append_columns,
    join_results,
)

SEGMENT_COLUMNS = "start int, length int, anchor bigint, digest bigint"

# Segments that match on both of these independent 64-bit hashes are candidate duplicates.
CONTENT_KEY = ["anchor", "digest"]


class Anchors(NamedTuple):
    """The window indices at which the anchor changes, and the hash of each new anchor."""

    firsts: np.ndarray
    hashes: np.ndarray


def explode_segments(
    rows: pa.RecordBatch,
    symbols: np.ndarray,
    lengths: np.ndarray,
    anchors: Anchors,
    width: int,
    seed: int = 0,
) -> pa.RecordBatch:
    """Explode each row into one row per segment, and add ``SEGMENT_COLUMNS``.

    ``symbols`` holds the concatenated texts of all rows. Windows that cross a text boundary are
    excluded here.
    """
    offsets = lengths_to_offsets(lengths)
    starts = np.union1d(anchors.firsts, offsets[offsets < len(symbols)])
    row_ids = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(symbols))[1:] + width - 1, offsets[row_ids + 1]
    )
    has_window = ends - starts >= width
    starts = starts[has_window]
    ends = ends[has_window]
    row_ids = row_ids[has_window]
    contents = map(
        memoryview(symbols).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return append_columns(
        rows.take(row_ids),
        start=(starts - offsets[row_ids]).astype(np.int32),
        length=(ends - starts).astype(np.int32),
        anchor=anchors.hashes[
            np.searchsorted(anchors.firsts, starts, "right") - 1
        ].view(np.int64),
        digest=hash_all(contents, seed).view(np.int64),
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans that match on all other columns."""
    group_cols = spans.drop("start", "end").columns
    window = Window.partitionBy(*group_cols).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    longest = spans.groupBy(*group_cols, "start").agg(F.max("end").alias("end"))
    flagged = longest.withColumn("follows_gap", col("start") > prev_max_end)
    runs = flagged.withColumn("run", count_if("follows_gap").over(window)).groupBy(
        *group_cols, "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``data`` and the merged, sorted ``spans`` for every row.

    The input spans must have ``DOC_KEY``, ``start`` and ``end`` columns.
    """
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    joined = join_results(
        to_keyed_bytes(docs),
        store(merge_spans(spans).groupBy(*DOC_KEY).agg(sorted_spans)),
    )
    spans_or_empty = coalesce("spans", array()).alias("spans")
    return joined.select(original_id().alias("doc_id"), "data", spans_or_empty)


def get_gap_slices(spans: list[dict[str, int]]) -> list[slice]:
    """Return the slices of a text before, between and after its sorted spans."""
    starts = [span["start"] for span in spans]
    ends = [span["end"] for span in spans]
    return list(map(slice, [0, *ends], [*starts, None]))
