"""Remove long repeated byte strings by merging Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would shuffle every byte on each refinement pass, so the work is
partitioned first. Each window is anchored at its minimizer, the lowest-hashed substring of half its
length, and segments are partitioned by anchor (see :mod:`~tunemart.llm.stretches`). Identical
windows therefore always land in the same partition, and segments with a unique anchor are pruned
before their bytes are shuffled. Each task sorts small shards of its segments, merges their BWTs
and derives the repeats from the resulting intervals. Identical segments are deduplicated before
the merge: candidates are found by hash and then verified byte for byte.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, count, expr, lit, struct

from tunemart.llm.arrays import (
    reduce_windows,
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from tunemart.llm.burrows_wheeler import longest_repeat_lengths, transform
from tunemart.llm.documents import (
    DOC_KEY,
    as_bytes,
    schema_to_ddl,
    to_keyed_bytes,
    map_slices,
    store,
    append_columns,
    join_results,
)
from tunemart.llm.stretches import (
    CONTENT_KEY,
    SEGMENT_COLUMNS,
    Anchors,
    get_gap_slices,
    explode_segments,
    merge_spans,
    with_spans,
)
from tunemart.llm.suffix_arrays import END_SYMBOL
from tunemart.operators.joins import semi_join, lookup, union_all

# Bytes hashed and bytes merged per batch, sized so that the arrays fit in the CPU cache.
_SEGMENT_BYTES = 2**15
_MERGE_BATCH_BYTES = 2**15
_SHARDS_PER_MERGE = 4

# Divisor applied to the slack (window length minus anchor length) when splitting a skewed anchor.
_NARROWING_FACTOR = 16
# Source bytes for verifying duplicates are fetched in pages of this size, each page only once.
_PAGE_BYTES = 2**11
_PAGE_KEY = ["source", "page"]


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, max_stretches: int = 1000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_length`` bytes that also
    occurs at another position, in the same row or another; all occurrences are removed. Spans are
    maximal half-open ranges ``[start, end)`` and may split a multi-byte character. Null and empty
    texts have zero bytes. Duplicate rows count as repeats like any other text, regardless of ID.

    No task receives more than ``max_stretches`` distinct segments per anchor: anchors over the
    limit are repartitioned using longer anchors. The limit does not affect the result. If distinct
    segments have a hash collision, the search is retried with a new seed.
    """
    if min_length < 1 or max_stretches < 1:
        raise ValueError("The length and the limit must be positive.")
    texts = to_keyed_bytes(docs).withColumn("has_copy", lit(False))
    spans = _find_repeated_spans(texts, min_length, min_length // 2, max_stretches)
    schema = "doc_id bigint, spans array<struct<start: int, end: int>>, n_bytes bigint, kept binary"
    deduped = map_slices(with_spans(docs, spans), _remove_spans, schema)
    return deduped.select("doc_id", "n_bytes", "spans", "kept")


def _find_repeated_spans(
    texts: DataFrame, width: int, slack: int, max_stretches: int, seed: int = 0
) -> DataFrame:
    """Return ``DOC_KEY``, ``start`` and ``end`` of the repeated spans in ``texts``.

    ``texts`` has ``DOC_KEY``, ``data`` and ``has_copy``. Anchors are ``width - slack`` bytes long.
    """
    schema = f"{schema_to_ddl(texts.drop('data'))}, {SEGMENT_COLUMNS}"
    segments = store(
        map_slices(texts, partial(_find_segments, width, slack, seed), schema)
    )
    has_duplicate = ((count("*") > 1) | bool_or("has_copy")).alias("has_copy")
    repeated_anchors = segments.groupBy("anchor").agg(has_duplicate).where("has_copy")
    candidates = store(semi_join(segments, repeated_anchors, "anchor"))

    # Shuffle one representative per set of identical segments, so duplicates do not cause skew.
    first_location = F.min(struct(*DOC_KEY, "start", "length")).alias("place")
    has_length_mismatch = (F.min("length") < F.max("length")).alias("is_uneven")
    distinct_segments = store(
        candidates.groupBy(*CONTENT_KEY).agg(
            has_duplicate, first_location, has_length_mismatch
        )
    )
    is_skewed = (count("*") > max_stretches) & lit(slack > 0)
    anchor_skew = distinct_segments.groupBy("anchor").agg(is_skewed.alias("is_crowded"))
    representatives = lookup(
        distinct_segments.select(*CONTENT_KEY, "has_copy", "place.*"),
        anchor_skew,
        "anchor",
    )
    segment_bytes = store(
        _with_segment_bytes(
            union_all(
                [
                    representatives,
                    *_locate_copies_and_pages(candidates, distinct_segments),
                ]
            ),
            texts,
        )
    )
    if (
        distinct_segments.where("is_uneven").count()
        or _find_mismatched_copies(segment_bytes).count()
    ):
        return _find_repeated_spans(texts, width, slack, max_stretches, seed + 1)

    unskewed = segment_bytes.where("NOT is_crowded").select(
        *CONTENT_KEY, "has_copy", "data"
    )
    repeats = (
        unskewed.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_merge_segment_batches, width),
            "anchor bigint, digest bigint, low int, high int",
        )
    )
    skewed = (
        segment_bytes.where("is_crowded")
        .select(*unskewed.columns)
        .toDF(*DOC_KEY, "has_copy", "data")
    )
    if not skewed.isEmpty():
        skewed_repeats = _find_repeated_spans(
            skewed, width, slack // _NARROWING_FACTOR, max_stretches
        )
        repeats = repeats.union(skewed_repeats)
    occurrences = candidates.join(repeats, CONTENT_KEY)
    return occurrences.select(
        *DOC_KEY, expr("start + low AS start"), expr("start + high AS end")
    )


def _locate_copies_and_pages(
    candidates: DataFrame, distinct_segments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the byte ranges of all duplicates and of the source pages to verify them against.

    Consecutive segments overlap, so duplicates of the same source are first merged into spans. Each
    span is then split into fragments that each map to an ``offset`` in one ``page`` of ``source``.
    """
    source_exprs = (
        "struct(place.id, place.variant) AS source",
        "place.start - start AS shift",
    )
    duplicates = lookup(
        candidates,
        distinct_segments.select(*CONTENT_KEY, "place").hint("shuffle_hash"),
        CONTENT_KEY,
    )
    duplicates = duplicates.where(struct(*DOC_KEY, "start", "length") != col("place"))
    merged_spans = store(
        merge_spans(
            duplicates.selectExpr(
                *DOC_KEY, "start", "start + length AS end", *source_exprs
            )
        )
    )

    page_size = _PAGE_BYTES
    pages = expr(
        f"explode(sequence((start + shift) div {page_size}, (end + shift - 1) div {page_size}))"
    )
    start_expr = f"greatest(start, page * {page_size} - shift)"
    fragments = merged_spans.withColumn("page", pages).selectExpr(
        *(
            *DOC_KEY,
            *_PAGE_KEY,
            f"({start_expr} + shift) % {page_size} AS offset",
            f"{start_expr} AS start",
        ),
        f"least(end, (page + 1) * {page_size} - shift) - {start_expr} AS length",
    )
    page_range = f"page * {page_size} AS start", f"{page_size} AS length"
    return fragments, fragments.select(*_PAGE_KEY).distinct().selectExpr(
        "source.*", *_PAGE_KEY, *page_range
    )


def _find_mismatched_copies(segment_bytes: DataFrame) -> DataFrame:
    """Return the fragments whose bytes differ from their source page, indicating a hash collision."""
    pages = segment_bytes.where("page >= 0 AND offset IS NULL").selectExpr(
        *_PAGE_KEY, "data AS original"
    )
    fragments = lookup(
        segment_bytes.where("offset >= 0"), pages.hint("shuffle_hash"), _PAGE_KEY
    )
    return fragments.where("NOT data <=> substring(original, offset + 1, length(data))")


def _find_segments(
    width: int, slack: int, seed: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = as_bytes(batch["data"])
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    anchors = _find_minimizers(data, width, slack)
    return explode_segments(
        batch.drop_columns("data"), data, lengths, anchors, width, seed
    )


def _find_minimizers(data: np.ndarray, width: int, slack: int) -> Anchors:
    """Anchor each window at its minimizer, the leftmost substring with the lowest hash.

    Each new minimizer position starts a new anchor, so identical windows never share a segment.
    """
    position_mask = np.uint64(2 ** (_SEGMENT_BYTES + slack).bit_length() - 1)
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for start in range(0, len(data) - width + 1, _SEGMENT_BYTES):
        chunk = data[start : start + _SEGMENT_BYTES + width - 1]
        hashes = hash_windows(chunk.astype(np.uint64), width - slack)
        sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        window_minima = reduce_windows(sort_keys, slack + 1, np.minimum)
        run_starts = np.flatnonzero(mark_run_starts(window_minima))
        positions = (window_minima[run_starts] & position_mask).astype(np.int64)
        chunk_results.append((run_starts + start, positions + start, hashes[positions]))
    run_starts, positions, hashes = map(np.concatenate, zip(*chunk_results))
    is_new = mark_run_starts(positions)
    return Anchors(run_starts[is_new], hashes[is_new])


def _with_segment_bytes(stretches: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each segment's location with its bytes, in a ``data`` column.

    Duplicate rows of ``texts`` are processed once per task. They all land in the same task unless
    Spark splits their partition.
    """
    # Each task gets its own copy of this set.
    seen_keys: set[tuple[int, int]] = set()

    def extract_bytes(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = zip(*(batch[name].to_pylist() for name in DOC_KEY))
        unseen_rows = {key: row for row, key in enumerate(keys) if key not in seen_keys}
        seen_keys.update(unseen_rows)
        batch = batch.take(pa.array(unseen_rows.values(), pa.int64()))
        ranges = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        source_texts = as_bytes(batch["data"]).repeat(batch["wanted"].value_lengths())
        locations = zip(
            source_texts, ranges["start"].to_numpy(), ranges["length"].to_numpy()
        )
        data = pa.array(
            [text[start : start + length] for text, start, length in locations],
            pa.binary(),
        )
        return append_columns(ranges.drop_columns(["start", "length"]), data=data)

    segment_fields = stretches.drop(*DOC_KEY)
    ranges_by_doc = stretches.groupBy(*DOC_KEY).agg(
        collect_list(struct(*segment_fields.columns)).alias("wanted")
    )
    sources = join_results(texts.select(*DOC_KEY, "data"), ranges_by_doc, "drop")
    schema = f"{schema_to_ddl(segment_fields.drop('start', 'length'))}, data binary"
    return map_slices(sources, extract_bytes, schema)


class _Segment(NamedTuple):
    anchor: int
    digest: int
    has_copy: bool
    data: bytes


def _merge_segment_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeats in segments sorted by anchor, in batches that never split an anchor's group."""
    batch_columns = (
        [column.to_numpy(zero_copy_only=False) for column in batch] for batch in batches
    )
    segments = (
        segment for columns in batch_columns for segment in map(_Segment, *columns)
    )
    buffer, buffered_bytes = [], 0
    for _, anchor_group in groupby(segments, key=lambda segment: segment.anchor):
        for segment in dict.fromkeys(anchor_group):
            buffer.append(segment)
            buffered_bytes += len(segment.data)
        if buffered_bytes >= _MERGE_BATCH_BYTES:
            yield _find_repeats(buffer, width)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _find_repeats(buffer, width)


def _find_repeats(stretches: list[_Segment], width: int) -> pa.RecordBatch:
    """Return the runs of repeated windows in each segment as byte ranges ``[low, high)``.

    Each symbol encodes ``step`` bytes, so one refinement pass advances by that many. A segment is
    read as ``step`` interleaved strings, one per offset, so a suffix still starts at every byte.
    """
    step = max(size for size in range(1, math.isqrt(width) + 1) if width % size == 0)
    n_shards = min(_SHARDS_PER_MERGE, len(stretches))
    shards = [stretches[i::n_shards] for i in range(n_shards)]
    anchors, digests, duplicate_flags, texts = zip(
        *(segment for shard in shards for segment in shard)
    )

    # Each segment has one position per byte plus one; the last ``step`` terminate its strings.
    lengths = np.array([len(text) + 1 for text in texts])
    offsets = lengths_to_offsets(lengths)
    symbols = _assign_substring_ids(b"\0".join(texts) + bytes(step), step)
    symbols[concat_ranges(offsets[1:] - step, np.full(len(texts), step))] = END_SYMBOL

    shard_ends = offsets[np.cumsum([len(shard) for shard in shards])]
    transforms = [
        transform(shard, step) for shard in np.split(symbols, shard_ends[:-1])
    ]
    depth = width // step
    is_repeat = (
        longest_repeat_lengths(transforms, np.repeat(duplicate_flags, lengths), depth)
        == depth
    )

    starts, stops = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(offsets, starts, "right") - 1
    range_cols = {
        "low": starts - offsets[rows],
        "high": stops - 1 + width - offsets[rows],
    }
    key_cols = {"anchor": np.array(anchors)[rows], "digest": np.array(digests)[rows]}
    return pa.record_batch(
        key_cols
        | {name: values.astype(np.int32) for name, values in range_cols.items()}
    )


def _assign_substring_ids(data: bytes, length: int) -> np.ndarray:
    """Dictionary-encode the ``length``-byte substring at each offset, with IDs starting at 1."""
    windows = np.ascontiguousarray(
        sliding_window_view(np.frombuffer(data, np.uint8), length)
    )
    buffers = [None, pa.py_buffer(windows)]
    substrings = pa.Array.from_buffers(pa.binary(length), len(windows), buffers)
    return substrings.dictionary_encode().indices.to_numpy() + np.int64(1)


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = as_bytes(batch["data"])
    rows = zip(texts, batch["spans"].to_pylist())
    deduped_texts = [
        b"".join(text[gap] for gap in get_gap_slices(spans)) for text, spans in rows
    ]
    n_bytes = np.array([len(text) for text in texts])
    return append_columns(
        batch.drop_columns("data"), n_bytes=n_bytes, kept=pa.array(deduped_texts)
    )
