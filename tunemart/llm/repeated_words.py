"""Remove word passages that duplicate an earlier document, using recompression to find them.

Each window of words is anchored at a high-level symbol in its interior (see
:mod:`~tunemart.llm.recompression`), and Spark groups the segments of all documents by that anchor.
An anchor shared by several documents marks a candidate duplicate, and the surrounding words
determine its extent: identical segments are matched whole, the rest window by window. Symbols are
identified by hash, so every match is finally verified against its source, word by word.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    size,
    split,
    struct,
)

from tunemart.llm.arrays import (
    hash_windows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tunemart.llm.documents import (
    DOC_KEY,
    as_bytes,
    schema_to_ddl,
    to_keyed_bytes,
    map_slices,
    original_id,
    store,
    append_columns,
    join_results,
)
from tunemart.llm.recompression import find_interior_anchors
from tunemart.llm.stretches import (
    CONTENT_KEY,
    SEGMENT_COLUMNS,
    get_gap_slices,
    explode_segments,
    merge_spans,
    with_spans,
)
from tunemart.llm.words import hash_words
from tunemart.operators.joins import lookup

# Recompression makes many passes over a slice, so it is fastest when the slice fits in CPU cache.
_SLICE_BYTES = 2**18
# Source text is fetched in pages of this many words, each once however many repeats refer to it.
_PAGE_WORDS = 128


def remove_repeated_words(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the removed ``spans`` and the remaining ``text`` per row.

    Text is split on ASCII whitespace, and the remaining words are joined with a single space. A
    word is removed if it is part of ``min_words`` consecutive words that also occur in a row with a
    smaller id. Spans are maximal runs of words, from ``start`` (inclusive) to ``end`` (exclusive).
    Null and empty texts have no words. Rows with the same id, such as duplicate rows, are not
    deduplicated against each other.

    On a hash collision the search is retried with a new seed, so the result is exact.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")
    texts = to_keyed_bytes(docs)
    attempts = (_find_repeats(texts, min_words, seed) for seed in count())
    spans = next(filter(partial(_repeats_match_sources, texts), attempts)).select(
        *DOC_KEY, "start", "end"
    )
    schema = "doc_id bigint, spans array<struct<start: int, end: int>>, n_words bigint, text binary"
    deduplicated = map_slices(with_spans(docs, spans), _remove_spans, schema)
    return deduplicated.select("doc_id", "n_words", "spans", col("text").cast("string"))


def _find_repeats(texts: DataFrame, width: int, seed: int) -> DataFrame:
    """Return ``DOC_KEY``, ``start`` and ``end`` of spans that also occur in a ``source`` document.

    ``shift`` is the span's word position in the source minus its position in this document.
    """
    schema = f"id bigint, variant bigint, {SEGMENT_COLUMNS}"
    find_segments = partial(_find_segments, width, seed)
    segments = store(map_slices(texts, find_segments, schema, _SLICE_BYTES))
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("digest") < F.max("digest")).alias("varies")
    )
    candidates = store(
        lookup(segments, anchor_stats.where("n > 1").drop("n"), "anchor", "drop")
    )
    earliest = F.min(struct(*DOC_KEY, "start")).alias("first")
    is_duplicate = ~original_id().eqNullSafe(original_id("first."))
    candidates = store(
        lookup(candidates, candidates.groupBy(*CONTENT_KEY).agg(earliest), CONTENT_KEY)
    )

    # Only the earliest copy of a segment needs comparing with the anchor's other segments.
    windows = _hash_windows(
        texts, candidates.where(~is_duplicate & col("varies")), width, seed
    )
    repeated_digests = (
        windows.groupBy("digest").count().where("count > 1").drop("count")
    )
    windows = store(
        lookup(windows, repeated_digests, "digest", "drop").withColumn(
            "length", lit(width)
        )
    )
    windows = lookup(windows, windows.groupBy(*CONTENT_KEY).agg(earliest), CONTENT_KEY)

    repeats = candidates.drop("varies").unionByName(windows).where(is_duplicate)
    source_exprs = (
        "struct(first.id, first.variant) AS source",
        "first.start - start AS shift",
    )
    return store(
        merge_spans(
            repeats.selectExpr(
                *DOC_KEY, "start", "start + length AS end", *source_exprs
            )
        )
    )


def _repeats_match_sources(texts: DataFrame, repeats: DataFrame) -> bool:
    """Return whether every repeat matches its source word for word."""

    def extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        words = [text.split() for text in as_bytes(batch["data"])]
        row_ids = lengths_to_segment_ids(
            batch["wanted"].value_lengths().to_numpy()
        ).tolist()
        ranges = zip(row_ids, spans["start"].to_pylist(), spans["end"].to_pylist())
        passages = pa.array(
            [b" ".join(words[row][start:end]) for row, start, end in ranges],
            pa.binary(),
        )
        return append_columns(spans.drop_columns(["start", "end"]), words=passages)

    page_key = ["source", "page"]
    page_size = _PAGE_WORDS
    pages = expr(
        f"explode(sequence((start + shift) div {page_size}, (end + shift - 1) div {page_size}))"
    )
    paged_repeats = repeats.withColumn("page", pages).selectExpr(
        *(
            *DOC_KEY,
            *page_key,
            f"greatest(start + shift - page * {page_size}, 0) AS offset",
        ),
        f"greatest(start, page * {page_size} - shift) AS start",
        f"least(end, (page + 1) * {page_size} - shift) AS end",
    )
    source_pages = paged_repeats.select(*page_key).distinct()
    all_spans = paged_repeats.union(
        source_pages.selectExpr(
            "source.*",
            *page_key,
            "NULL",
            f"page * {page_size}",
            f"(page + 1) * {page_size}",
        )
    )
    span_list = collect_list(struct(*all_spans.drop(*DOC_KEY).columns)).alias("wanted")
    texts_with_spans = join_results(
        texts, all_spans.groupBy(*DOC_KEY).agg(span_list), "drop"
    )
    schema = f"{schema_to_ddl(all_spans.select(*page_key, 'offset'))}, words binary"
    extracted = store(
        map_slices(texts_with_spans, extract_passages, schema, _SLICE_BYTES).distinct()
    )

    sources = extracted.where("offset IS NULL").selectExpr(
        *page_key, "words AS original"
    )
    repeat_words, source_words = (
        split(col(name).cast("string"), " ") for name in ("words", "original")
    )
    is_match = repeat_words.eqNullSafe(
        F.slice(source_words, col("offset") + 1, size(repeat_words))
    )
    return (
        not lookup(extracted.where("offset >= 0"), sources, page_key)
        .where(~is_match)
        .count()
    )


def _find_segments(width: int, seed: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    word_hashes, counts = hash_words(as_bytes(batch["data"]), seed)
    return explode_segments(
        batch.select(DOC_KEY),
        word_hashes,
        counts,
        find_interior_anchors(word_hashes, width),
        width,
    )


def _hash_windows(
    texts: DataFrame, segments: DataFrame, width: int, seed: int
) -> DataFrame:
    """Return ``DOC_KEY``, ``start`` and ``CONTENT_KEY`` for every window of the given segments."""

    def hash_segment_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_hashes, counts = hash_words(as_bytes(batch["data"]), seed)
        starts, lengths, anchors = (
            field.to_numpy() for field in batch["wanted"].flatten().flatten()
        )
        n_windows = lengths - width + 1
        row_ids = lengths_to_segment_ids(
            batch["wanted"].value_lengths().to_numpy()
        ).repeat(n_windows)
        positions = concat_ranges(starts, n_windows)
        return append_columns(
            batch.select(DOC_KEY).take(row_ids),
            start=positions.astype(np.int32),
            anchor=anchors.repeat(n_windows),
            digest=hash_windows(word_hashes, width)[
                lengths_to_offsets(counts)[row_ids] + positions
            ].view(np.int64),
        )

    segment_set = collect_set(struct("start", "length", "anchor")).alias("wanted")
    texts_with_segments = join_results(
        texts, segments.groupBy(*DOC_KEY).agg(segment_set), "drop"
    )
    schema = "id bigint, variant bigint, start int, anchor bigint, digest bigint"
    return store(
        map_slices(texts_with_segments, hash_segment_windows, schema, _SLICE_BYTES)
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    counts, texts = [], []
    for text, spans in zip(as_bytes(batch["data"]), batch["spans"].to_pylist()):
        words = text.split()
        counts.append(len(words))
        texts.append(
            b" ".join(
                filter(None, (b" ".join(words[gap]) for gap in get_gap_slices(spans)))
            )
        )
    return append_columns(
        batch.drop_columns("data"), n_words=np.array(counts), text=pa.array(texts)
    )
