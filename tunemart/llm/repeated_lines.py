"""Remove boilerplate lines shared by many documents, such as menus and signatures.

A first pass builds two Bloom filters over the line hashes: one for lines seen at least once and one
for lines seen at least twice. Only lines that match the second filter are shuffled and counted
exactly by their text. A document is shuffled only if it may contain a line to drop.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tunemart.llm.arrays import hash_all, lengths_to_offsets, lengths_to_segment_ids
from tunemart.llm.bloom import (
    may_contain,
    build_duplicate_filter,
    split_by_bloom_filter,
)
from tunemart.llm.documents import (
    DOC_KEY,
    as_bytes,
    key_columns,
    to_keyed_bytes,
    map_slices,
    slice_rows_by_bytes,
    store,
    text_bytes,
    text_or_empty,
    append_columns,
    join_results,
)
from tunemart.operators.joins import lookup, union_all


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 1,
    keep_first: bool = True,
    max_filter_bytes: int = 2**25,
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, ``n_lines`` and ``dropped`` (0-based line numbers).

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. A line of at least ``min_length`` code points that occurs under at least
    ``min_documents`` distinct IDs is dropped everywhere, except that ``keep_first`` retains its
    first occurrence in the document with the smallest ID. A null or empty text is one empty line.
    Rows with the same ID, including null, count as one document, and duplicate rows get identical
    results.

    The Bloom filters are sized by line count, and the broadcast filter is folded to at most
    ``max_filter_bytes``, which also caps the filter of documents with dropped lines. A more
    saturated filter yields more false positives but does not change the result.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is in at least two documents.")
    lines = split(text_or_empty(), "\n")
    n_lines = docs.agg(F.sum(size(lines))).first()[0] or 0
    duplicate_filter = build_duplicate_filter(
        docs.select(text_bytes()), _hash_lines, n_lines, max_filter_bytes
    )

    candidates = _find_candidate_lines(
        docs, docs.sparkSession.sparkContext.broadcast(duplicate_filter)
    )
    candidates = store(candidates.where(length("line") >= min_length))
    lines_to_drop = store(_find_lines_to_drop(candidates, min_documents, keep_first))

    keyed_docs = docs.select("doc_id", *key_columns(), text_or_empty().alias("text"))
    candidate_docs, unchanged_docs = split_by_bloom_filter(
        keyed_docs, lines_to_drop.select(*DOC_KEY), max_filter_bytes
    )
    annotated_docs = union_all(
        [join_results(candidate_docs, lines_to_drop), unchanged_docs]
    ).select(
        "doc_id", lines.alias("lines"), coalesce("dropped", array()).alias("dropped")
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    text = array_join(transform(kept_indices, lambda i: col("lines")[i]), "\n")
    return annotated_docs.select(
        "doc_id",
        text.alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        "dropped",
    )


def _normalize_lines(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return a flat list of lowercased, trimmed lines and the line count of each text."""
    lines_per_text = [text.lower().split(b"\n") for text in as_bytes(texts)]
    return [line.strip() for lines in lines_per_text for line in lines], np.array(
        list(map(len, lines_per_text))
    )


def _hash_lines(batch: pa.RecordBatch) -> np.ndarray:
    texts = batch["data"]
    return np.concatenate(
        [
            hash_all(_normalize_lines(texts[rows])[0])
            for rows in slice_rows_by_bytes(texts)
        ]
    )


def _find_candidate_lines(docs: DataFrame, duplicate_filter: Broadcast) -> DataFrame:
    def filter_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines, line_counts = _normalize_lines(batch["data"])
        indices = np.flatnonzero(may_contain(duplicate_filter.value, hash_all(lines)))
        rows = lengths_to_segment_ids(line_counts)[indices]
        line_numbers = (indices - lengths_to_offsets(line_counts)[rows]).astype(
            np.int32
        )
        candidate_lines = pa.array([lines[i] for i in indices], pa.binary())
        return append_columns(
            batch.select(DOC_KEY).take(rows), number=line_numbers, line=candidate_lines
        )

    schema = "id bigint, variant bigint, number int, line binary"
    candidates = map_slices(to_keyed_bytes(docs), filter_lines, schema)
    return candidates.withColumn("line", col("line").cast("string"))


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return ``DOC_KEY`` and the sorted ``dropped`` line numbers for documents that have any."""
    location = struct(*DOC_KEY, "number")
    # Pre-aggregate by line and ID to spread very common lines across tasks and avoid skew.
    first_per_doc = candidates.groupBy("line", "id").agg(F.min(location).alias("first"))
    doc_counts = first_per_doc.groupBy("line").agg(
        F.min("first").alias("first"), count("*").alias("n")
    )
    duplicates = lookup(
        candidates, doc_counts.where(col("n") >= min_documents), "line", "drop"
    )
    if keep_first:
        duplicates = duplicates.where(location != col("first"))
    return duplicates.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("number")).alias("dropped")
    )
