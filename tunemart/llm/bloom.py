"""A pair of Bloom filters for detecting hashes that may be duplicated in a table.

Both are blocked filters, storing all the bits of a hash in one 64-bit word. Inserting a hash sets
its bits in ``once``; bits that were already set there are set in ``twice``. The same rule merges
the filters of two batches in any order, so there are no false negatives under any partitioning.

The filters grow with the table and remain distributed across the cluster as segments. Only
``twice`` is needed afterwards, and because it is very sparse it is OR-folded to a size that can be
broadcast.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from tunemart.llm.arrays import to_list_array, mark_run_starts

_BITS_PER_HASH = 4
_SEGMENT_WORDS = 2**13
_MIN_FOLD_FACTOR = 16
# Memory cost of one filter word stored as a row of a broadcast hash table.
_TABLE_ROW_BYTES = 64


class _SparseFilters(NamedTuple):
    """Sparse representation of both filters; omitted words are zero."""

    word: np.ndarray
    once: np.ndarray
    twice: np.ndarray


def build_duplicate_filter(
    df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    n_hashes: int,
    max_bytes: int,
) -> np.ndarray:
    """Build a Bloom filter of at most ``max_bytes`` for hashes seen more than once in ``df``."""
    n_words = 2 ** n_hashes.bit_length()
    n_folded_words = 2 ** (
        max(min(n_words // _MIN_FOLD_FACTOR, max_bytes // 8), 1).bit_length() - 1
    )

    def build_batch_filters(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, bits = _locate_bits(hash_fn(batch), n_words)
        filters = _merge(_SparseFilters(words, bits, np.zeros_like(bits)))
        segments, lengths = np.unique(
            filters.word // _SEGMENT_WORDS, return_counts=True
        )
        columns = {
            name: to_list_array(values, lengths)
            for name, values in filters._asdict().items()
        }
        return pa.record_batch({"segment": segments, **columns})

    def merge_segment(partial_filters: pa.Table) -> pa.Table:
        columns = (
            pc.list_flatten(partial_filters[name]).to_numpy()
            for name in _SparseFilters._fields
        )
        words, _, twice = _merge(_SparseFilters(*columns))
        return pa.table({"word": words % n_folded_words, "twice": twice}).filter(
            twice != 0
        )

    schema = (
        "segment bigint, word array<bigint>, once array<bigint>, twice array<bigint>"
    )
    by_segment = df.mapInArrow(partial(map, build_batch_filters), schema).groupBy(
        "segment"
    )
    merged_df = by_segment.applyInArrow(merge_segment, "word bigint, twice bigint")
    words, bits = merged_df.groupBy("word").agg(bit_or("twice")).toArrow().columns
    folded_filter = np.zeros(n_folded_words, np.int64)
    folded_filter[words.to_numpy()] = bits.to_numpy()
    return folded_filter


def may_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes whose bits are all set in the filter."""
    words, bits = _locate_bits(hashes, len(bloom_filter))
    return bloom_filter[words] & bits == bits


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys_df`` and definite non-matches.

    To avoid shuffling ``df``, a single Bloom filter of the keys is broadcast as a table of words
    that fits in ``max_bytes``.
    """
    n_words = max(min(keys_df.count(), max_bytes // _TABLE_ROW_BYTES), 1)
    hash_expr = f"xxhash64({', '.join(keys_df.columns)})"
    word = expr(f"pmod({hash_expr} >> {6 * _BITS_PER_HASH}, {n_words})")
    bit_positions = (
        f"int(({hash_expr} >> {shift}) & 63)"
        for shift in range(0, 6 * _BITS_PER_HASH, 6)
    )
    bits = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    filter_df = keys_df.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
    joined_df = df.join(broadcast(filter_df), word == col("_word"), "left")
    is_candidate = col("_bits").bitwiseAND(bits).eqNullSafe(bits)
    candidates_df = joined_df.where(is_candidate)
    unmatched_df = joined_df.where(~is_candidate)
    return candidates_df.drop(*filter_df.columns), unmatched_df.drop(*filter_df.columns)


def _merge(filters: _SparseFilters) -> _SparseFilters:
    """Merge the entries for each word, with the same result as inserting them sequentially."""
    order = np.argsort(filters.word)
    words, once, twice = (column[order] for column in filters)
    is_first = mark_run_starts(words)
    prior_bits = np.where(is_first, 0, np.roll(once, 1))
    stride = 1
    while (same_word := words[stride:] == words[:-stride]).any():
        prior_bits[stride:] |= np.where(same_word, prior_bits[:-stride], 0)
        stride *= 2
    or_by_word = partial(np.bitwise_or.reduceat, indices=np.flatnonzero(is_first))
    return _SparseFilters(
        words[is_first], or_by_word(once), or_by_word(twice | once & prior_bits)
    )


def _locate_bits(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index (from its high bits) and bitmask (from its low bits)."""
    bits = np.zeros(len(hashes), np.uint64)
    for shift in range(0, 6 * _BITS_PER_HASH, 6):
        bits |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 6 * _BITS_PER_HASH) % n_words).astype(np.int64), bits.view(
        np.int64
    )
