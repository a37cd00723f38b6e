"""Merge per-shard Burrows-Wheeler transforms (BWTs) by iteratively refining their interleave.

The interleave gives the order of the shards' BWT rows in the merged BWT. It starts as the
concatenation of the shards. Each pass buckets the rows by BWT symbol and applies the LF mapping to
reach the suffix one symbol longer, so after h passes the rows are sorted by their first h symbols
without directly comparing suffixes from different shards. Rows that shared a bucket in every pass
form an interval with a common prefix of h symbols.

See Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). For computing the
longest common prefix (LCP) and skipping resolved rows, see Egidi and Manzini, "Lightweight BWT and
LCP merging via the Gap algorithm" (2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tunemart.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    stable_sort,
    mark_singleton_runs,
)
from tunemart.llm.suffix_arrays import END_SYMBOL, build_suffix_array


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix of a shard, in sorted order."""

    symbols: np.ndarray
    positions: np.ndarray


def transform(shard: np.ndarray, step: int = 1) -> BurrowsWheelerTransform:
    """Compute the BWT of a shard in which a string's symbols are ``step`` positions apart."""
    positions = build_suffix_array(shard, step)
    return BurrowsWheelerTransform(shard[positions - step], positions)


def longest_repeat_lengths(
    shards: Sequence[BurrowsWheelerTransform], has_duplicate: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any other suffix, capped at ``limit``.

    The result and ``has_duplicate`` are indexed by position in the concatenated shards. A suffix
    flagged in ``has_duplicate`` represents two or more identical suffixes.
    """
    offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    positions = np.concatenate(
        [shard.positions + offset for shard, offset in zip(shards, offsets)]
    )
    lf_map = np.concatenate(
        [_lf_mapping(shard) + offset for shard, offset in zip(shards, offsets)]
    )
    is_unique = ~has_duplicate[positions]

    lcp = np.zeros(len(symbols), np.int32)
    interleave = np.arange(len(symbols))
    intervals = np.zeros(len(symbols), np.int32)
    for length in range(1, limit + 1):
        sorted_symbols, order = _radix_sort(symbols[interleave])
        extendable = slice(np.searchsorted(sorted_symbols, END_SYMBOL, "right"), None)
        sorted_symbols = sorted_symbols[extendable]
        order = order[extendable]
        interleave = lf_map[interleave[order]]
        is_start = mark_run_starts(sorted_symbols) | mark_run_starts(intervals[order])
        # Skip suffixes in singleton intervals: they and all their left extensions are resolved.
        repeated = np.flatnonzero(
            ~(mark_singleton_runs(is_start) & is_unique[interleave])
        )
        interleave = interleave[repeated]
        intervals = np.cumsum(is_start[repeated], dtype=np.int32)
        lcp[interleave] = length

    lcp_by_position = np.empty_like(lcp)
    lcp_by_position[positions] = lcp
    return lcp_by_position


def _radix_sort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort like :func:`stable_sort`, using NumPy's linear-time radix sort for 16-bit symbols."""
    if symbols.max(initial=0) >= 2**16:
        return stable_sort(symbols)
    symbols_u16 = symbols.astype(np.uint16)
    order = np.argsort(symbols_u16, kind="stable")
    return symbols_u16[order], order


def _lf_mapping(shard: BurrowsWheelerTransform) -> np.ndarray:
    """Map each row to the row of the suffix one symbol longer, using only the BWT symbols."""
    lf_map = np.empty(len(shard.symbols), np.int64)
    lf_map[_radix_sort(shard.symbols)[1]] = np.arange(len(lf_map))
    return lf_map
